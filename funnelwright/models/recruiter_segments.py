"""Cluster recruiters by working style to help plan coaching."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.events import build_timelines
from funnelwright.analysis.vocabulary import FAIL, PASS, SEED
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import lead_scan
from funnelwright.session import run_concurrently
from funnelwright.workspace import cached, materialize

_FEATURES = ["median_gap_days", "pass_rate", "missing_reason_rate"]

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 3


def recruiter_profiles(
    events: DataFrame, recruiters: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Compute each recruiter's median days to the next event, pass rate and rate of missing reject reasons.

    Only recruiters with at least `min_samples` event gaps and `min_samples` failures are included. Requires raw events.
    """
    is_failure = F.col("outcome") == FAIL
    no_reason = is_failure & F.col("reject_reason").isNull()
    flags = {
        "events": F.lit(True),
        "passes": F.col("outcome") == PASS,
        "failures": is_failure,
        "unexplained": no_reason,
    }
    indicators = [flag.cast("int").alias(name) for name, flag in flags.items()]
    steps = (
        build_timelines(events, "recruiter_id", *indicators)
        .scan(next_date=lead_scan("event_date"))
        .rows()
    )
    stats = describe(
        steps,
        ["recruiter_id"],
        F.datediff("next_date", "event_date"),
        sums=list(flags),
        median=MEDIAN,
    )
    metrics = alias_columns(
        median_gap_days="median",
        pass_rate=F.try_divide("passes", "events"),
        missing_reason_rate=F.try_divide("unexplained", "failures"),
    )
    eligible = stats.where(
        (F.col("n") >= min_samples) & (F.col("failures") >= min_samples)
    )
    return eligible.join(recruiters, "recruiter_id").select("recruiter_id", *metrics)


def segment_recruiters(
    profiles: DataFrame, num_segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Run k-means on the standardised features and add a `segment` column, numbered from fastest to slowest."""
    # The initial centroids are sampled by row position, so fix the row order to make reruns reproducible.
    profiles = materialize(
        profiles.sortWithinPartitions("recruiter_id"), "recruiter-profiles"
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="measures").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    estimators = [
        KMeans(k=num_segments, seed=seed + i, maxIter=100, tol=5e-3)
        for i in range(_NUM_INITIALISATIONS)
    ]
    with cached(scaled):
        models = run_concurrently(
            profiles.sparkSession,
            {est.uid: partial(est.fit, scaled) for est in estimators},
        )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    speed_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(scaled).select(
        *profiles.columns, speed_ranks[F.col("prediction")].alias("segment")
    )
