"""Training and evaluation of linear models on manually entered attributes.

Feature hashing avoids the need for a vocabulary and handles missing and unseen values safely: they carry no signal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import alias_columns
from funnelwright.workspace import materialize

_CLASSIFIER_FEATURES = 4_096
_REGRESSOR_FEATURES = 256

# L2 penalty on the summed loss. It shrinks rare categories towards the mean, and matters less as the data grows.
_RIDGE_PENALTY = 5.0

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Model:
    """A fitted Spark ML pipeline and the expression that extracts the prediction from its output."""

    stages: PipelineModel
    prediction: Column

    @classmethod
    def constant(cls, value: float) -> Model:
        """Return a fallback model that always predicts `value`, for when there is too little training data."""
        return cls(PipelineModel([]), F.lit(value))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return `df` with the prediction added as `output_col`."""
        return self.stages.transform(df).select(
            *df.columns, self.prediction.alias(output_col)
        )


def fit_classifier(df: DataFrame, label_col: str, feature_cols: Sequence[str]) -> Model:
    """Fit a logistic regression for the probability that `label_col` is true. String features are categorical.

    Identical rows are first aggregated into weights, so each optimiser iteration scans only the distinct rows.
    """
    train_df = df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    train_df = materialize(train_df, "training-cases")
    n, positives = train_df.agg(
        total("count"), total(F.col("count") * F.col("label"))
    ).first()
    if positives in (0, n):
        return Model.constant((positives + 1) / (n + 2))
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_CLASSIFIER_FEATURES,
    )
    lr = LogisticRegression(
        weightCol="count",
        regParam=_RIDGE_PENALTY / n,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Model(
        Pipeline(stages=[hasher, lr]).fit(train_df),
        vector_to_array(F.col("probability"))[1],
    )


def fit_regressor(df: DataFrame, label_col: str, feature_cols: Sequence[str]) -> Model:
    """Fit a least-squares regression for `label_col`, using normal equations accumulated in a single pass."""
    if df.isEmpty():
        return Model.constant(0.0)
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_REGRESSOR_FEATURES,
    )
    lr = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-3)
    return Model(Pipeline(stages=[hasher, lr]).fit(df), F.col("prediction"))


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return `decided`, `observed_share`, `mean_probability`, `brier_score` and `auc` over the labelled rows.

    The result has one row. ROC AUC is computed from a histogram of the probabilities to avoid a global sort.
    """
    p = F.col(probability_col)
    label = F.col(label_col).cast("double")
    histogram = (
        scored_df.where(label.isNotNull())
        .groupBy(F.floor(p * _SCORE_BINS).alias("bin"))
        .agg(
            *alias_columns(
                n=F.count("*"),
                hits=F.sum(label),
                predicted=F.sum(p),
                squared_error=F.sum((p - label) ** 2),
            )
        )
    )
    n = F.sum("n")
    positives = F.col("hits")
    negatives = F.col("n") - F.col("hits")
    ranked = histogram.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    )
    return ranked.agg(
        total("n").alias("decided"),
        (F.sum(positives) / n).alias("observed_share"),
        (F.sum("predicted") / n).alias("mean_probability"),
        (F.sum("squared_error") / n).alias("brier_score"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
    )
