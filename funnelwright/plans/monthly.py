"""Clean events partitioned by month, so that loads and reports touch only the partitions they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.analysis.cleaning import clean_stage_events
from funnelwright.functions.periods import add_periods, period_start
from funnelwright.operators.reshape import alias_columns, create_empty_df, union_by_name
from funnelwright.plans.loading import database_for
from funnelwright.sources.catalog import DELIVERY, MONTH, MonthlyTable
from funnelwright.sources.schemas import CLEAN_SCHEMAS, DATE, TIMESTAMP
from funnelwright.sources.tables import Tables
from funnelwright.workspace import materialize, resolve_output_folder

_COUNTS_SCHEMA = (
    "month date, added_rows bigint, stored_rows bigint, candidates bigint, counted date"
)


def monthly_events(
    spark: SparkSession, database: str, table_name: str, location: str
) -> MonthlyTable:
    """Return the clean events catalog table, partitioned by `event_date` month. Its `read` takes the months to scan."""
    return MonthlyTable(
        spark,
        CLEAN_SCHEMAS["stage_events"],
        "event_date",
        database,
        table_name,
        location,
    )


def load_event_delivery(
    events: DataFrame, delivery_id: str, table: MonthlyTable
) -> DataFrame:
    """Clean one delivery of raw events, load it into `table`, and return post-load counts for the affected months.

    Rows are not deduplicated. A late-arriving event goes to the partition for its event month, however old.
    """
    affected_months = table.load(clean_stage_events(events), delivery_id)
    aggregations = alias_columns(
        added_rows=F.count_if(F.col(DELIVERY) == delivery_id),
        stored_rows=F.count("*"),
        candidates=F.count_distinct("candidate_id"),
    )
    return materialize(
        table.read(affected_months).groupBy(MONTH).agg(*aggregations), "month-counts"
    )


def load_events_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load a month-partitioned table, one delivery per `recorded_at` quarter, and return monthly counts after each."""
    output = resolve_output_folder(spark, output, "monthly-events")
    events = Tables.from_parquet(spark, data_dir).stage_events
    table = monthly_events(
        spark, database or database_for(spark, output), "stage_events", output
    )
    table.empty()
    recorded_at = F.col("recorded_at")
    quarters_df = events.select(
        period_start(F.to_date(recorded_at), "quarter")
    ).distinct()
    quarters = sorted(quarter.isoformat() for (quarter,) in quarters_df.collect())

    def load_quarter(quarter: str) -> DataFrame:
        start = F.lit(quarter).cast(DATE)
        end = add_periods(start, 1, "quarter")
        batch_df = events.where(
            (recorded_at >= start.cast(TIMESTAMP)) & (recorded_at < end.cast(TIMESTAMP))
        )
        return load_event_delivery(batch_df, quarter, table).withColumn(
            "counted", start
        )

    counts = union_by_name(
        [
            create_empty_df(spark, StructType.fromDDL(_COUNTS_SCHEMA)),
            *map(load_quarter, quarters),
        ]
    )
    if quarters:
        count_before_reload = table.read().count()
        load_quarter(quarters[0])
        if table.read().count() != count_before_reload:
            raise RuntimeError(
                "Loading the first delivery again changed the number of events."
            )
    return _counts_as_of_each_delivery(counts, quarters)


def _counts_as_of_each_delivery(
    counts: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    """Forward-fill each month's totals from the delivery that updated it (`counted`) until its next update."""
    valid_from = F.col("counted")
    delivery = F.col(DELIVERY)
    added_rows = (
        F.when(delivery == valid_from, F.col("added_rows"))
        .otherwise(0)
        .alias("added_rows")
    )
    return (
        counts.withColumn(
            "until",
            F.lead(valid_from).over(Window.partitionBy(MONTH).orderBy(valid_from)),
        )
        .withColumn(DELIVERY, F.explode(F.lit(quarters).cast("array<date>")))
        .where(
            (delivery >= valid_from)
            & F.coalesce(delivery < F.col("until"), F.lit(True))
        )
        .select(delivery, MONTH, added_rows, "stored_rows", "candidates")
    )
