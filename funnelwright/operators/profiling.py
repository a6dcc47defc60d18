"""Exact column profiles for a table, computed from each column's value counts.

A first pass estimates each column's cardinality. Low-cardinality columns are aggregated together before the shuffle.
That would exhaust task memory for a high-cardinality column, so it is repartitioned by row count first. The estimates
affect only the plan, not the results. The table is scanned several times, so it should be stored in a columnar format.

`compute_column_counts` does not need per-value counts, so it runs in a single pass and suits any format.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from funnelwright.functions.numbers import total
from funnelwright.functions.text import fold
from funnelwright.operators.reshape import (
    sum_by_key,
    column_called,
    alias_columns,
    union_by_name,
)
from funnelwright.operators.skew import (
    COPIES_COL,
    deduplicate_hot_keys_with_counts,
    hot_keys,
    repartition_by_row_count,
    get_rows_per_task,
)
from funnelwright.session import session_settings
from funnelwright.workspace import materialize

COUNT_METRICS = ("row_count", "null_count", "distinct_count")

_CONTROL_TOTAL_METRICS = (
    "min_date",
    "max_date",
    "total_length",
    "multiline_rows",
    "multiline_length",
)

# Keep partitions small: a hash table can be ten times the size of its compressed input.
_COUNT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_TIMESTAMP_TYPES = (TimestampType(), TimestampNTZType())
_MICROS_PER_SECOND = 1_000_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per `column_name` with the `COUNT_METRICS` and these metrics over non-null values:

    - `min_value`, `max_value` and the most frequent `top_value` as strings, plus `top_count`. Values are compared in
      the column's own type, and ties go to the smallest value. Timestamps are truncated to whole seconds.
    - For string columns only: `folded_count` (distinct values ignoring case and surrounding whitespace), `blank_count`
      (rows that are empty after trimming) and `max_length`.
    """
    return _compute_all_metrics(df, by_folded=True).drop(*_CONTROL_TOTAL_METRICS)


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Eagerly compute the exact `COUNT_METRICS` for each `column_name` in a single pass over `df`.

    Integers, dates and timestamps are shuffled as bitmaps of 64 adjacent values. Other values are shuffled once per
    task that contains them. On both sides of the shuffle, task count grows with the table while task size does not.
    """
    spark = df.sparkSession
    cells = _encode_bitmap_cells(df)
    bitmap_aggs = alias_columns(
        copies=F.count("*"),
        nulls=F.count_if(F.isnull("bit")),
        distinct=F.bit_count(F.bit_or("bit")),
    )
    bitmaps = cells.groupBy(cells.drop("bit").columns).agg(*bitmap_aggs)
    all_columns_df = spark.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place")
    )
    count_aggs = alias_columns(
        row_count=total("copies"),
        null_count=total("nulls"),
        distinct_count=total("distinct"),
    )
    counts = union_by_name([bitmaps, all_columns_df]).groupBy("place").agg(*count_aggs)
    report = counts.select(
        F.lit(df.columns)[F.col("place")].alias("column_name"), *COUNT_METRICS
    )
    with session_settings(spark, _COUNT_SETTINGS):
        num_partitions = max(
            cells.rdd.getNumPartitions(),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return materialize(report, "column-counts")


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for verifying that a table was copied completely. Each `column_name` has:

    - its 1-based `position`, its `data_type` and the `COUNT_METRICS`;
    - `min_date` and `max_date` for dates, and `total_length` in code points for strings, all null if there are no values;
    - `multiline_rows`, the number of values containing a line break, and `multiline_length`, their total length.
    """
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    schema_cols = alias_columns(
        position=position,
        data_type=F.element_at(F.lit([dtype for _, dtype in df.dtypes]), position),
    )
    return _compute_all_metrics(df).select(
        "column_name", *schema_cols, *COUNT_METRICS, *_CONTROL_TOTAL_METRICS
    )


def _encode_bitmap_cells(df: DataFrame) -> DataFrame:
    """Return one row per cell with its column index (`place`), bitmap key and `bit` mask (null for a null value).

    Integers, dates and timestamps are keyed by `word`. Any other value gets its own bitmap, keyed by its type's slot.
    """
    dtypes = [field.dataType for field in df.schema]
    names = [f"value_{col_idx}" for col_idx in range(len(dtypes))]
    values = df.toDF(*names).select(
        [
            _as_integer(F.col(name), dtype).alias(name)
            for name, dtype in zip(names, dtypes)
        ]
    )
    non_integral_types = dict.fromkeys(
        field.dataType
        for field in values.schema
        if not isinstance(field.dataType, IntegralType)
    )
    # Spark hashes keys faster when they contain no nulls.
    placeholders = {
        dtype: F.lit("" if dtype == StringType() else None).cast(dtype)
        for dtype in non_integral_types
    }
    cells = []
    for col_idx, (value, dtype) in enumerate(zip(map(F.col, names), dtypes)):
        if dtype in non_integral_types:
            word, bit = F.lit(0), F.when(value.isNotNull(), 1)
        else:
            word, bit = _word_and_bit(
                value, _MICROS_PER_SECOND if dtype in _TIMESTAMP_TYPES else 1
            )
        slots = {
            f"slot_{slot_idx}": value if slot_type == dtype else placeholders[slot_type]
            for slot_idx, slot_type in enumerate(non_integral_types)
        }
        cells.append(
            F.struct(
                *alias_columns(
                    place=F.lit(col_idx),
                    word=word.cast("long"),
                    **slots,
                    bit=bit.cast("long"),
                )
            )
        )
    return values.select(F.inline(F.array(*cells)))


def _as_integer(value: Column, dtype: DataType) -> Column:
    """Convert dates to epoch days and timestamps to epoch microseconds, regardless of the session time zone.

    Other types are returned unchanged.
    """
    if dtype == TimestampNTZType():
        seconds = (value - F.lit("1970-01-01").cast(dtype)).cast("decimal(20, 6)")
        return (seconds * _MICROS_PER_SECOND).cast("long")
    if dtype == TimestampType():
        return F.unix_micros(value)
    return F.unix_date(value) if dtype == DateType() else value


def _word_and_bit(number: Column, step: int) -> tuple[Column, Column]:
    """Encode `number` as a unique (word, bit mask) pair. Up to 64 numbers that are whole steps apart share a word."""
    quotient = F.call_function("div", number, F.lit(step))
    # The remainder takes the sign of the number, so its range spans two steps.
    word = F.shiftright(quotient, 6) * (2 * step) + number % step
    return word, F.call_function(
        "shiftleft", F.lit(1).cast("long"), quotient.bitwiseAND(63).cast("int")
    )


def _compute_all_metrics(df: DataFrame, by_folded: bool = False) -> DataFrame:
    """Build all column metrics; Spark prunes those not selected. Set `by_folded` when selecting `folded_count`."""
    cardinality_aggs = (
        F.approx_count_distinct(column_called(name), 0.1) for name in df.columns
    )
    row_count, *cardinalities = df.agg(F.count("*"), *cardinality_aggs).first()
    rows_per_task = get_rows_per_task(df)
    field_groups = {}
    low_cardinality = {
        name: cardinality
        for name, cardinality in zip(df.columns, cardinalities)
        if cardinality <= rows_per_task
    }
    for name, running_total in zip(
        low_cardinality, accumulate(low_cardinality.values())
    ):
        field_groups.setdefault(running_total // rows_per_task, []).append(
            df.schema[name]
        )
    group_counts = [
        (_count_low_cardinality_values(df, fields), fields)
        for fields in field_groups.values()
    ]
    group_counts += [
        (_count_high_cardinality_values(df, field, row_count, by_folded), [field])
        for field in df.schema
        if field.name not in low_cardinality
    ]
    return union_by_name(
        _aggregate_metrics(value_counts, fields)
        for value_counts, fields in group_counts
    )


def _slot_types(fields: Sequence[StructField]) -> dict[str, DataType]:
    """Assign one slot column to each data type, always starting with string and date."""
    dtypes = dict.fromkeys(
        [StringType(), DateType(), *(field.dataType for field in fields)]
    )
    return {f"slot_{slot_idx}": dtype for slot_idx, dtype in enumerate(dtypes)}


def _to_typed_slots(
    value: Column, field: StructField, slots: dict[str, DataType]
) -> list[Column]:
    """Return `column_name` and the slot columns, with `value` in the slot for its type and null in the others."""
    slot_values = {
        slot: value if dtype == field.dataType else F.lit(None).cast(dtype)
        for slot, dtype in slots.items()
    }
    return alias_columns(column_name=F.lit(field.name), **slot_values)


def _count_low_cardinality_values(
    df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Compute value counts for low-cardinality columns. Every column gets a row, even if the table is empty."""
    slots = _slot_types(fields)
    names = [field.name for field in fields]
    cells = [
        F.struct(*_to_typed_slots(column_called(field.name), field, slots))
        for field in fields
    ]
    value_counts = (
        df.select(F.inline(F.array(*cells))).groupBy("column_name", *slots).count()
    )
    all_columns_df = df.sparkSession.range(1).select(
        F.explode(F.lit(names)).alias("column_name")
    )
    return union_by_name([value_counts, all_columns_df]).withColumn(
        "folded", fold("slot_0")
    )


def _count_high_cardinality_values(
    df: DataFrame, field: StructField, row_count: int, by_folded: bool
) -> DataFrame:
    """Compute value counts for one high-cardinality column. With `by_folded`, partition strings by normalized value."""
    values = df.select(column_called(field.name).alias("value"))
    value = F.col("value")
    partial_counts = deduplicate_hot_keys_with_counts(
        values, "value", hot_keys(values, "value")
    )
    is_string = field.dataType == StringType()
    normalized = fold(value) if is_string else F.lit(None).cast("string")
    if is_string and by_folded:
        repartitioned = repartition_by_row_count(
            partial_counts.withColumn("folded", normalized), "folded", row_count
        )
        value_counts = sum_by_key(repartitioned, ["folded", "value"])
    else:
        value_counts = sum_by_key(
            repartition_by_row_count(partial_counts, "value", row_count), ["value"]
        ).withColumn("folded", normalized)
    return value_counts.select(
        *_to_typed_slots(value, field, _slot_types([field])),
        F.col(COPIES_COL).alias("count"),
        "folded",
    )


def _aggregate_metrics(
    value_counts: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    slots, dtypes = zip(*_slot_types(fields).items())
    slot_strings = [F.col(slot).cast("string") for slot in slots]
    is_timestamp = [dtype in _TIMESTAMP_TYPES for dtype in dtypes]
    text = F.coalesce(
        *(
            F.substring_index(slot_string, ".", 1) if truncate else slot_string
            for slot_string, truncate in zip(slot_strings, is_timestamp)
        )
    )
    count = F.col("count")
    string_value = F.col(slots[0])
    date_value = F.col(slots[1])
    weighted_length = count * F.length(string_value)
    is_multiline = string_value.contains("\n") | string_value.contains("\r")
    value = F.when(text.isNotNull(), F.struct(*slots, text.alias("text")))
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct(*alias_columns(rarity=-count, value=value)))
    )
    is_string = F.col("column_name").isin(
        [field.name for field in fields if field.dataType == StringType()]
    )
    metric_aggs = alias_columns(
        row_count=total(count),
        null_count=total(F.when(text.isNull(), count)),
        distinct_count=F.count(text),
        min_value=F.min(value)["text"],
        max_value=F.max(value)["text"],
        top_value=most_frequent["value"]["text"],
        top_count=F.coalesce(-most_frequent["rarity"], F.lit(0)),
        folded_count=F.when(is_string, F.count_distinct("folded")),
        blank_count=F.when(is_string, total(F.when(F.col("folded") == "", count))),
        max_length=F.max(F.length(string_value)),
        min_date=F.min(date_value),
        max_date=F.max(date_value),
        total_length=F.sum(weighted_length),
        multiline_rows=total(F.when(is_multiline, count)),
        multiline_length=total(F.when(is_multiline, weighted_length)),
    )
    return value_counts.groupBy("column_name").agg(*metric_aggs)
