"""Tests for the generic cleaning operators and constraints, using tables unrelated to the hiring domain."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.operators.cleaning import (
    conform_to_schema,
    dedup_earliest,
    flag_date_inversion,
    flag_duplicates,
    flag_has_children,
    fill_null_labels,
    missing_rate,
)
from funnelwright.operators.constraints import (
    TableConstraints,
    check_constraints,
    with_validation_status,
)
from funnelwright.workspace import materialize
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import day, make_dataframe

CONSTRAINTS = {
    "shops": TableConstraints("shop", required=("label",), max_length={"label": 3}),
    "sales": TableConstraints("sale", parents={"shop": "shops"}),
}


def test_dedup_prefers_non_null_dates_and_ignores_row_order(spark):
    rows = [
        (1, None, "a"),
        (1, day(5), "b"),
        (1, day(2), "c"),
        (2, day(1), None),
        (2, day(1), "z"),
        (2, day(1), "Z"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = dedup_earliest(
            make_dataframe(
                spark, "id long, seen date, note string", input_rows
            ).repartition(3),
            ["id"],
            ["seen"],
        )
        assert_rows_equal(deduped_df, [(1, day(2), "c"), (2, day(1), "Z")])


def test_hot_key_duplicates_are_flagged_and_stay_spread_across_partitions(
    spark, hot_keys_everywhere
):
    duplicates_df = spark.range(60_001).select(
        F.lit(1).alias("id"), (F.col("id") % 2).alias("version")
    )
    flagged_df = flag_duplicates(
        materialize(duplicates_df, "copies"), "id", ["version"], "repeat"
    )
    assert_rows_equal(
        flagged_df.groupBy("version", "repeat").count(),
        [(0, False, 1), (0, True, 30_000), (1, True, 30_000)],
    )
    assert flagged_df.select(F.spark_partition_id()).distinct().count() > 3


def test_has_children_flag_does_not_fan_out_and_is_never_null(spark):
    parents_df = make_dataframe(spark, "id long", [(1,), (2,), (None,)])
    children_df = make_dataframe(spark, "id long", [(1,), (1,), (None,)])
    assert_rows_equal(
        flag_has_children(parents_df, children_df, "id", "used"),
        [(1, True), (2, False), (None, False)],
    )


def test_fill_null_labels_replaces_only_nulls(spark):
    reasons_df = make_dataframe(spark, "why string", [(None,), ("",), ("x",)])
    assert_rows_equal(fill_null_labels(reasons_df, "why", "?"), [("?",), ("",), ("x",)])


def test_date_inversion_requires_end_strictly_before_start(spark):
    cases = [
        (day(1), day(0), True),
        (day(1), day(1), False),
        (day(1), day(2), False),
        (None, day(0), False),
    ]
    assert_rows_equal(
        flag_date_inversion(
            make_dataframe(spark, "start date, end date", cases), "start", "end", "odd"
        ),
        cases,
    )


def test_missing_rate_counts_only_rows_in_scope(spark):
    df = make_dataframe(
        spark,
        "failed boolean, why string",
        [(False, None)] * 6 + [(True, "x")] * 3 + [(True, None)],
    )
    assert_rows_equal(
        missing_rate(df, "why", F.col("failed")), [("all", 7, 4, 1, 25.0)]
    )


def test_conform_to_schema_casts_types_and_fills_missing_columns(spark):
    schema = StructType.fromDDL("id long, opened date, seats int, note string")
    raw_df = make_dataframe(
        spark, "extra string, opened string", [("x", "2024-01-01"), ("y", "soon")]
    )
    conformed_df = conform_to_schema(
        raw_df, schema, defaults={"seats": 1}, serial="id", first_serial=100
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("opened", "date"),
        ("seats", "int"),
        ("note", "string"),
    ]
    assert_rows_equal(conformed_df.drop("id"), [(day(0), 1, None), (None, 1, None)])
    ids = {row.id for row in conformed_df.collect()}
    assert len(ids) == 2 and min(ids) >= 100


def test_check_constraints_counts_violations_and_allows_null_foreign_keys(spark):
    tables = {
        "shops": make_dataframe(
            spark, "shop long, label string", [(1, "😀😀😀"), (1, "abc "), (2, None)]
        ),
        "sales": make_dataframe(
            spark, "sale long, shop long", [(1, 1), (2, 9), (3, 9), (4, None)]
        ),
    }
    expected = [
        ("shops", "shop", "primary_key", 1),
        ("shops", "label", "not_null", 1),
        ("shops", "label", "length", 1),
        ("sales", "sale", "primary_key", 0),
        ("sales", "shop", "foreign_key", 2),
    ]
    assert_rows_equal(check_constraints(tables, CONSTRAINTS), expected)


def test_parent_rejection_cascades_to_child_rows(spark):
    shop_rows = [
        (1, "a", "loaded"),
        (1, "a", "duplicate"),
        (2, None, "missing_value"),
        (3, "abcd", "too_long"),
    ]
    shops_df = with_validation_status(
        make_dataframe(spark, "shop long, label string", shop_rows),
        CONSTRAINTS["shops"],
        {},
    )
    assert collect_sorted_rows(shops_df) == sorted(shop_rows, key=repr)
    sale_rows = [(1, 1, "loaded"), (2, 3, "no_parent"), (3, None, "loaded")]
    sales_df = make_dataframe(spark, "sale long, shop long", sale_rows)
    assert_rows_equal(
        with_validation_status(
            sales_df,
            CONSTRAINTS["sales"],
            {"shops": shops_df.where("verdict = 'loaded'")},
        ),
        sale_rows,
    )
