"""Checks for relational constraints, which Spark doesn't enforce, as a summary report or a per-row status."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total
from funnelwright.operators.cleaning import flag_duplicates
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.operators.skew import hot_keys, lookup

LOADED = "loaded"


@dataclass(frozen=True)
class TableConstraints:
    """The constraints on a single table.

    `parents` maps each foreign key column to the referenced table, whose primary key must have the same name. When
    several rows share a primary key, the first one ordered by `keep_first_by` is considered valid.
    """

    primary_key: str
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    keep_first_by: tuple[str, ...] = ()

    def missing(self) -> dict[str, Column]:
        return {name: F.col(name).isNull() for name in self.required}

    def too_long(self) -> dict[str, Column]:
        return {name: F.length(name) > limit for name, limit in self.max_length.items()}


def check_constraints(
    tables: Mapping[str, DataFrame], table_constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return the number of `violations` per `table_name`, `column_name` and `rule`, including zero counts."""
    reports = []
    for name, constraints in table_constraints.items():
        df, key = tables[name], constraints.primary_key
        row_checks = [
            (column, "not_null", F.count_if(invalid))
            for column, invalid in constraints.missing().items()
        ]
        row_checks += [
            (column, "length", F.count_if(invalid))
            for column, invalid in constraints.too_long().items()
        ]
        if row_checks:
            reports.append(_count_violations(df, name, row_checks))
        reports.append(
            _count_violations(
                df.groupBy(key).count(),
                name,
                [(key, "primary_key", total(F.col("count") - 1))],
            )
        )
        for column, parent in constraints.parents.items():
            key_counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
            orphans = key_counts.join(
                tables[parent].select(column).distinct(), column, "left_anti"
            )
            reports.append(
                _count_violations(
                    orphans, name, [(column, "foreign_key", total("count"))]
                )
            )
    return union_by_name(reports)


def _count_violations(
    df: DataFrame, table: str, checks: list[tuple[str, str, Column]]
) -> DataFrame:
    entries = [
        F.struct(
            *alias_columns(
                table_name=F.lit(table),
                column_name=F.lit(column),
                rule=F.lit(rule),
                violations=count,
            )
        )
        for column, rule, count in checks
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def with_validation_status(
    df: DataFrame, constraints: TableConstraints, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `verdict` column with the first matching validation status, leaving the rows otherwise unchanged.

    In order of precedence, the statuses are `duplicate`, `missing_value`, `too_long`, `no_parent` and `loaded`.
    `parent_dfs` holds the accepted rows of the parent tables, so rejecting a parent row cascades to its children.
    """
    flagged_df = flag_duplicates(
        df, constraints.primary_key, constraints.keep_first_by, "_duplicate"
    )
    orphan_conditions = []
    for column, parent in constraints.parents.items():
        parent_keys = parent_dfs[parent].select(
            column, F.lit(True).alias(f"_has_{column}")
        )
        flagged_df = lookup(flagged_df, parent_keys, column, hot=hot_keys(df, column))
        orphan_conditions.append(
            F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()
        )
    status = (
        F.when(F.col("_duplicate"), "duplicate")
        .when(_any(constraints.missing().values()), "missing_value")
        .when(_any(constraints.too_long().values()), "too_long")
        .when(_any(orphan_conditions), "no_parent")
        .otherwise(LOADED)
    )
    return flagged_df.select(*df.columns, status.alias("verdict"))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
