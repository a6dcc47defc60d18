"""Array expressions that scale to very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for each element, and the optimizer may inline a column there.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the running results of `combine` over an integer array, with an initial value of 0.

    Appending to an array copies it, so the n results are accumulated in blocks of about sqrt(n) elements.
    """
    empty_array = F.array().cast("array<int>")

    def last_or_default(results: Column, default: Column) -> Column:
        return F.coalesce(F.try_element_at(results, F.lit(-1)), default)

    def scan_block(acc: Column, block: Column) -> Column:
        def append_result(results: Column, value: Column) -> Column:
            return F.array_append(
                results,
                combine(
                    last_or_default(results, last_or_default(acc, F.lit(0))), value
                ),
            )

        return F.concat(acc, F.aggregate(block, empty_array, append_result))

    def scan_in_blocks(array: Column) -> Column:
        block_size = F.sqrt(F.size(array)).cast("int") + 1
        starts = F.sequence(F.lit(0), F.size(array), block_size)
        return F.aggregate(
            starts,
            empty_array,
            lambda acc, start: scan_block(acc, F.slice(array, start + 1, block_size)),
        )

    return let(values, scan_in_blocks)
