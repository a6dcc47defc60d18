"""Parallel reader for large CSV files whose quoted values may contain line breaks.

A line break ends a record unless it is inside quotes. A task that starts mid-file doesn't know its initial quote state,
so it evaluates its block for both states: where records would start, whether they would be well-formed, and which state
the block would end in. A prefix scan over one summary row per block then resolves each block's actual initial state and
record offset. The file is read once, and only the lines of multiline records are shuffled.

Counting quotes isn't enough, since a quote inside an unquoted field, as in `5" disk`, is a literal character. However,
a line or block can only preserve the state, flip it, or reset it to a fixed value. So the state at any point is the
value at the last reset, XORed with the parity of the flips since then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.parsing import ends_in_quotes
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import broadcast_if_small
from funnelwright.session import session_settings
from funnelwright.workspace import materialize

_BLOCK_KEYS = ["file_name", "block"]

# The possible initial states of a line or block, mapped to whether it starts inside quotes.
_QUOTE_STATES = {"outside": False, "inside": True}

# This acts as Spark's minimum split size. With the default, a file of a few megabytes would be read by a single task.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": str(128 << 10)}


class CsvRecords(NamedTuple):
    """`rows` holds `(file_name, record_no, line_no, text)` for each record in the well-formed files.

    A file's header is record 0, and `line_no` is the 1-based line on which a record starts. `damaged` lists the
    `file_name` of each malformed file: one with an unclosed quote, text after a closing quote, or bare CR line
    endings. These files have ambiguous record boundaries, so they produce no rows.
    """

    rows: DataFrame
    damaged: DataFrame


def read_records(spark: SparkSession, path: str | list[str]) -> CsvRecords:
    """Read unparsed CSV records from UTF-8 files. Records end at LF or CRLF, and empty lines are skipped.

    `spark.sql.files.maxPartitionBytes` limits how much each task reads. It affects the plan but not the result.
    """
    with session_settings(spark, _SCAN_SETTINGS):
        # Materialize the lines, because a second scan might produce different block boundaries.
        lines = materialize(_scan_blocks(spark, path), "csv-lines")
    blocks = materialize(_block_starts(lines), "csv-blocks")

    is_continuation, records_started = (
        _select_by_quote_state(F.col("starts_in_quotes"), name)
        for name in ("continues", "begun")
    )
    position_cols = alias_columns(
        record_no=F.col("records_before") + records_started - 1,
        line_no=F.col("lines_before") + F.col("lines"),
        is_part=is_continuation | F.col("open_outside"),
    )
    numbered_lines = lines.join(
        broadcast_if_small(blocks.where("is_valid")), _BLOCK_KEYS
    ).where(is_continuation | F.col("is_filled"))
    numbered_lines = numbered_lines.select("file_name", *position_cols, "text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    record_aggs = alias_columns(
        line_no=F.min("line_no"), text=F.array_join(sorted_lines["text"], "\n")
    )
    multiline_records = (
        numbered_lines.where("is_part")
        .groupBy("file_name", "record_no")
        .agg(*record_aggs)
    )
    records = (
        numbered_lines.where(~F.col("is_part"))
        .drop("is_part")
        .unionByName(multiline_records)
    )
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    malformed_files = blocks.where(~F.col("is_valid")).select("file_name").distinct()
    return CsvRecords(records.withColumn("text", stripped_text), malformed_files)


def _select_by_quote_state(starts_in_quotes: Column, name: str) -> Column:
    """Return the column `<name>_inside` where `starts_in_quotes` is true, and `<name>_outside` otherwise."""
    return F.when(starts_in_quotes, F.col(f"{name}_inside")).otherwise(
        F.col(f"{name}_outside")
    )


def _scan_blocks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and annotate each with its block-local parser state.

    For each initial state of the line, `open_*` is whether it ends inside quotes. For each initial state of the block,
    `continues_*` is whether the line continues a record, and `begun_*` counts records started up to and including it.
    """
    text = F.col("value")
    line_cols = alias_columns(
        file_name="_metadata.file_path",
        block="_metadata.file_block_start",
        text=text,
        is_filled=~text.isin("", "\r"),
        **{
            f"open_{state}": ends_in_quotes(text, in_quotes)
            for state, in_quotes in _QUOTE_STATES.items()
        },
    )
    lines = spark.read.text(path, lineSep="\n").select(line_cols)
    end_states = (F.coalesce(f"open_{state}", F.lit(False)) for state in _QUOTE_STATES)
    lines_with_counts = lines.withColumn(
        "so_far",
        _running_counts(F.xxhash64(*_BLOCK_KEYS), F.col("is_filled"), *end_states),
    )
    return lines_with_counts.select(*lines.columns, "so_far.*")


def _running_counts(
    block: Column, is_filled: Column, open_outside: Column, open_inside: Column
) -> Column:
    """Return a struct of the block's running line count (`lines`), plus `continues_*` and `begun_*` for both states.

    A window function would shuffle the lines. This Arrow UDF processes them in scan order, and their text stays in the JVM.
    """
    field_names = [
        "lines",
        *(
            f"{name}_{state}"
            for name in ("continues", "begun")
            for state in _QUOTE_STATES
        ),
    ]

    def compute_end_states(
        initial_states: np.ndarray, outside: np.ndarray, inside: np.ndarray
    ) -> np.ndarray:
        flips = np.cumsum(outside & ~inside)
        last_reset = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(flips)), -1)
        )
        return (
            np.where(
                last_reset >= 0, outside[last_reset] + flips[last_reset], initial_states
            )
            + flips
        ) % 2 == 1

    def accumulate_counts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_block = None
        for batch in batches:
            block_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
                    len(block_ids),
                ]
            ):
                if block_ids[start] != current_block:
                    current_block = block_ids[start]
                    line_counts = np.zeros(1, np.int64)
                    states = np.array([[False], [True]])
                    record_counts = np.zeros((2, 1), np.int64)
                non_empty, outside, inside = (flag[start:end] for flag in flags)
                states = np.hstack(
                    [
                        states[:, -1:],
                        compute_end_states(states[:, -1:], outside, inside),
                    ]
                )
                record_counts = record_counts[:, -1:] + np.cumsum(
                    non_empty & ~states[:, :-1], axis=1
                )
                line_counts = line_counts[-1] + np.arange(1, end - start + 1)
                yield pa.StructArray.from_arrays(
                    [line_counts, *states[:, :-1], *record_counts], field_names
                )

    return_type = (
        "struct<{}: long, {}: boolean, {}: boolean, {}: long, {}: long>".format(
            *field_names
        )
    )
    return F.arrow_udf(accumulate_counts, return_type).asNondeterministic()(
        block, is_filled, open_outside, open_inside
    )


def _block_starts(lines: DataFrame) -> DataFrame:
    """Run the prefix scan to get each block's initial quote state and offsets, and whether its whole file `is_valid`."""
    block_aggs = {"lines": F.count("*")}
    for state in _QUOTE_STATES:
        is_open = _select_by_quote_state(F.col(f"continues_{state}"), "open")
        block_aggs[f"records_{state}"] = F.max(f"begun_{state}")
        block_aggs[f"fits_{state}"] = F.bool_and(is_open.isNotNull())
        block_aggs[f"open_{state}"] = F.max_by(
            F.coalesce(is_open, F.lit(False)), "lines"
        )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_window), F.lit(0))

    outside = F.col("open_outside")
    inside = F.col("open_inside")
    flips = F.col("flips_before")
    last_reset_value = F.last(
        F.when(outside == inside, outside.cast("int") + flips), ignorenulls=True
    )
    blocks = (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(*alias_columns(**block_aggs))
        .withColumn("flips_before", aggregate_preceding(F.count_if(outside & ~inside)))
        .withColumn(
            "starts_in_quotes", (aggregate_preceding(last_reset_value) + flips) % 2 == 1
        )
    )
    record_count, is_well_formed, is_open = (
        _select_by_quote_state(F.col("starts_in_quotes"), name)
        for name in ("records", "fits", "open")
    )
    is_valid = F.bool_and(is_well_formed).over(file_window) & ~F.max_by(
        is_open, "block"
    ).over(file_window)
    output_cols = alias_columns(
        lines_before=aggregate_preceding(F.sum("lines")),
        records_before=aggregate_preceding(F.sum(record_count)),
        is_valid=is_valid,
    )
    return blocks.select(*_BLOCK_KEYS, "starts_in_quotes", *output_cols)
