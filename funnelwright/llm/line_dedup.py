"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Each text is split by content-defined chunking, using a rolling hash over its line hashes. Chunk boundaries depend only
on nearby lines, so a passage produces the same chunks wherever it appears, and chunks with an earlier occurrence are
removed. This misses the ends of the passage, which share their chunks with other lines. There the match is extended
line by line using the existing rolling hashes, which also finds passages too short to contain a whole chunk. Every
match is verified byte for byte before removal.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    deduplicate_by_key,
    store,
)
from funnelwright.llm.expressions import let
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import lookup
from funnelwright.workspace import scratch_scope

_SPAN_COLUMNS = ("doc_id", "first_line", "n_lines")

# Maximum chunk length, as a multiple of `min_lines`.
_MAX_WINDOWS_PER_CHUNK = 4


def line_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Split each text of at least `min_lines` lines into chunks `(doc_id, first_line, n_lines, digest, windows)`.

    Lines are delimited by line feeds and numbered from 0. `windows` holds the rolling hash of the `min_lines` lines
    starting at each line. A chunk starts where that hash is the minimum within `min_lines` lines on either side, or
    where it becomes constant, as in a run of identical lines. A segment with no such boundary is split at fixed
    intervals from its start.
    """
    if min_lines < 2:
        raise ValueError("min_lines must be at least 2.")

    def build_chunks(hashes: Column, windows: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            chunk_hashes, chunk_windows = (
                F.slice(values, start + 1, end - start) for values in (hashes, windows)
            )
            fields = alias_columns(
                first_line=start,
                n_lines=end - start,
                digest=F.xxhash64(chunk_hashes),
                windows=chunk_windows,
            )
            return F.struct(*fields)

        def split_segment(start: Column, end: Column) -> Column:
            max_lines = _MAX_WINDOWS_PER_CHUNK * min_lines
            return F.transform(
                F.sequence(start, end - 1, F.lit(max_lines)),
                lambda pos: build_chunk(pos, F.least(pos + max_lines, end)),
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            return F.flatten(
                F.zip_with(
                    boundaries,
                    F.array_append(
                        F.slice(boundaries, 2, F.size(boundaries)), F.size(hashes)
                    ),
                    split_segment,
                )
            )

        return let(_chunk_boundaries(windows, min_lines), split_at_boundaries)

    def chunk_document(hashes: Column) -> Column:
        windows = _rolling_hashes(hashes, min_lines)
        return F.when(
            F.size(hashes) >= min_lines,
            let(windows, lambda window_hashes: build_chunks(hashes, window_hashes)),
        )

    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    return docs.select("doc_id", F.inline(let(line_hashes, chunk_document)))


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, extend: bool = True
) -> DataFrame:
    """Remove runs of `min_lines` or more lines that already occur under a smaller id or earlier in the same text.

    `text` holds the remaining lines, and the new `removed_chunks` column lists the removed ones as non-overlapping runs
    `(first_line, n_lines)`. Hashes only identify candidates; a candidate is removed if its bytes equal those of lines
    that end before it starts. If `extend` is false, only whole chunks from `line_chunks` are removed, which is cheaper.

    Isolated duplicate lines and whitespace-only runs are kept. Blank lines count as lines. A line repeated
    `2 * min_lines` or more times in a row duplicates its own first `min_lines` lines, so at most those are kept.

    Null and empty texts are unchanged, texts of any length are searched in full, and a duplicate of an earlier
    multi-line text becomes empty. Rows with a null id are dropped, and rows that share an id are deduplicated (see
    `deduplicate_by_key`). Other columns pass through, except an existing `removed_chunks`, which is replaced. Empty
    input produces empty output.
    """
    docs = deduplicate_by_key(docs.drop("removed_chunks"))
    with scratch_scope(docs.sparkSession) as materialize_result:
        chunks = _with_first_occurrences(
            store(line_chunks(docs, min_lines), "line-chunks"), min_lines
        )
        candidates = chunks.where(F.col("first_end").isNotNull()).select(*_SPAN_COLUMNS)
        if extend:
            candidates = candidates.union(_find_repeated_windows(chunks, min_lines))
        runs = _merge_nonblank_runs(
            _verify_duplicate_spans(
                docs, store(_collect_spans_by_document(candidates), "suspect-lines")
            )
        )
        removed_spans = broadcast_if_small(
            store(
                _collect_spans_by_document(runs), "removed-chunks", materialize_result
            ),
            F.size("spans"),
        )

    joined_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        removed_spans, "doc_id", "left"
    )
    annotated_df = joined_df.select(
        "row.*", F.coalesce("spans", F.array()).alias("removed_chunks")
    )
    return annotated_df.withColumn(
        "text", _remove_line_spans(F.col("text"), F.col("removed_chunks"))
    )


def _rolling_hashes(hashes: Column, window_size: int) -> Column:
    """Return the cyclic polynomial hash of each window of `window_size` consecutive hashes (Cohen, 1997)."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits % 64).bitwiseOR(
            F.shiftrightunsigned(value, -bits % 64)
        )

    def hash_window(start: Column) -> Column:
        return reduce(
            Column.bitwiseXOR,
            (
                rotate_left(hashes[start + i], window_size - 1 - i)
                for i in range(window_size)
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.size(hashes) - window_size), hash_window)


def _chunk_boundaries(windows: Column, radius: int) -> Column:
    def is_boundary(index: Column) -> Column:
        current = windows[index]
        comparisons = [
            current < F.get(windows, index - offset) for offset in range(1, radius + 1)
        ]
        comparisons += [
            current <= F.get(windows, index + offset) for offset in range(1, radius + 1)
        ]
        is_local_min = reduce(
            and_, (F.coalesce(comparison, F.lit(False)) for comparison in comparisons)
        )
        is_run_start = current.eqNullSafe(
            F.get(windows, index + 1)
        ) & ~current.eqNullSafe(F.get(windows, index - 1))
        return (index == 0) | is_local_min | is_run_start

    return F.filter(F.sequence(F.lit(0), F.size(windows) - 1), is_boundary)


def _first_end() -> Column:
    return F.min(
        F.struct("doc_id", (F.col("first_line") + F.col("n_lines")).alias("line"))
    ).alias("first_end")


def _has_earlier_occurrence() -> Column:
    return F.coalesce(
        F.struct("doc_id", F.col("first_line").alias("line")) >= F.col("first_end"),
        F.lit(False),
    )


def _with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting either side. Tables that grow with the corpus aren't broadcast."""
    return df.hint("shuffle_hash")


def _with_first_occurrences(chunks: DataFrame, min_lines: int) -> DataFrame:
    """Add `first_end`, where a digest's first occurrence ends, to repeated chunks of at least `min_lines` lines."""
    eligible_chunks = chunks.where(F.col("n_lines") >= min_lines)
    digest_stats = eligible_chunks.groupBy("digest").agg(
        _first_end(), F.count("*").alias("copies")
    )
    repeated_digests = store(
        digest_stats.where("copies > 1").drop("copies"), "repeated-chunks"
    )
    return store(
        lookup(chunks, _with_shuffle_hash_hint(repeated_digests), "digest"),
        "line-chunks",
    )


def _find_repeated_windows(chunks: DataFrame, min_lines: int) -> DataFrame:
    """Return the windows whose rolling hash is repeated, excluding those inside a chunk with an earlier occurrence."""
    in_duplicate_chunk = _has_earlier_occurrence() & (
        F.col("step") + min_lines <= F.col("n_lines")
    )
    window_columns = alias_columns(
        first_line=F.col("first_line") + F.col("step"), n_lines=F.lit(min_lines)
    )
    windows = chunks.select("*", F.posexplode("windows").alias("step", "rolled")).where(
        ~in_duplicate_chunk
    )
    windows = windows.select("doc_id", *window_columns, "rolled")
    repeated_hashes = store(
        windows.groupBy("rolled").count().where("count > 1").drop("count"),
        "repeated-windows",
    )
    return lookup(
        windows, _with_shuffle_hash_hint(repeated_hashes), "rolled", "inner"
    ).select(*_SPAN_COLUMNS)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first_line", "n_lines"))).alias("spans")
    )


def _verify_duplicate_spans(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate `spans` that match an earlier span byte for byte, along with their `content`."""

    def extract_span_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            return span.withField(
                "content",
                F.array_join(F.slice(lines, span.first_line + 1, span.n_lines), "\n"),
            )

        return F.transform("spans", with_content)

    candidate_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(candidates, F.size("spans")), "doc_id"
    )
    span_contents = candidate_docs.select(
        "doc_id", F.inline(let(F.split("text", "\n"), extract_span_contents))
    )
    span_contents = store(
        span_contents.withColumn("digest", F.xxhash64("content")), "suspect-chunks"
    )
    first_occurrences = store(
        span_contents.groupBy("digest", "content").agg(_first_end()), "original-chunks"
    )
    return lookup(
        span_contents,
        _with_shuffle_hash_hint(first_occurrences),
        "digest",
        "inner",
        also_on=["content"],
    ).where(_has_earlier_occurrence())


def _merge_nonblank_runs(chunks: DataFrame) -> DataFrame:
    """Merge overlapping chunks into runs `(doc_id, first_line, n_lines)` and drop whitespace-only runs."""
    doc_window = Window.partitionBy("doc_id").orderBy("first_line", "n_lines")
    start = F.col("first_line")
    end = F.col("first_line") + F.col("n_lines")
    prev_max_end = F.coalesce(
        F.max(end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    flagged_df = chunks.select(
        *_SPAN_COLUMNS,
        *alias_columns(
            has_word=F.col("content").rlike(WORD_PATTERN), opens=start >= prev_max_end
        ),
    )
    numbered_df = flagged_df.withColumn("run", F.count_if("opens").over(doc_window))
    aggregations = alias_columns(
        first_line=F.min(start),
        n_lines=F.max(end) - F.min(start),
        has_word=F.bool_or("has_word"),
    )
    return (
        numbered_df.groupBy("doc_id", "run")
        .agg(*aggregations)
        .where("has_word")
        .select(*_SPAN_COLUMNS)
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(
                span.first_line, span.first_line + span.n_lines - 1
            ),
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(spans) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
