"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Sample suffixes to choose splitters, then range-partition all suffixes by their leading bytes.
2. Sort each range in memory with multikey quicksort, so that equal windows become adjacent.
3. Salt suffixes that start with a splitter across all ranges adjoining that splitter. This avoids skew from passages
   with millions of copies. Their first occurrences in each range are then compared across range boundaries.

Hashes only select and route the representative suffixes. Every match is an exact byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.batches import bytes_and_offsets, groups, iter_key_runs
from funnelwright.llm.corpus import deduplicate_by_key, store, text_or_empty
from funnelwright.llm.suffixes import (
    ANCHOR_BYTES,
    Suffixes,
    anchored_suffixes,
    find_repeats,
    hash_pair,
)
from funnelwright.operators.skew import get_num_salt_buckets
from funnelwright.workspace import scratch_scope

MAX_MIN_BYTES = 1024

# These cap the sample at about half a million windows. If more buckets are needed, each range is hash-partitioned.
_MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 64

_SUFFIX_SHUFFLE_BATCH_SIZE = 400_000
_TEXT_BYTES_PER_TASK = 8 << 20

_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "contexts": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class _Splitters:
    """Range partitioner defined by sorted boundary `anchors` and `fanout`, the number of hash buckets per range."""

    anchors: np.ndarray
    fanout: int

    def route(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bucket id, and whether its anchor may also be routed to other buckets."""
        anchors = suffixes.anchors()
        range_ids = np.searchsorted(self.anchors, anchors)
        is_boundary = (range_ids < len(self.anchors)) & (
            np.append(self.anchors, b"")[range_ids] == anchors
        )
        range_counts = np.ones(len(anchors), np.int64)
        range_counts[is_boundary] += (
            np.searchsorted(self.anchors, anchors[is_boundary], "right")
            - range_ids[is_boundary]
        )
        location_hashes = hash_pair(
            suffixes.places["doc_id"].astype(np.uint64),
            suffixes.places["start"].astype(np.uint64),
        )
        anchor_hashes = hash_pair(*anchors.view(np.uint64).reshape(-1, 2).T)
        salts = (
            np.where(is_boundary, location_hashes, anchor_hashes) >> np.uint64(32)
        ).astype(np.int64)
        return (
            range_ids * self.fanout + salts % (range_counts * self.fanout),
            is_boundary,
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` spans `(start, end)` as UTF-8 byte
    offsets, and the `kept` bytes, which may be cut in the middle of a character. Matches are evaluated against the
    original input and never cross document boundaries. Repeats within a single document are kept. `bucket_bytes` is
    the amount of text whose suffixes a task sorts at once; it affects the execution plan but never the result.

    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and very long texts are searched in
    full. Rows with a null id are dropped, rows are deduplicated by id (see `deduplicate_by_key`), and other columns
    are ignored. Empty input produces empty output.
    """
    if not ANCHOR_BYTES <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(
            f"min_bytes must lie between {ANCHOR_BYTES} and {MAX_MIN_BYTES}."
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    texts = deduplicate_by_key(texts)
    with scratch_scope(docs.sparkSession) as persist_result:
        matches = store(
            _search_buckets(texts, min_bytes, bucket_bytes), "suffix-matches"
        )
        candidates = matches.where(F.col("window").isNotNull())
        first_docs = store(
            candidates.groupBy("window").agg(F.min("doc_id").alias("owner")),
            "boundary-windows",
        )
        cross_bucket_spans = (
            candidates.join(first_docs, "window")
            .where(F.col("doc_id") > F.col("owner"))
            .drop("owner")
        )
        spans = matches.where(F.col("window").isNull()).unionByName(cross_bucket_spans)
        packed_spans = F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias(
            "marks"
        )
        spans_by_doc = store(
            spans.repartition("doc_id").groupBy("doc_id").agg(packed_spans),
            "repeated-spans",
            persist_result,
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_marked_spans, schema
    )


def _search_buckets(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return duplicate spans (null `window`) and candidates whose `window` must still be compared across buckets."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    splitters = _sample_splitters(texts, window, total_bytes, buckets)
    # Several times the expected bucket size. Larger buckets are searched in chunks, each treated as its own bucket.
    max_suffixes = max(1, 8 * bucket_bytes // (window - ANCHOR_BYTES + 2))

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        blocks = (block for batch in batches for block in _iter_suffixes(batch, window))
        for suffixes, _ in _coalesce_suffix_batches(blocks, _SUFFIX_SHUFFLE_BATCH_SIZE):
            bucket_ids, _ = splitters.route(suffixes)
            order = np.argsort(bucket_ids, kind="stable")
            rows_by_bucket = [
                order[start:end] for start, end in iter_key_runs(bucket_ids[order])
            ]
            records = [
                (bucket_ids[rows[0]], *suffixes.take(rows).pack(compressor))
                for rows in rows_by_bucket
            ]
            yield pa.record_batch(list(map(list, zip(*records))), _SHUFFLE_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, "bucket"):
            records = (
                row
                for batch in bucket
                for row in batch.select(["places", "contexts"]).to_pylist()
            )
            for suffixes, is_complete in _coalesce_suffix_batches(
                (Suffixes.unpack(**record) for record in records), max_suffixes
            ):
                spans, candidates = find_repeats(
                    suffixes, splitters.route(suffixes)[1] | (not is_complete)
                )
                yield pa.record_batch(
                    spans | {"window": pa.nulls(len(spans["end"]), pa.binary())}
                )
                windows = pa.array(map(bytes, candidates.pop("window")), pa.binary())
                yield pa.record_batch(
                    candidates
                    | {"end": candidates["start"] + window, "window": windows}
                )

    num_partitions = min(
        buckets,
        max(get_num_salt_buckets(texts), math.ceil(total_bytes / _TEXT_BYTES_PER_TASK)),
    )
    return (
        texts.mapInArrow(
            partition_suffixes, "bucket int, places binary, contexts binary"
        )
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            search_partition, "doc_id long, start long, end long, window binary"
        )
    )


def _sample_splitters(
    texts: DataFrame, window: int, total_bytes: int, buckets: int
) -> _Splitters:
    num_ranges = min(buckets, _MAX_RANGES)
    stride = F.lit(total_bytes // (num_ranges * _SAMPLES_PER_RANGE) + 1).cast("long")
    first = F.pmod(F.xxhash64("doc_id"), stride) + 1
    last = F.length("text").cast("long") - window + 1
    starts = texts.select(
        "*",
        F.explode(F.when(first <= last, F.sequence(first, last, stride))).alias(
            "start"
        ),
    )
    sample = starts.select(
        "doc_id", F.substring("text", F.col("start").cast("int"), window).alias("text")
    ).toArrow()
    anchors = [
        block.anchors()
        for batch in sample.to_batches()
        for block in _iter_suffixes(batch, window)
    ]
    anchors = np.sort(np.concatenate([np.empty(0, f"S{ANCHOR_BYTES}"), *anchors]))
    quantiles = (
        anchors[np.arange(1, num_ranges) * len(anchors) // num_ranges]
        if len(anchors)
        else anchors
    )
    return _Splitters(quantiles, math.ceil(buckets / num_ranges))


def _iter_suffixes(batch: pa.RecordBatch, window: int) -> Iterator[Suffixes]:
    return anchored_suffixes(
        batch["doc_id"].to_numpy(), *bytes_and_offsets(batch["text"]), window
    )


def _coalesce_suffix_batches(
    parts: Iterable[Suffixes], target_size: int
) -> Iterator[tuple[Suffixes, bool]]:
    """Yield batches of about `target_size` suffixes, each with a flag for whether it contains the entire input."""
    buffer, count, is_complete = [], 0, True
    for part in filter(len, parts):
        if count >= target_size:
            merged = Suffixes.join(buffer)
            buffer = []
            count = 0
            is_complete = False
            yield merged, False
        buffer.append(part)
        count += len(part)
    if buffer:
        yield Suffixes.join(buffer), is_complete


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed_spans, deduped_texts = [], [], []
        for text, packed_spans in zip(
            map(pa.BinaryScalar.as_py, batch["text"]), batch["marks"]
        ):
            starts, ends = (
                _merge_spans(packed_spans.values.to_numpy())
                if packed_spans.is_valid
                else ([], [])
            )
            sizes.append(len(text))
            removed_spans.append(list(zip(starts, ends)))
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = (
            batch["doc_id"],
            pa.array(sizes, pa.int64()),
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(deduped_texts, pa.binary()),
        )
        yield pa.record_batch(list(columns), ["doc_id", "n_bytes", "removed", "kept"])


def _merge_spans(packed_spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans packed as `start << 32 | end`, and return their starts and ends."""
    packed_spans = np.sort(packed_spans)
    starts = packed_spans >> 32
    max_ends = np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
    is_gap = starts[1:] > max_ends[:-1]
    return (
        starts[np.append(True, is_gap)].tolist(),
        max_ends[np.append(is_gap, True)].tolist(),
    )
