"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Identical fingerprints are deduplicated first. A vantage-point tree built on a sample partitions the distinct
fingerprints into shards. Each fingerprint is also replicated to the higher-numbered shards whose boundary is within the
maximum distance. Each shard indexes its home fingerprints in a local tree and queries it with both those and the
replicas. The sample only affects load balancing: no matching pair is missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.batches import groups
from funnelwright.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_key,
    store,
    text_or_empty,
)
from funnelwright.llm.vantage_tree import HammingIndex, VantagePointTree
from funnelwright.operators.graphs import connected_components
from funnelwright.operators.skew import get_num_salt_buckets
from funnelwright.workspace import scratch_scope

SEED = 42

# These cap the sample at about four million fingerprints. Once the shard limit is reached, shards get larger instead.
_MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 64

_TEXT_BATCH_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 20
_WHITESPACE = re.compile(rb"\s|\Z")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer. `text` must not be null.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` consecutive words is joined
    with spaces and hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text with fewer
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, text_bytes in zip(bits, map(pa.BinaryScalar.as_py, texts)):
            bit_counts, num_hashes = 0, 0
            for shingles in _iter_shingles(text_bytes, shingle_words):
                hashes = np.fromiter(
                    map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8"
                )
                set_bits = np.unpackbits(
                    hashes.view(np.uint8), bitorder="little"
                ).reshape(-1, 64)
                bit_counts = bit_counts + set_bits.sum(axis=0, dtype=np.int32)
                num_hashes = num_hashes + len(hashes)
            row[:] = bit_counts > num_hashes // 2
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return F.arrow_udf(simhash, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_rows: int = 500_000,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. `shard_rows` is the approximate
    number of distinct fingerprints indexed per task; it affects the plan but never the result.

    Null and empty texts have fingerprint 0, which is matched like any other, and long texts are not truncated. Rows with
    a null id are dropped, rows sharing an id count as one document (see `deduplicate_by_key`), and other columns are
    ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
    fingerprints = texts.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        store(fingerprints, "fingerprints"), max_distance, shard_rows
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_rows: int = 500_000
) -> DataFrame:
    """Group materialized `(doc_id, fingerprint)` rows with unique ids, as described in `group_near_duplicates`."""
    with scratch_scope(fingerprints.sparkSession) as persist_result:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        distinct = store(distinct, "distinct-fingerprints")
        components = connected_components(
            _build_edges(distinct.drop("copies"), max_distance, shard_rows)
        )
        min_ids = store(
            components.groupBy("component").agg(F.min("node").alias("smallest")),
            "component-ids",
        )
        members = store(
            components.join(min_ids, "component").select("node", "smallest"),
            "component-members",
        )
        # Most documents are singletons and need no label.
        duplicates = distinct.join(members, "node", "left").where(
            "copies > 1 OR smallest < node"
        )
        labels = store(
            duplicates.selectExpr("fingerprint", "coalesce(smallest, node) AS label"),
            "groups",
            persist_result,
        )
    labelled = fingerprints.join(labels, "fingerprint", "left")
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("label", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` group, preserving all columns."""
    with scratch_scope(docs.sparkSession) as persist_result:
        grouped = group_near_duplicates(docs, shingle_words, max_distance)
        duplicate_ids = grouped.where(F.col("doc_id") != F.col("component_id")).select(
            F.col("doc_id").alias("id")
        )
        duplicate_ids = broadcast_if_small(
            store(duplicate_ids, "near-duplicates", persist_result)
        )
    docs = deduplicate_by_key(docs)
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "left_anti")


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of `text` in batches, each covering about 1 MB of input."""
    words, num_words, start = [], 0, 0
    while start < len(text):
        end = _WHITESPACE.search(text, start + _TEXT_BATCH_BYTES).end()
        new_words = text[start:end].lower().split()
        words, num_words, start = (
            words[max(0, len(words) - size + 1) :] + new_words,
            num_words + len(new_words),
            end,
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < num_words < size:
        yield [b" ".join(words)]


def _build_edges(distinct: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Build `(node, other)` edges that give the same connected components as all pairs within `max_distance`."""
    num_rows = distinct.count()
    num_cores = distinct.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        _MAX_SHARDS,
        max(
            math.ceil(num_rows / shard_rows),
            min(num_cores, num_rows // _SAMPLES_PER_SHARD),
            1,
        ),
    )
    is_sampled = (
        F.pmod(
            F.xxhash64("fingerprint"),
            F.lit(num_rows // (num_shards * _SAMPLES_PER_SHARD) + 1),
        )
        == 0
    )
    tree = VantagePointTree(
        _column_as_uint64(distinct.where(is_sampled).select("fingerprint").toArrow()),
        num_shards,
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home_shards = tree.homes(_column_as_uint64(batch))
            for rows, leaves, gaps in tree.visits(
                _column_as_uint64(batch), max_distance
            ):
                # For a pair that spans two shards, only one side needs to be replicated.
                is_needed = leaves >= home_shards[rows]
                rows = rows[is_needed]
                leaves = leaves[is_needed]
                gaps = gaps[is_needed]
                routing_cols = (
                    leaves.astype(np.int32),
                    (gaps != 0).astype(np.int8),
                    gaps.view(np.int64),
                )
                names = [*batch.schema.names, "shard", "visiting", "gaps"]
                yield pa.record_batch([*batch.take(rows).columns, *routing_cols], names)

    def find_shard_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, "shard"):
            subgroups = groups(shard, "visiting")
            first_group = next(subgroups)
            if (first_batch := next(first_group))["visiting"][0].as_py() == 0:
                yield from _shard_spanning_forest(
                    pa.concat_batches([first_batch, *first_group]),
                    next(subgroups, ()),
                    max_distance,
                )

    return (
        distinct.mapInArrow(
            assign_shards,
            "fingerprint long, node long, shard int, visiting byte, gaps long",
        )
        .repartitionById(
            min(2 * num_shards, max(num_shards, get_num_salt_buckets(distinct))),
            "shard",
        )
        .sortWithinPartitions("shard", "visiting", "node")
        .mapInArrow(find_shard_edges, "node long, other long")
    )


def _shard_spanning_forest(
    home_rows: pa.RecordBatch, replicas: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs involving a home row, so the edge count is linear in the shard's rows."""
    index = HammingIndex(_column_as_uint64(home_rows))
    nodes = home_rows["node"].to_numpy()
    roots = np.arange(len(nodes))
    for queries in chain([home_rows], replicas):
        # Connect each query to one representative neighbour, and union all its other neighbours with that one.
        representatives = np.full(len(queries), -1)
        pairs = []
        num_buffered = 0
        for query_idx, match_idx in index.neighbours(
            _column_as_uint64(queries), max_distance, _column_as_uint64(queries, "gaps")
        ):
            representatives[query_idx] = np.where(
                representatives[query_idx] < 0, match_idx, representatives[query_idx]
            )
            pairs.append((representatives[query_idx], match_idx))
            if (num_buffered := num_buffered + len(match_idx)) >= _PAIR_BATCH_SIZE:
                roots = _union_find(roots, np.hstack(pairs))
                pairs = []
                num_buffered = 0
        roots = _union_find(roots, np.hstack(pairs)) if pairs else roots
        yield _edges_without_self_loops(
            queries["node"].to_numpy()[representatives >= 0],
            nodes[representatives[representatives >= 0]],
        )
    yield _edges_without_self_loops(nodes, nodes[roots])


def _union_find(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each pair's larger root to the smaller and compress paths until convergence."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _edges_without_self_loops(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": src[src != dst], "other": dst[src != dst]})


def _column_as_uint64(
    rows: pa.RecordBatch | pa.Table, column: str = "fingerprint"
) -> np.ndarray:
    return rows[column].to_numpy().view(np.uint64)
