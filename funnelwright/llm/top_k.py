"""Exact maximum inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.llm.batches import groups, iter_key_runs
from funnelwright.llm.corpus import deduplicate_by_key
from funnelwright.operators.reshape import alias_columns, union_by_name

_MIN_SHARD_VALUES = 1 << 19
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 4096

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to the integer floor(scale * x), returning `(vec_id, vector)`.

    Drops rows with a null id, a null embedding, or a null or non-finite component. Rows are deduplicated by id (see
    `deduplicate_by_key`), and other columns are ignored.
    """
    is_valid = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    ).where(is_valid)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_values: int = 1 << 23,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `(query_id, rank, vec_id, score)`.

    Both inputs have the output schema of `quantize`: a unique `vec_id` and an integer `vector` of any length. A query
    excludes the vector with its own id, and returns all others if there are fewer than `k`. Ranks start at 1, and ties
    are broken by the smaller id. Shorter vectors are zero-padded. Scores are exact, but are clipped to the int64
    range. The result is empty if either input is empty.

    Each vector is shuffled once, to a shard of at most about `shard_values` components, whose index is built once.
    Queries are streamed through every shard in compressed blocks of about `block_values` components, and only each
    shard's top `k` hits per query are merged. Nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    total_values = num_vectors * (max_dim or 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total_values / shard_values),
        min(parallelism, total_values // _MIN_SHARD_VALUES),
        1,
    )

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded_lengths = np.maximum(
                pc.list_value_length(batch["values"]).to_numpy(), max_dim or 1
            )
            for start, end in iter_key_runs(np.cumsum(padded_lengths) // block_values):
                yield pa.record_batch(
                    {"queries": [_serialize_compressed(batch[start:end])]}
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, "shard"):
            yield from search_shard(shard, k)

    vector_columns = alias_columns(
        id=F.col("vec_id").cast("long"), values=F.col("vector").cast("array<long>")
    )
    sharded_vectors = vectors.select(
        *vector_columns,
        F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int").alias("shard"),
    )
    query_blocks = queries.select(vector_columns).mapInArrow(
        serialize_queries, "queries binary"
    )
    replicated_queries = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    partitioned_df = union_by_name(
        [sharded_vectors, replicated_queries]
    ).repartitionById(num_shards, "shard")
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", F.col("queries").isNotNull()
    )
    hits = sorted_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_shard(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits in one shard. Vector rows `(id, values)` must precede the `queries` blocks."""
    vector_batches, ids, index = [], None, None
    for batch in batches:
        if batch["queries"].null_count:
            vector_batches.append(batch.filter(batch["queries"].is_null()))
        for block in batch["queries"].drop_null():
            if vector_batches:
                (ids, index), vector_batches = _build_shard_index(vector_batches), []
            if index:
                yield _search_shard(
                    ids,
                    index,
                    pa.ipc.open_stream(block.as_buffer()).read_next_batch(),
                    k,
                )


class SortedLists:
    """Index of `vectors` rows sorted by each dimension and by norm. `accesses` counts the inner products computed."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = _l2_norms(vectors)
        self.accesses = 0
        self._rising = np.argsort(vectors, axis=0).astype(np.int32)
        self._falling = self._rising[::-1]
        self._longest = np.argsort(-self.norms)

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top `k` keys `score * num_rows - row`, ignoring its row in `excluded_rows`.

        The sorted lists are scanned in lockstep, descending for positive query weights and ascending for negative
        ones, and every visited row is scored in full. The last values read give an upper bound on the key of any
        unseen row, so a query terminates once its kth key reaches that threshold. The row number acts as an extra list
        that breaks ties. The norm is another: by Cauchy-Schwarz, no unseen row can score more than the last norm read
        times the query's norm. Missing hits are returned as negative infinity.
        """
        num_rows = self.vectors.shape[0]
        dimensions = np.arange(self.vectors.shape[1])
        top_keys = np.full((len(queries), k), -math.inf, queries.dtype)
        query_norms = _l2_norms(queries) * (1 + 1e-9)
        active, is_seen, depth = np.arange(len(queries)), np.zeros(num_rows, bool), 0
        while len(active) and not is_seen.all():
            weights = queries[active]
            scan_range = slice(depth, depth := min(num_rows, depth + depth // 2 + k))
            is_candidate = np.zeros(num_rows, bool)
            is_candidate[scan_range] = is_candidate[self._longest[scan_range]] = True
            is_candidate[self._falling[scan_range, (weights > 0).any(0)]] = (
                is_candidate[self._rising[scan_range, (weights < 0).any(0)]]
            ) = True
            new_rows = np.flatnonzero(is_candidate & ~is_seen)
            is_seen |= is_candidate
            self.accesses += len(active) * len(new_rows)
            for start in range(0, len(new_rows), _CANDIDATE_BATCH_SIZE):
                rows = new_rows[start : start + _CANDIDATE_BATCH_SIZE]
                scores = _clip_to_int64(
                    weights @ self.vectors[rows].astype(queries.dtype).T
                )
                keys = scores * num_rows - rows.astype(queries.dtype)
                keys[excluded_rows[active, None] == rows] = -math.inf
                top_keys[active] = np.partition(
                    np.hstack([top_keys[active], keys]), -k
                )[:, -k:]
            bounds = (
                self.vectors[order[depth - 1], dimensions]
                for order in (self._falling, self._rising)
            )
            upper_bounds, lower_bounds = (
                values.astype(queries.dtype) for values in bounds
            )
            threshold = _clip_to_int64(
                np.maximum(weights, 0) @ upper_bounds
                + np.minimum(weights, 0) @ lower_bounds
            )
            kth_key = top_keys[active].min(axis=1)
            norm_bound = query_norms[active] * self.norms[self._longest[depth - 1]]
            active = active[
                (kth_key < threshold * num_rows - depth)
                & (kth_key.astype(float) <= norm_bound * num_rows)
            ]
        return top_keys


def _build_shard_index(
    vector_batches: list[pa.RecordBatch],
) -> tuple[pa.Array, SortedLists]:
    vectors = pa.Table.from_batches(vector_batches).sort_by("id")
    return vectors["id"].combine_chunks(), SortedLists(
        _to_padded_matrix(vectors["values"])
    )


def _search_shard(
    ids: pa.Array, index: SortedLists, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    num_rows, dim = index.vectors.shape
    weights = _to_padded_matrix(queries["values"], dim)
    # Doubles represent integers exactly below 2 ** 53. Larger keys need Python's arbitrary-precision integers.
    score_bound = (
        max(index.norms.max(), 1) * np.abs(weights.astype(float)).sum(axis=1).max()
    )
    weights = weights.astype(float if (score_bound + 1) * num_rows < 2**52 else object)
    excluded_rows = pc.index_in(queries["id"], ids).fill_null(-1).to_numpy()
    chunks = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(excluded_rows), _QUERY_BATCH_SIZE)
    ]
    keys = np.vstack(
        [index.search(weights[chunk], excluded_rows[chunk], k) for chunk in chunks]
    )
    query_indices, hit_indices = np.nonzero(keys != -math.inf)
    negated_keys = -keys[query_indices, hit_indices]
    rows = (negated_keys % num_rows).astype(np.int64)
    scores = (-(negated_keys // num_rows)).astype(np.int64)
    return pa.record_batch(
        [queries["id"].take(query_indices), ids.take(rows), scores], schema=_HITS_SCHEMA
    )


def _serialize_compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -(1 << 63), (1 << 63) - 1) if scores.dtype == object else scores
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to `width` (by default, the longest list's length)."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), max(width or 0, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]
