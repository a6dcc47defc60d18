import math
import random

import numpy as np
import pyarrow as pa
import pytest

from funnelwright.llm import top_k
from funnelwright.llm.top_k import SortedLists, quantize, top_k_inner_products
from tests.datasets import make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search(spark, vectors, **options):
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    return sorted(
        map(
            tuple,
            top_k_inner_products(
                vectors_df, vectors_df.where("vec_id % 5 = 0"), **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "dimensions, spread, block_values", [(2, 3, 1 << 20), (3, 1, 100), (16, 200, 1000)]
)
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, dimensions, spread, block_values
):
    rng = random.Random(dimensions)
    samples = [
        [rng.randint(-spread, spread) for _ in range(dimensions)] for _ in range(200)
    ]
    samples += [samples[0]] * 100 + [[0] * dimensions] * 10
    vectors = dict(zip(rng.sample(range(-400, 400), len(samples)), samples))
    expected = brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 5
    )
    assert (
        search(
            spark,
            vectors,
            k=5,
            shard_values=block_values,
            block_values=block_values // 4,
        )
        == expected
    )


@pytest.mark.parametrize(
    "vectors",
    [
        {},
        {0: [1]},
        {0: [], 1: []},
        {0: [1, 2, 3], 1: [4], 2: [], 5: [-1, -1]},
        {0: [2**30, 1], 1: [2**30, 1], 2: [2**30, 2]},
    ],
    ids=["empty", "alone", "no dimensions", "ragged", "beyond doubles"],
)
def test_edge_case_vectors_match_brute_force(spark, vectors):
    assert search(spark, vectors) == brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 5
    )


def test_scores_are_clamped_to_int64_range(spark):
    assert search(spark, {0: [2**62], 1: [8], 2: [-8]}) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_quantize_floors_values_and_drops_invalid_rows(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, (6, []), (None, [1.0])], "vec_id long, embedding array<float>"
    )
    assert sorted(quantize(with_conflicting_columns(embeddings_df)).collect()) == [
        (1, [128, -1]),
        (6, []),
    ]


def test_threshold_terminates_search_early():
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(-1000, 1000, (count, 3)).astype(float) for count in (20_000, 10)
    )
    sorted_lists = SortedLists(vectors)
    top_keys = sorted_lists.search(queries, np.full(10, -1), 5)
    all_keys = queries @ vectors.T * len(vectors) - np.arange(len(vectors))
    assert np.array_equal(np.sort(top_keys), np.sort(all_keys)[:, -5:])
    assert sorted_lists.accesses < all_keys.size / 3


def test_norm_bound_terminates_search_early_in_high_dimensions():
    rng = np.random.default_rng(2)
    vectors, queries = (
        np.rint(rng.normal(0, 30, (n, 64)) * rng.lognormal(0, 1, (n, 1)))
        for n in (20_000, 10)
    )
    sorted_lists = SortedLists(vectors)
    top_keys = sorted_lists.search(queries, np.full(10, -1), 5)
    all_keys = queries @ vectors.T * len(vectors) - np.arange(len(vectors))
    assert np.array_equal(np.sort(top_keys), np.sort(all_keys)[:, -5:])
    assert sorted_lists.accesses < all_keys.size / 2


def test_handles_vectors_larger_than_shard_or_block_size(spark):
    rng = random.Random(3)
    vectors = {
        vec_id: rng.choices(range(-9, 10), k=rng.choice([3, 100_000]))
        for vec_id in range(8)
    }
    assert search(
        spark, vectors, shard_values=1000, block_values=1000
    ) == brute_force.top_k(vectors, [0, 5], 5)


def test_each_vector_is_shuffled_once_regardless_of_query_block_count(
    spark, monkeypatch
):
    vector_count = spark.sparkContext.accumulator(0)
    block_count = spark.sparkContext.accumulator(0)

    def count_shuffled_rows(batches, _):
        for batch in batches:
            vector_count.add(batch["queries"].null_count)
            block_count.add(batch["id"].null_count)
        return []

    monkeypatch.setattr(top_k, "search_shard", count_shuffled_rows)
    search(
        spark,
        {vec_id: [vec_id, 1] for vec_id in range(300)},
        shard_values=200,
        block_values=2,
    )
    assert (vector_count.value, block_count.value) == (300, 3 * 60)


def test_sorted_lists_are_built_once_per_shard(monkeypatch):
    build_sizes = []
    monkeypatch.setattr(
        top_k,
        "SortedLists",
        lambda vectors: build_sizes.append(len(vectors)) or SortedLists(vectors),
    )
    shard_vectors = pa.record_batch(
        {"id": range(10), "values": [[vec_id] for vec_id in range(10)]}
    )
    rows = shard_vectors.to_pylist() + [
        {"queries": top_k._serialize_compressed(shard_vectors[vec_id : vec_id + 1])}
        for vec_id in range(1, 8)
    ]
    batches = pa.Table.from_pylist(
        rows, shard_vectors.schema.append(pa.field("queries", pa.binary()))
    ).to_batches(4)
    hits = pa.Table.from_batches(top_k.search_shard(batches, 1))
    assert hits["score"].to_pylist() == [
        9 * vec_id for vec_id in range(1, 8)
    ] and build_sizes == [10]
