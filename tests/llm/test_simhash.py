import random

import numpy as np
import pytest

from funnelwright.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from funnelwright.llm.vantage_tree import HammingIndex, VantagePointTree
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def generate_clustered_fingerprints(seed):
    """Generate chains with up to four bit flips per step, a dense cluster, and a hot key on a third of the rows."""
    rng, fingerprints = random.Random(seed), []
    for _ in range(25):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(40)):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
                )
            )
    fingerprints += [
        fingerprints[0] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for _ in range(200)
    ]
    return fingerprints + [fingerprints[50]] * (len(fingerprints) // 2)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_and_groups_match_brute_force(spark, shingle_words):
    rng = random.Random(1)
    original = prose(rng, 800)
    long_text = f"{prose(rng, 2000)}\n" * 100
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        original.upper(),
        *(f"{original} {prose(rng, count)}" for count in range(0, 60, 3)),
    ]
    fingerprints = {
        doc_id: brute_force.simhash(text, shingle_words)
        for doc_id, text in enumerate(texts)
    }
    rows = group_near_duplicates(
        documents(spark, enumerate(texts)), shingle_words
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == brute_force.hamming_components(fingerprints, 2)


@pytest.mark.parametrize("reach, shard_rows", [(2, 20), (3, 500_000)])
def test_grouping_preserves_cross_shard_edges(spark, reach, shard_rows):
    values = generate_clustered_fingerprints(reach)
    fingerprints = dict(
        zip(random.Random(2).sample(range(-5000, 5000), len(values)), values)
    )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    grouped_df = group_fingerprints(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long"),
        reach,
        shard_rows,
    )
    assert dict(
        grouped_df.select("doc_id", "component_id").collect()
    ) == brute_force.hamming_components(fingerprints, reach)


def test_dedup_keeps_lowest_id_per_group_and_preserves_columns(spark):
    rows = [
        (4, "The same words"),
        (2, "the  SAME words"),
        (2, "the  SAME words"),
        (None, "x"),
        (5, None),
        (6, " "),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).select("text", "doc_id"), "fingerprint", "component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.component_id) for row in deduped_df.collect()) == [
        (2, "extra"),
        (5, "extra"),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_index_finds_exactly_the_pairs_within_hamming_radius(reach):
    points = np.unique(np.array(generate_clustered_fingerprints(4), np.uint64))
    pairs = [
        pair
        for batch in HammingIndex(points, leaf_size=4).neighbours(points, reach)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= reach))
    )


def mean_visits(tree, points):
    return sum(len(rows) for rows, _, _ in tree.visits(points, 2)) / len(points)


def test_triangle_inequality_bounds_prune_most_leaves():
    points = np.random.default_rng(5).integers(0, 2**64, 20_000, np.uint64)
    assert mean_visits(VantagePointTree(points, 512), points) < 0.06 * 512


def test_additive_bounds_improve_pruning_in_deep_trees():
    points = np.random.default_rng(6).integers(0, 2**64, 1 << 18, np.uint64)
    shallow_visits, deep_visits = (
        mean_visits(VantagePointTree(points, 1 << depth), points[:1000])
        for depth in (8, 16)
    )
    # With non-additive bounds, leaf visits grow 1.38x per level, or 13x over these eight levels.
    assert deep_visits < 6 * shallow_visits


def test_leaves_are_balanced_when_half_the_bits_are_constant():
    points = np.random.default_rng(7).integers(0, 2**32, 20_000, np.uint64) << 16
    assert (
        np.bincount(VantagePointTree(points, 64).homes(points)).max()
        < 1.5 * len(points) / 64
    )


@pytest.mark.parametrize("reach", [1, 2, 9])
def test_sharded_search_with_propagated_bounds_finds_all_neighbours(reach):
    points = np.unique(np.array(generate_clustered_fingerprints(8), np.uint64))
    shard_tree = VantagePointTree(points, 16)
    pairs = []
    rows, leaves, lower_bounds = map(
        np.concatenate, zip(*shard_tree.visits(points, reach))
    )
    assigned_leaves = shard_tree.homes(points)
    assert np.array_equal(lower_bounds == 0, leaves == assigned_leaves[rows])
    for leaf in np.unique(assigned_leaves):
        indexed_rows = np.flatnonzero(assigned_leaves == leaf)
        query_rows = rows[leaves == leaf]
        for query_idx, neighbour_idx in HammingIndex(
            points[indexed_rows], 2
        ).neighbours(points[query_rows], reach, lower_bounds[leaves == leaf]):
            pairs += zip(query_rows[query_idx], indexed_rows[neighbour_idx])
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= reach))
    )
