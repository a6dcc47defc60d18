import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm import suffix_dedup
from funnelwright.llm.multikey import multikey_quicksort
from funnelwright.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def assert_matches_brute_force(result, texts, window=50):
    rows = result.collect()
    assert {row.doc_id: row.n_bytes for row in rows} == {
        doc_id: len((text or "").encode()) for doc_id, text in texts.items()
    }
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    }
    assert len(rows) == len(texts) and actual == brute_force.remove_duplicate_spans(
        texts, window
    )


def generate_overlapping_texts(seed):
    """Generate excerpts of one source, texts over a two-character alphabet, and a passage shared by a third of the documents."""
    rng = random.Random(seed)
    source = prose(rng, 400)
    shared_passage = prose(rng, 30)

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 48, 49, 50, 51, 120])] + prose(
            rng, rng.randrange(6)
        )

    texts = ["".join(random_excerpt() for _ in range(4)) for _ in range(60)] + [
        prose(rng, 2) + shared_passage for _ in range(50)
    ]
    texts += [
        "".join(rng.choices("a\x00", [30, 1], k=200)) for _ in range(15)
    ] + 2 * EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "window, bucket_bytes", [(50, 4 << 20), (50, 300), (16, 2000), (101, 5000)]
)
def test_passage_removal_matches_brute_force(spark, window, bucket_bytes):
    texts = generate_overlapping_texts(window + bucket_bytes)
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts.items()), window, bucket_bytes),
        texts,
        window,
    )


def test_hash_partitioned_ranges_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MAX_RANGES", 5)
    texts = generate_overlapping_texts(7)
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts.items()), bucket_bytes=1000),
        texts,
    )


def test_matches_respect_document_boundaries_and_keep_first_document(spark):
    passage = "".join(map(chr, range(48, 108)))
    texts = {
        1: passage[:30],
        2: passage[30:],
        3: f"{passage} {passage}",
        4: f"<{passage[:50]}>",
        5: passage[:49],
    }
    removed = dict(
        remove_repeated_passages(documents(spark, texts.items()))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rng = random.Random(2)
    long_text = prose(rng, 60_000)
    texts = {
        1: long_text,
        2: "x" * 20_000,
        2**40: prose(rng, 20_000) + long_text[100_000:] + "x" * 70,
    }
    rows = [*texts.items(), (1, long_text), (2, "a lesser delivery"), (None, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "marks", "kept", "start")
    assert_matches_brute_force(remove_repeated_passages(docs_df), texts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input(spark, texts):
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts.items())), texts
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 255]), min_size=4, max_size=4),
        )
    )
)
def test_multikey_quicksort_sorts_within_groups(rows):
    rows = [
        (group, np.repeat(key, 5).tolist())
        for group, key in sorted(rows, key=lambda row: row[0])
    ]
    keys = np.array([key for _, key in rows], np.uint8).reshape(-1, 20)
    order, run_starts = multikey_quicksort(
        keys, np.array([group for group, _ in rows], np.int64)
    )
    result = [rows[index] for index in order]
    assert sorted(order) == list(range(len(rows))) and result == sorted(rows)
    assert run_starts.tolist() == [
        index
        for index, row in enumerate(result)
        if index == 0 or row != result[index - 1]
    ]
