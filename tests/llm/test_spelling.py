import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from funnelwright.llm import trie_frontier
from funnelwright.llm.spelling import group_spellings, extract_letter_runs
from funnelwright.llm.trie_frontier import (
    advance,
    get_outgoing_edges,
    find_one_edit_pairs,
    build_initial_frontier,
)
from tests.compare import assert_rows_equal
from tests.datasets import make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def words(spark, values):
    return make_dataframe(spark, "word string", [(value,) for value in values])


def expand_word_counts(**counts):
    return [word for word, count in counts.items() for _ in range(count)]


@pytest.mark.parametrize("is_large", [False, True])
def test_one_edit_pairs_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_broadcast")
    rng = random.Random(1)
    vocabulary = {
        "".join(rng.choices("abé😀", [5, 5, 1, 1], k=rng.randint(0, 10)))
        for _ in range(1200)
    }
    one_edit_pairs = (
        pair
        for pair in combinations(vocabulary, 2)
        if brute_force.is_one_edit_apart(*pair)
    )
    expected = [
        sorted(pair, key=lambda word: (len(word), word), reverse=True)
        for pair in one_edit_pairs
    ]
    assert len(expected) > 1000
    assert_rows_equal(find_one_edit_pairs(words(spark, vocabulary)), expected)


def test_each_level_joins_frontier_with_outgoing_edges(spark):
    vocabulary = words(spark, ["colors", "colours", "colons", "cables"])
    frontier = build_initial_frontier(vocabulary).where("trie = 6")
    assert {row.node for row in frontier.collect()} == {"col", "cab"}
    labels = []
    for _ in range(2):
        edges = get_outgoing_edges(frontier.where("not is_terminal"))
        labels.append({row.label for row in edges.collect()})
        frontier = spark.createDataFrame(
            advance(frontier.where("not is_terminal"), edges).toArrow()
        )
    assert labels == [{"les", "o"}, {"ns", "rs", "urs"}]
    assert_rows_equal(
        frontier.drop("trie"),
        [("colors", 6, "colons", 1, True), ("colours", 7, "colors", 1, True)],
    )


def test_prunes_most_edits_with_mismatched_suffixes(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = [
        f"stem{branch_char}{next_char}{rng.randrange(1000):03}"
        for branch_char in letters
        for next_char in "xy"
    ]
    frontier = build_initial_frontier(words(spark, vocabulary)).where("trie = 8")
    n_substitutions = 2 * len(list(combinations(letters, 2)))
    assert (
        advance(frontier, get_outgoing_edges(frontier)).where("edits = 1").count()
        < n_substitutions / 10
    )


def test_long_and_elongated_words_need_few_traversal_levels(spark, monkeypatch):
    advance_calls = []
    monkeypatch.setattr(
        trie_frontier, "advance", lambda *dfs: advance_calls.append(1) or advance(*dfs)
    )
    long_word = "ab" * 50_000
    elongated_words = ["n" + "o" * length for length in range(1, 300)]
    pairs = find_one_edit_pairs(
        words(
            spark,
            [
                long_word + "x" + long_word,
                long_word + "y" + long_word,
                long_word + long_word,
                *elongated_words,
            ],
        )
    )
    expected_lengths = [
        (200_001, 200_001),
        (200_001, 200_000),
        (200_001, 200_000),
        *((n + 1, n) for n in range(2, 300)),
    ]
    assert_rows_equal(
        pairs.select(F.length("word"), F.length("neighbour")), expected_lengths
    )
    assert len(advance_calls) <= 6


def test_preferred_forms_require_double_frequency_and_resolve_to_root(spark):
    tokens = expand_word_counts(
        abcde=3,
        abcdx=6,
        abcdxy=12,
        abcdxyz=24,
        zbcdxyz=47,
        plant=3,
        plank=6,
        plané=6,
        plane=2,
        pant=9,
    )
    expected = [
        ("abcde", "abcdx", "abcdxyz", 3, 1, 6),
        ("abcdx", "abcdxy", "abcdxyz", 6, 2, 12),
        ("abcdxy", "abcdxyz", "abcdxyz", 12, 2, 24),
        ("abcdxyz", None, "abcdxyz", 24, 2, None),
        ("zbcdxyz", None, "zbcdxyz", 47, 1, None),
        ("plant", "plank", "plank", 3, 2, 6),
        ("plank", None, "plank", 6, 2, None),
        ("plané", None, "plané", 6, 2, None),
    ]
    assert_rows_equal(
        group_spellings(words(spark, [*tokens, None, None, None])), expected
    )


def test_handles_edge_case_rows_and_skewed_roots(spark, hot_keys_everywhere):
    rng = random.Random(2)
    variant_chain = " ".join(
        expand_word_counts(Quick=24, quack=12, quacks=6, quarks=3, quick=1)
    )
    texts = [*EDGE_CASE_TEXTS * 3, "ÉÀ×÷ÿĀabc Straße's " * 3, variant_chain]
    rows = [*enumerate(texts), *[(None, prose(rng, 1500))] * 2, (0, prose(rng, 1500))]
    docs = with_conflicting_columns(
        documents(spark, rows), "word", "n", "root", "form", "node", "trie"
    )
    expected = brute_force.spelling_groups(
        word for _, text in rows for word in brute_force.alphabetic_tokens(text)
    )
    assert any(form and root != form for _, form, root, *_ in expected)
    assert_rows_equal(group_spellings(extract_letter_runs(docs)), expected)


def test_empty_table(spark):
    grouped_df = group_spellings(extract_letter_runs(documents(spark, [])))
    assert (
        grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and grouped_df.collect() == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(words(spark, []), min_ratio=1)
