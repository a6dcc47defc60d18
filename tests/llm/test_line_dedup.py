import random

import pytest
from pyspark.sql import functions as F

from funnelwright.llm.line_dedup import line_chunks, remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_paragraphs,
    with_conflicting_columns,
)


def corpus(seed):
    rng = random.Random(seed)
    passage = generate_paragraphs(rng, 30)
    texts = [
        f"{generate_paragraphs(rng, rng.randint(1, 9))}\n{passage}\n{generate_paragraphs(rng, 2)}"
        for _ in range(20)
    ]
    texts += [
        "\n".join(rng.choices(["a", "b", "c", "", " "], k=rng.randrange(30)))
        for _ in range(40)
    ]
    return dict(
        enumerate([*texts, f"{passage}\n{passage}", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )


def run_line_dedup(spark, texts, min_lines=2, **options):
    result = remove_repeated_lines(
        documents(spark, texts.items()), min_lines, **options
    )
    return dict(result.select("doc_id", "text").collect())


def get_chunk_boundaries(spark, *texts):
    chunks = sorted(
        line_chunks(
            documents(spark, enumerate("\n".join(lines) for lines in texts))
        ).collect()
    )
    return [
        [chunk.first_line for chunk in chunks if chunk.doc_id == doc_id]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_each_text_and_dedup_keeps_first_occurrence(spark, min_lines):
    texts = corpus(min_lines)
    chunks = sorted(line_chunks(documents(spark, texts.items()), min_lines).collect())
    assert all(1 <= chunk.n_lines <= 4 * min_lines for chunk in chunks)
    for doc_id, text in texts.items():
        n_lines = (text or "").count("\n") + 1
        covered_lines = [
            chunk.first_line + offset
            for chunk in chunks
            if chunk.doc_id == doc_id
            for offset in range(chunk.n_lines)
        ]
        assert covered_lines == list(range(n_lines if n_lines >= min_lines else 0))
    assert (
        run_line_dedup(spark, texts, min_lines)
        == brute_force.remove_duplicate_lines(texts, min_lines)
        != texts
    )


def test_shuffle_and_salted_joins_match_brute_force(
    spark, nothing_broadcast, hot_keys_everywhere
):
    assert run_line_dedup(spark, corpus(1)) == brute_force.remove_duplicate_lines(
        corpus(1), 2
    )


def test_inserted_line_shifts_only_nearby_chunk_boundaries(spark):
    lines = generate_paragraphs(random.Random(4), 400).split("\n")
    before, after = get_chunk_boundaries(
        spark, lines, [*lines[:200], "An inserted line.", *lines[200:]]
    )
    assert 60 < len(before) < 100
    changed_boundaries = set(before) ^ {
        boundary - (boundary > 200) for boundary in after
    }
    assert all(abs(boundary - 200) <= 10 for boundary in changed_boundaries)


def test_chunk_boundaries_align_to_start_of_identical_line_run(spark):
    rng = random.Random(5)
    prefixes = [
        generate_paragraphs(rng, n_lines).split("\n") for n_lines in range(3, 12)
    ]
    for prefix, boundaries in zip(
        prefixes,
        get_chunk_boundaries(spark, *(prefix + ["again"] * 40 for prefix in prefixes)),
    ):
        assert [
            boundary - len(prefix) for boundary in boundaries if boundary >= len(prefix)
        ] == [0, 8, 16, 24, 32]


def test_dedup_without_extend_leaves_edges_of_shifted_passage(spark):
    rng = random.Random(6)
    passage = generate_paragraphs(rng, 100)
    texts = {
        doc_id: f"{generate_paragraphs(rng, doc_id)}\n{passage}\n{generate_paragraphs(rng, 3)}"
        for doc_id in range(1, 9)
    }
    deduped = run_line_dedup(spark, texts, extend=False)
    remaining_counts = [
        len(set(deduped[doc_id].split("\n")) & set(passage.split("\n")))
        for doc_id in sorted(texts)
    ]
    assert remaining_counts[0] == 100 and 0 < max(remaining_counts[1:]) <= 20


def test_fully_removes_duplicate_passages_of_two_to_eight_lines(spark):
    rng, texts, expected = random.Random(3), {}, {}
    for doc_id, n_lines in enumerate([*range(2, 9)] * 20):
        passage = generate_paragraphs(rng, n_lines)
        n_before = rng.randint(1, 5)
        before = generate_paragraphs(rng, n_before)
        after = generate_paragraphs(rng, rng.randint(1, 5))
        texts[doc_id] = (
            f"{generate_paragraphs(rng, 3)}\n{passage}\n{generate_paragraphs(rng, 3)}"
        )
        texts[1000 + doc_id] = f"{before}\n{passage}\n{after}"
        expected |= {
            doc_id: (texts[doc_id], []),
            1000 + doc_id: (f"{before}\n{after}", [(n_before, n_lines)]),
        }
    result = remove_repeated_lines(documents(spark, texts.items())).collect()
    assert {row.doc_id: (row.text, row.removed_chunks) for row in result} == expected


def test_removes_blank_lines_only_within_duplicate_passages(spark):
    blank_lines = "\n" * 6
    texts = {
        1: f"a{blank_lines}b",
        2: f"c{blank_lines}d",
        3: f"a{blank_lines}b",
        4: f"e\na{blank_lines}b\nf",
        5: blank_lines,
        6: blank_lines,
    }
    assert run_line_dedup(spark, texts) == texts | {3: "", 4: "e\nf"}


def test_removes_shifted_passage_and_preserves_other_lines(spark):
    rng = random.Random(1)
    passage = generate_paragraphs(rng, 60)
    footer = "The same last line."
    prefixes = {doc_id: generate_paragraphs(rng, doc_id) for doc_id in range(1, 8)}
    texts = {
        doc_id: f"{prefix}\n{passage}\n{generate_paragraphs(rng, 1)}\n{footer}"
        for doc_id, prefix in prefixes.items()
    }
    result = dict(
        remove_repeated_lines(documents(spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert result.pop(1) == texts[1]
    for doc_id, text in result.items():
        assert text.startswith(prefixes[doc_id]) and text.endswith(footer)
        assert not set(text.split("\n")) & set(passage.split("\n"))


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: original_xxhash64(value) % 2)
    texts = {1: "a\nb", 2: "a\nc", 3: "a\nd", 4: "a\nB", 5: "a\nb"}
    result = remove_repeated_lines(documents(spark, texts.items())).select(
        "doc_id", "text"
    )
    assert dict(result.collect()) == texts | {5: ""}


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    long_text = "\n".join(f"line {line_number}" for line_number in range(60_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, "kept"),
        (3, "a lesser delivery"),
        (None, "no\nid"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_chunks")
    result = sorted(remove_repeated_lines(docs).collect())
    assert [row[:2] for row in result] == [
        (1, long_text),
        (2, ""),
        (3, "kept"),
    ] and result[0].spans == "extra"
    assert [sum(chunk.n_lines for chunk in row.removed_chunks) for row in result] == [
        0,
        60_000,
        0,
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_lines", [2, 3])
def test_long_run_of_identical_lines_keeps_only_first_chunk(spark, min_lines):
    def repeat_line(line, count):
        return "\n".join([line] * count)

    texts = {
        1: repeat_line("again", 1000),
        2: f"before\n{repeat_line('again', 181)}\nafter",
        3: repeat_line("twice", 2 * min_lines),
        4: repeat_line("not quite twice", 2 * min_lines - 1),
    }
    expected_changes = {
        1: repeat_line("again", min_lines),
        2: "before\nafter",
        3: repeat_line("twice", min_lines),
    }
    assert run_line_dedup(spark, texts, min_lines) == texts | expected_changes
