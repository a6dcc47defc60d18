import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from funnelwright.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    build_output_pieces,
)
from funnelwright.session import session_settings
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_paragraphs,
    with_conflicting_columns,
)


def expected_infilling_rows(rows, seed=1):
    results = [
        (doc_id, text or "", brute_force.apply_infilling(doc_id, text, seed))
        for doc_id, text in rows
    ]
    return [
        (doc_id, *fields, brute_force.sha256(fields[-1]), brute_force.sha256(text))
        for doc_id, text, fields in results
    ]


@pytest.mark.parametrize("piece_chars", [3, 7, 1 << 13])
def test_output_and_restored_text_match_brute_force(spark, piece_chars):
    rng = random.Random(1)
    partial_markers = [
        "".join(rng.choices(["<", ">", "P", "<S", "M>", "😀"], k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 3,
                *partial_markers,
                "has <M> inside",
                generate_paragraphs(rng, 5),
            ],
            -20,
        )
    )
    expected = expected_infilling_rows(rows)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows_equal(
            fill_in_middle(documents(spark, rows), piece_chars=piece_chars), expected
        )


def test_long_text_is_split_into_bounded_ordered_pieces(spark):
    rows = [(2**62, "long é😀\n" * 400_000), (5, "short")]
    assert_rows_equal(
        fill_in_middle(documents(spark, rows)), expected_infilling_rows(rows)
    )
    pieces_df = build_output_pieces(documents(spark, rows)).select(
        "document", "position", F.length("piece").alias("size")
    )
    pieces_by_doc = [
        list(group)
        for _, group in groupby(pieces_df.collect(), lambda row: row.document)
    ]
    assert len(pieces_by_doc) == 2 and max(map(len, pieces_by_doc)) > 390
    for doc_pieces in pieces_by_doc:
        assert [row.position for row in doc_pieces] == [
            0,
            *(row.position + row.size for row in doc_pieces[:-1]),
        ]
        assert max(row.size for row in doc_pieces) <= 1 << 13


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    rows = [(1, "the same text")] * 40 + [
        (1, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "n",
        "form",
        "document",
        "source",
        "facts",
        "start",
        "piece",
    )
    assert_rows_equal(fill_in_middle(docs), expected_infilling_rows(rows))


def test_config_controls_split_points_rates_and_markers(spark):
    rows = [(doc_id, "abcdefghij") for doc_id in range(30)]
    docs = documents(spark, rows)
    assert_rows_equal(
        fill_in_middle(docs, InfillingConfig(seed=2)),
        expected_infilling_rows(rows, seed=2),
    )
    spm_only_config = InfillingConfig(
        percent=100, spm_percent=100, markers=("<pre>", "<|middle|>", "<suf>")
    )
    for row in fill_in_middle(docs, spm_only_config).collect():
        assert row.output.startswith(
            "<suf>"
        ) and row.restored_sha256 == brute_force.sha256("abcdefghij")
    with pytest.raises(ValueError, match="markers"):
        InfillingConfig(markers=("<P>", "<P>", "S"))


def test_empty_input_returns_no_rows_and_plan_has_one_shuffle(spark):
    result_df = fill_in_middle(documents(spark, []), with_output=False)
    assert "output" not in result_df.columns and result_df.collect() == []
    plan = (
        fill_in_middle(documents(spark, [(1, "text")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
