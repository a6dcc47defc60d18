import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from funnelwright.llm.secret_scan import BASE_RULES
from funnelwright.session import session_settings
from funnelwright.workspace import SHARED_FOLDER_SETTING, materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    generate_paragraphs,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 150 clean and 50 low-quality texts, plus duplicates and a secret for the later stages to detect."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: generate_paragraphs(rng, 12) if doc_id < 150 else junk(rng, 120)
        for doc_id in range(200)
    }
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 150)) for doc_id in texts], "doc_id long, quality int"
    )
    single_line_text = prose(rng, 3000)
    texts |= {
        200: texts[0],
        201: f"{texts[1]}\n{generate_paragraphs(rng, 8)}",
        202: single_line_text,
        203: f"{single_line_text} on",
    }
    # This password is a dummy test value.
    texts[204] = (
        f"{generate_paragraphs(rng, 12)} password: made-up-value {prose(rng, 5)}"
    )
    make_documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), texts


def test_each_stage_processes_previous_stage_output(
    spark, planted, word_tokenizer, tmp_path
):
    data_dir, texts = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        rows = result.collect()
        assert result.dtypes == docs.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        stage_outputs.append({row.doc_id: row.text for row in rows})
        docs = result
    filtered, line_deduped, near_deduped, redacted = stage_outputs
    assert filtered == {
        doc_id: text for doc_id, text in texts.items() if not 150 <= doc_id < 200
    }
    assert {
        doc_id for doc_id in filtered if line_deduped.get(doc_id) != filtered[doc_id]
    } == {200, 201} and 200 not in line_deduped
    assert near_deduped == {
        doc_id: text for doc_id, text in line_deduped.items() if doc_id != 203
    }
    assert redacted == near_deduped | {
        204: texts[204].replace("password: made-up-value", "[SECRET]")
    }
    assert not any(brute_force.secrets(text, BASE_RULES) for text in redacted.values())

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            pieces = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert max(brute_force.sequence_lengths(pieces)) <= 4096
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        [*tokenizer.encode(redacted[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in sorted(redacted)
    ]
    assert (
        b"".join(row.ids for row in pieces)
        == np.concatenate(expected).astype("<u4").tobytes()
    )


def test_sequences_are_identical_without_broadcast_joins(spark, planted, request):
    data_dir, _ = planted
    broadcast_result = sorted(corpus_pipeline.run(spark, data_dir).collect())
    request.getfixturevalue("nothing_broadcast")
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == broadcast_result
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        plan = (
            stage(spark, docs, data_dir)._jdf.queryExecution().executedPlan().toString()
        )
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, planted, name, stage):
    data_dir, texts = planted
    long_text = generate_paragraphs(random.Random(2), 5000)
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, texts[5]),
        (6, texts[6]),
        (400, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "secrets", "removed_chunks", "component_id", "ids"
    )
    result = stage(spark, docs, data_dir)
    result_rows = result.collect()
    expected_copies = 1 if name in ("line_dedup", "simhash_near_dedup") else 2
    assert [
        sum(row.doc_id == doc_id for row in result_rows) for doc_id in (6, None)
    ] == [expected_copies, expected_copies - 1]
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes and all(
            set(row[5:]) == {"extra"} for row in result_rows
        )
        assert [row.text for row in result_rows if row.doc_id == 400] == [long_text]
    assert stage(spark, docs.limit(0), data_dir).collect() == []
