import random

import pytest
import zstandard

from funnelwright.llm import quality_classifier
from funnelwright.llm.quality_classifier import fit_classifier
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_paragraphs,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    return [
        (junk(rng, 120), 0) if i % 4 == 0 else (generate_paragraphs(rng, 12), 1)
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 240))
    docs = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "no id"),
            (900, None),
            (901, ""),
            (902, "split"),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, 0),
        (902, 0),
        (902, 1),
        (903, 1),
        (1, None),
    ]
    labels_df = spark.createDataFrame(
        [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA
    )
    return fit_classifier(with_conflicting_columns(docs, "label", "fold"), labels_df)


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 200))
    scores = dict(
        model.score(documents(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert (
        sum((scores[doc_id] >= 0.7) == label for doc_id, label in enumerate(labels))
        >= 196
    )
    assert sum(scores.values()) == pytest.approx(sum(labels), rel=0.03)


def test_scores_match_brute_force_compression_with_fitted_dictionaries(spark, model):
    rng = random.Random(5)
    texts = [
        generate_paragraphs(rng, 30 - noise_level) + junk(rng, 12 * noise_level)
        for noise_level in range(30)
    ]
    scores = [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]
    assert scores == pytest.approx(
        brute_force.compression_scores(texts, model.dictionaries, model.weights),
        rel=1e-9,
    )
    assert min(scores) < 0.1 < 0.9 < max(scores)


def test_dictionary_training_does_not_truncate_long_examples(spark):
    rng = random.Random(6)
    tail_phrase = "A motto that only the last kilobytes hold. "
    texts = [rng.randbytes(15_000).hex() + tail_phrase * 50 for _ in range(12)]
    labels = spark.createDataFrame([(doc_id, 1) for doc_id in range(12)], LABELS_SCHEMA)
    classifier = fit_classifier(documents(spark, enumerate(texts)), labels)
    assert all(
        tail_phrase.encode() in positive_dictionary
        for _, positive_dictionary in classifier.dictionaries
    )


@pytest.mark.parametrize("text", [text for text in EDGE_CASE_TEXTS if text])
def test_trains_dictionary_from_single_example(text):
    assert zstandard.ZstdCompressionDict(
        quality_classifier._train_dictionary([text.encode()], 110 << 10)
    ).dict_id()


def test_scores_every_row_based_only_on_text(spark, model):
    clean_text = generate_paragraphs(random.Random(3), 10)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (50, clean_text),
        (50, clean_text),
    ]
    scored = model.score(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.row == "extra" for row in scored
    )
    assert {row.score for row in scored if not row.text} == {0}
    assert len({row.score for row in scored if row.text == clean_text}) == 1


def test_scoring_does_not_truncate_long_texts(spark, model):
    rng = random.Random(4)
    prefix = generate_paragraphs(rng, 500)
    docs = documents(
        spark,
        [
            (1, prefix + generate_paragraphs(rng, 10_000)),
            (2, prefix + junk(rng, 100_000)),
        ],
    )
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert scores[1] > 0.7 > scores[2]


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.6, 0.9), ([(0, 0)], 0.1, 0.4)],
)
def test_small_training_set_gives_low_confidence_scores(spark, labels, low, high):
    docs = documents(spark, enumerate(["some words", "other words"]))
    scored = fit_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(
        docs
    )
    assert all(low <= row.score <= high for row in scored.collect())


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        fit_classifier(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
