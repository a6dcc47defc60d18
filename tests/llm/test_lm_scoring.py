import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from funnelwright.llm.lm_scoring import score_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)

# Synthetic unigram vocabulary. The unknown and end-of-text tokens get the probability of the rarest piece.
PIECE_PROBABILITIES = {
    " ": 1 / 8,
    "a": 1 / 4,
    "b": 1 / 8,
    "ab": 1 / 8,
    " a": 1 / 8,
    "ba": 1 / 16,
    "aba": 1 / 16,
}
PRIOR = PIECE_PROBABILITIES | {"unknown": 1 / 16, "end": 1 / 16}


@pytest.fixture(scope="module")
def tiny_model(tmp_path_factory):
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for text, probability in PIECE_PROBABILITIES.items():
        model.pieces.add(piece=text.replace(" ", "▁"), score=math.log(probability))
    path = tmp_path_factory.mktemp("model") / "tiny.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def segmentations(text):
    if not text:
        return [["end"]]
    prefixes = [
        (piece, len(piece)) for piece in PIECE_PROBABILITIES if text.startswith(piece)
    ] or [("unknown", 1)]
    return [
        [piece, *rest]
        for piece, length in prefixes
        for rest in segmentations(text[length:])
    ]


def weighted_segmentations(text, probabilities):
    normalized = "".join(f" {word}" for word in split_words(lower_ascii(text)))
    return [
        (
            pieces,
            math.prod(map(probabilities.get, pieces))
            / 0x110000 ** pieces.count("unknown"),
        )
        for pieces in segmentations(normalized)
    ]


@pytest.mark.parametrize("passes", [0, 2])
def test_score_marginalizes_over_all_segmentations(spark, tiny_model, passes):
    texts = ["abab", "ABA ba", "aéb 😀", None, "ba ba", "baab b", ""]
    probabilities = PRIOR
    for _ in range(passes):
        expected_counts = Counter(
            {piece: 3 * probability for piece, probability in PRIOR.items()}
        )
        for text in texts[:5]:
            paths = weighted_segmentations(text, probabilities)
            for pieces, weight in paths:
                for piece in pieces:
                    expected_counts[piece] += weight / sum(
                        path_weight for _, path_weight in paths
                    )
        probabilities = {
            piece: count / expected_counts.total()
            for piece, count in expected_counts.items()
        }
    docs = documents(spark, enumerate(texts))
    scored = sorted(
        score_documents(
            docs, F.col("doc_id") < 5, tiny_model, passes, prior_pieces=3
        ).collect()
    )
    for column, weights in {
        "vocabulary_score": PRIOR,
        "adapted_score": probabilities,
    }.items():
        expected_scores = [
            math.log10(
                sum(weight for _, weight in weighted_segmentations(text, weights))
            )
            for text in texts
        ]
        assert [row[column] for row in scored] == pytest.approx(
            expected_scores, rel=1e-6
        )

    def subword_log_prob(word):
        prob_with_end = sum(
            weight for _, weight in weighted_segmentations(word, probabilities)
        )
        return math.log10(
            prob_with_end / probabilities["end"] if word else prob_with_end
        )

    expected_scores = brute_force.word_backoff_scores(
        texts, texts[:5], subword_log_prob
    )
    assert [row.score for row in scored] == pytest.approx(expected_scores, rel=1e-6)


def test_held_out_scores_match_word_model_for_in_vocabulary_words(spark, tiny_model):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab", k=12)) for _ in range(30)]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(40)]
    scored = score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") > 3, tiny_model
    )
    held_out = sorted(scored.collect())[:4]
    assert [row.score for row in held_out] == pytest.approx(
        [row.base_score for row in held_out], rel=0.01
    )


def test_token_probabilities_sum_to_at_most_one(spark, tiny_model):
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    docs = documents(spark, [(-1, "ab ab abba b ab b"), *enumerate(["", *words])])
    _, end_row, *word_rows = sorted(
        score_documents(docs, F.col("doc_id") < 0, tiny_model).collect()
    )
    assert (
        0.5
        < 10**end_row.score
        + sum(10 ** (row.score - end_row.score) for row in word_rows)
        <= 1
    )


@pytest.mark.parametrize("broadcast_words", [0, 30, 200_000])
def test_word_model_matches_brute_force_for_any_broadcast_limit(
    spark, tiny_model, broadcast_words
):
    rng = random.Random(1)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *(prose(rng, 40) for _ in range(40))]))
    rows = [*texts.items(), (4, "one"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "token", "is_training")
    scored = score_documents(
        docs, F.col("doc_id") % 3 > 0, tiny_model, 0, broadcast_words=broadcast_words
    ).collect()
    expected = brute_force.unigram_scores(
        texts, {doc_id for doc_id in texts if doc_id % 3}
    )
    assert len(scored) == len(texts) and all(
        row[1:5] == pytest.approx(expected[row.doc_id]) for row in scored
    )


def test_long_texts_and_long_words_do_not_underflow(spark, tiny_model):
    docs = documents(spark, [(1, "b" * 400_000), (2, "b " * 200_000)])
    scored = sorted(
        score_documents(docs, F.lit(None).cast("boolean"), tiny_model).collect()
    )
    expected = [
        n_pieces * math.log10(1 / 8) + math.log10(1 / 16)
        for n_pieces in (400_001, 400_000)
    ]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-6)
    assert [row[2:5] for row in scored] == [(0, 0, 0)] * 2


def test_held_out_prose_scores_higher_than_shuffled_characters(spark, piece_model):
    rng = random.Random(2)
    held_out_text = prose(rng, 200)
    texts = [
        held_out_text,
        "".join(rng.sample(held_out_text, len(held_out_text))),
        *(prose(rng, 200) for _ in range(100)),
    ]
    scored = sorted(
        score_documents(
            documents(spark, enumerate(texts)), F.col("doc_id") > 1, piece_model
        ).collect()
    )
    assert 0 > scored[0].score > scored[1].score
    assert 0 > scored[0].adapted_score > 0.7 * scored[1].adapted_score


def test_empty_table(spark, tiny_model):
    assert (
        score_documents(documents(spark, []), F.lit(True), tiny_model).collect() == []
    )
