import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelwright.llm.quality_rules import evaluate_quality, text_statistics
from funnelwright.llm.robust_covariance import chi_square_quantile, fit_mcd
from tests.datasets import make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_paragraphs,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#|é ", "a\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in range(4, 8)),
        prose(rng, 50_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    docs = documents(spark, enumerate(texts)).withColumns(
        {"lang": F.lit("en"), "source": F.lit("web")}
    )
    for row in text_statistics(docs).collect():
        expected = brute_force.word_statistics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected


def sources(rng):
    """Return `(text, lang, source)` rows by kind: a large source, a tabular source, a null source and outliers."""

    def make_clean_text():
        return generate_paragraphs(rng, rng.randint(3, 12))

    def make_table_text():
        return make_clean_text().replace(" ", " | ")

    return {
        "web": [(make_clean_text(), "en", "web") for _ in range(300)],
        "junk": [(junk(rng, 80), "en", "web") for _ in range(20)],
        "tables": [(make_table_text(), "en", "tables") for _ in range(55)],
        "unnamed": [(make_clean_text(), None, None) for _ in range(55)],
        "stray tables": [
            (make_table_text(), "en", "web"),
            (make_table_text(), None, None),
        ],
        "prose among tables": [(make_clean_text(), "en", "tables")],
        "rare prose": [
            (make_clean_text(), "en", "rare source"),
            (make_clean_text(), "another language", "web"),
        ],
        "rare tables": [
            (make_table_text(), "en", "rare source"),
            (make_table_text(), "rare language", "web"),
        ],
        "unfit": [
            (text, "en", "web")
            for text in ("too short", None, 2 * f"{make_clean_text()} ")
        ],
    }


def get_kept_flags_by_kind(spark, **options):
    cases = [
        (kind, row) for kind, rows in sources(random.Random(2)).items() for row in rows
    ]
    rows = [(doc_id, *row) for doc_id, (_, row) in enumerate(cases)]
    docs = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [*rows, *[rows[300]] * 400, (None, *rows[0][1:])]
    )
    results = evaluate_quality(
        with_conflicting_columns(docs, "kept", "distance", "n_words"), **options
    ).collect()
    assert len(results) == len(cases) + 401 and all(
        (row.distance is None) == row.base_failed for row in results
    )
    return {
        kind: {row.kept for row in results if cases[row.doc_id or 0][0] == kind}
        for kind, _ in cases
    }


def test_detects_outliers_per_language_and_source(
    spark, nothing_broadcast, hot_keys_everywhere
):
    kept_flags = get_kept_flags_by_kind(spark, prior_rows=0)
    assert kept_flags["web"] == kept_flags["tables"] == kept_flags["unnamed"] == {True}
    assert (
        kept_flags["junk"]
        == kept_flags["stray tables"]
        == kept_flags["prose among tables"]
        == kept_flags["unfit"]
        == {False}
    )


def test_language_and_corpus_priors_handle_sources_of_any_size(spark):
    kept_flags = get_kept_flags_by_kind(spark)
    assert (
        kept_flags["web"]
        == kept_flags["tables"]
        == kept_flags["unnamed"]
        == kept_flags["rare prose"]
        == {True}
    )
    assert (
        kept_flags["junk"]
        == kept_flags["stray tables"]
        == kept_flags["rare tables"]
        == kept_flags["unfit"]
        == {False}
    )


def test_rejects_multivariate_outlier_with_typical_marginals(spark):
    rng = random.Random(4)

    def make_text(n_capitals, n_periods):
        words = enumerate(prose(rng, 400).split())
        return " ".join(
            (word.title() if i < n_capitals else word) + "." * (i < n_periods)
            for i, word in words
        )

    # Inliers have as many periods as capitals. In the last text, each count is typical but their combination is not.
    texts = [
        make_text(n_sentences, n_sentences)
        for n_sentences in rng.choices(range(10, 200), k=400)
    ] + [make_text(50, 150)]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    results = sorted(
        evaluate_quality(make_dataframe(spark, DOCUMENTS_SCHEMA, rows)).collect()
    )
    assert [row.doc_id for row in results if not row.kept] == [400]
    vectors = np.array([brute_force.text_features(text)[:5] for text in texts])
    assert (
        np.abs((vectors[-1] - vectors.mean(axis=0)) / vectors.std(axis=0)).max() < 2.5
    )
    expected = brute_force.outlier_distances([row[1:] for row in rows])
    assert [row.distance for row in results] == pytest.approx(expected, rel=0.1)


def test_mcd_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[4.0, 1.6], [1.6, 1.0]])
    noise = [1e-6, 1e-6]
    inliers = rng.multivariate_normal([1, -2], covariance, 4000)
    samples = {
        "clean": inliers,
        "tainted": np.vstack([inliers, rng.normal([4, -9], 0.1, (900, 2))]),
        "alone": inliers[:1],
    }
    rows = [
        (cohort, vector, noise)
        for cohort, sample in samples.items()
        for vector in sample.tolist()
    ]
    points = make_dataframe(
        spark, "cohort string, vector array<double>, noise array<double>", rows
    )
    fitted = {row.cohort: row for row in fit_mcd(points, 2, tolerance=1e-4).collect()}
    scatter = {
        cohort: np.reshape(row.covariance, (2, 2)) for cohort, row in fitted.items()
    }
    assert scatter["alone"] == pytest.approx(3 * np.diag(noise), abs=1e-12)
    assert scatter["clean"] == pytest.approx(covariance, rel=0.12)
    assert scatter["tainted"] / scatter["tainted"][1, 1] == pytest.approx(
        covariance, rel=0.12
    )
    for cohort in ("clean", "tainted"):
        # Consistency factor: the central 75% of a bivariate normal sample has 1 / 1.859 of its variance.
        center, expected_scatter = brute_force.mcd(
            samples[cohort], np.array(noise), 1.859
        )
        assert fitted[cohort].center == pytest.approx(
            center, abs=0.02
        ) and center == pytest.approx([1, -2], abs=0.15)
        assert scatter[cohort] == pytest.approx(expected_scatter, rel=0.02)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert chi_square_quantile(0.75, 2) == pytest.approx(2.773, rel=0.01)


def test_empty_table(spark):
    assert evaluate_quality(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
