"""Filter out texts that are statistical outliers for their language and source, using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import WORD_PATTERN, store, text_or_empty, split_words
from funnelwright.llm.expressions import let
from funnelwright.llm.robust_covariance import (
    chi_square_quantile,
    excess_noise,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis_distance,
    with_precision,
)
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import size_aware_lookup
from funnelwright.workspace import scratch_scope

WINDOW_WORDS = 5
SHORT_WORD_CHARS = 3

# The (numerator, denominator) columns of each ratio feature used in the distance.
_RATIO_FEATURES = (
    ("n_short_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_DIMENSIONS = 1 + len(_RATIO_FEATURES)

# Smoothing term added to every denominator, so that one unusual word doesn't make a short text an outlier.
_PSEUDO_COUNT = 5


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the following counts for each row, computed over the full text:

    - `n_words`: words. `word_chars`: code points in those words. `n_short_words`: words of up to three code points.
    - `n_marks`: punctuation and symbols. `n_symbols`: characters in `#*$%&|<>`. `n_capitals`: uppercase letters.
    - `n_lines`: lines containing a word. `n_dup_lines`: such lines that duplicate an earlier one.
    - `n_repeat_words`: words covered by a repeated 5-gram. `n_echo_words`: words equal to the preceding word.
    """
    text = text_or_empty()

    def compute_word_stats(words: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = alias_columns(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_repeat_words=_count_repeated_words(words),
            n_echo_words=F.size(consecutive_repeats),
            n_short_words=F.size(
                F.filter(words, lambda word: F.length(word) <= SHORT_WORD_CHARS)
            ),
        )
        return F.struct(*counts)

    def compute_line_stats(lines: Column) -> Column:
        return F.struct(
            *alias_columns(
                n_lines=F.size(lines),
                n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
            )
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    char_patterns = {
        "n_marks": r"[\p{P}\p{S}]",
        "n_symbols": "[#*$%&|<>]",
        "n_capitals": r"\p{Lu}",
    }
    char_counts = [
        F.regexp_count(text, F.lit(pattern)).alias(name)
        for name, pattern in char_patterns.items()
    ]
    keys = ["doc_id", "lang", "source"]
    stat_structs = alias_columns(
        words=let(split_words(text), compute_word_stats),
        lines=let(lines, compute_line_stats),
    )
    stats = (
        docs.select(*keys, *char_counts, *stat_structs)
        .select("*", "words.*", "lines.*")
        .drop("words", "lines")
    )
    return stats.withColumns(
        {name: F.col(name).cast("long") for name in stats.columns if name not in keys}
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    confidence: float = 0.9999,
    support: float = 0.75,
    prior_rows: float = 100,
) -> DataFrame:
    """Return the `text_statistics` of each row, plus `base_failed`, `distance` and the `kept` flag.

    A text fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of its
    words are in repeated n-grams. Every other text gets a feature vector: the log of the mean word length, and the
    arcsine square root of the ratios of short words, consecutively repeated words, capitals, marks and duplicate lines.
    `distance` is its Mahalanobis distance from the minimum covariance determinant (MCD) estimate, fitted on a `support`
    fraction of the texts with the same language and source. For a text that is shorter than is typical of that cohort,
    the covariance is scaled up in proportion to its extra sampling noise. A text is kept unless its distance exceeds
    the `confidence` quantile expected under a multivariate normal distribution.

    Each source's estimate is shrunk toward its language's, and each language's toward the corpus's, with a prior weight
    of `prior_rows` texts. Every text can therefore be evaluated, even if it is the only one from its source. Texts with
    identical statistics are deduplicated before fitting, so that copies can't bias the estimate. A null language or
    source is treated as a distinct value.

    All rows are returned, including duplicates and rows with a null id; identical rows get identical results. A null or
    empty text has no words and fails, and long texts are not truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    stats = store(text_statistics(docs), "text-statistics").withColumn(
        "base_failed", base_failed
    )

    # Variance-stabilizing transforms: each feature's sampling variance then depends only on the text's length.
    totals = [F.col(total) + _PSEUDO_COUNT for _, total in _RATIO_FEATURES]
    ratios = [
        F.asin(F.sqrt(F.col(count) / total))
        for (count, _), total in zip(_RATIO_FEATURES, totals)
    ]
    feature_cols = {
        "vector": F.when(
            ~base_failed, F.array(F.log(F.try_divide("word_chars", n_words)), *ratios)
        ),
        "noise": F.array(
            F.try_divide(F.lit(1), "word_chars"), *(1 / (4 * total) for total in totals)
        ),
        "cohort": F.array(F.col("lang").cast("string"), F.col("source").cast("string")),
    }
    features = stats.withColumns(feature_cols)
    estimates = _fit_cohort_estimates(
        features.where(~base_failed).select(*feature_cols), support, prior_rows
    )

    distance = F.sqrt(
        F.abs(squared_mahalanobis_distance(_DIMENSIONS)) / excess_noise(_DIMENSIONS)
    ).alias("distance")
    is_inlier = F.col("distance") <= math.sqrt(
        chi_square_quantile(confidence, _DIMENSIONS)
    )
    scored = size_aware_lookup(features, estimates, "cohort").select(
        *stats.columns, distance
    )
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)


def _fit_cohort_estimates(
    points: DataFrame, support: float, prior_rows: float
) -> DataFrame:
    """Fit an estimate per `cohort` `[lang, source]`, shrunk toward `[lang]`, which is shrunk toward the corpus, `[]`."""
    cohort, depth = F.col("cohort"), F.size("cohort")
    with scratch_scope(points.sparkSession) as persist_result:
        prefixes = F.explode(
            F.array(*(F.slice(cohort, 1, length) for length in range(3)))
        )
        fitted = fit_mcd(
            store(points.distinct(), "text-vectors").withColumn("cohort", prefixes),
            _DIMENSIONS,
            support,
        )
        pooled = fitted.where(depth == 0)
        for length in (1, 2):
            children = fitted.where(depth == length).withColumn(
                "parent", F.slice(cohort, 1, length - 1)
            )
            pooled = store(
                shrink_estimates(children, pooled, _DIMENSIONS, prior_rows),
                "covariances",
            )
        return persist_result(
            with_precision(pooled, _DIMENSIONS).drop("covariance"), "covariances"
        )


def _count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by an n-gram that occurs more than once. Texts without one skip the sort."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), F.get(starts, i + 1) - start),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(*alias_columns(window=ngram, start=start)),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(let(F.sort_array(indexed), find_repeated_starts), count_covered),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return F.when(F.size(words) > WINDOW_WORDS, let(ngrams, count_repeats)).otherwise(0)
