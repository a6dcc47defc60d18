"""Group spelling variants in a corpus by mapping each rare word to a much more frequent word at edit distance 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import lower_ascii, store
from funnelwright.llm.trie_frontier import find_one_edit_pairs
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import lookup
from funnelwright.workspace import scratch_scope

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_RUN_PATTERN = "[A-Za-zÀ-ÿ]+"


def extract_letter_runs(
    docs: DataFrame, pattern: str = LETTER_RUN_PATTERN
) -> DataFrame:
    """Return one `(doc_id, word)` row per match of `pattern` in each full text, with A-Z lowercased.

    A null or empty text produces no rows. Duplicates and rows with a null id are included; other columns are ignored.
    """
    words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    # Fast path: for ASCII words, the built-in `lower` is equivalent and much faster.
    is_ascii = F.octet_length("word") == F.length("word")
    return words.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(lower_ascii("word"))
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` rows in `occurrences`:

    - `n` is its row count. `n_near` is the number of other qualifying words at edit distance 1 (one code point
      inserted, deleted or substituted).
    - `form` is the most frequent of those neighbours, with ties going to the first in code point order, provided it is
      at least `min_ratio` times as frequent as the word. `form_n` is its count. Otherwise both are null.
    - `root` is the word reached by following `form` transitively. It identifies the group, and is the word itself when
      `form` is null.

    Long words are not truncated. Null words and other columns are ignored, and empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with scratch_scope(occurrences.sparkSession) as persist_result:
        words = store(counts.where(F.col("n") >= min_count), "word-counts")
        pairs = find_one_edit_pairs(words)
        edges = pairs.union(pairs.select("neighbour", "word")).join(
            words.toDF("neighbour", "n"), "neighbour"
        )
        best = F.min(
            F.struct(*alias_columns(rarity=-F.col("n"), form="neighbour", form_n="n"))
        )
        candidates = words.join(
            edges.groupBy("word").agg(*alias_columns(n_near=F.count("*"), best=best)),
            "word",
            "left",
        )
        preferred = F.when(
            F.col("best.form_n") >= min_ratio * F.col("n"), F.col("best")
        )
        columns = alias_columns(
            form=preferred.form,
            root=F.coalesce(preferred.form, "word"),
            n="n",
            n_near=F.coalesce("n_near", F.lit(0)),
            form_n=preferred.form_n,
        )
        return persist_result(
            _resolve_roots(store(candidates.select("word", *columns), "word-forms")),
            "spelling-groups",
        )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping until none changes. Each iteration doubles the path length covered."""
    while True:
        next_roots = words.where(F.col("form").isNotNull()).select(
            alias_columns(root="word", further="root")
        )
        joined = store(lookup(words, next_roots, "root"), "word-roots")
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return words
        words = joined.withColumn("root", F.coalesce("further", "root")).select(
            words.columns
        )
