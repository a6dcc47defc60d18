"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "Two Words",
    "  leading and trailing  \n",
    "ÉCOLE İstanbul ΟΔΟΣ straße K",
    "no\u00a0break\u2003space\x1cand\x85others\x0bvertical\x0cfeed",
    "nul \x00 and 😀 𝔘 漢字かな e\u0301 \u0301alone",
    "it's 12,345.67 <|endoftext|> <s> can't;\r\n",
    "a" * 300,
    "ab " * 100,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row rest place slot block spans content digest rank shard count vector cohort score changed".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, num_words: int) -> str:
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "tion",
        "ble",
        "é",
        "ly",
        "ou",
        "st",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_paragraphs(
    rng: random.Random, num_lines: int, words_per_line: int = 12
) -> str:
    return "\n".join(
        prose(rng, words_per_line).capitalize() + "." for _ in range(num_lines)
    )


def junk(rng: random.Random, num_words: int) -> str:
    """Generate deliberately corrupted text with all caps, excess symbols or repeated words."""
    corrupt_word = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + "$$$",
            lambda word: " ".join([word] * 4),
        ]
    )
    return " ".join(map(corrupt_word, prose(rng, num_words).split()))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "with.dot", *extra_columns]
        }
    )
