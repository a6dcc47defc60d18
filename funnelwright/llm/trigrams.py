"""A trigram inverted index, and Boolean queries that prefilter candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three lowercased ASCII
characters. Posting lists are stored as bitmaps over blocks of 64 consecutive ids, so frequent trigrams cause no skew
and lists can be intersected with bitwise operations.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that expands to more exact strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over `parts`: AND if `needs_all`, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given a map from trigram to posting bitmap."""
        bitmaps = [
            (
                F.coalesce(postings[part], F.lit(0))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        ]
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR,
            bitmaps or [F.lit(-1).cast("long")],
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that is satisfied by every text containing a match for `pattern`.

    Returns `MATCH_ALL` if no trigram is required, or if Python can't parse the pattern, as with Java-only regex
    syntax.
    """
    has_nested_class = re.search(r"\[[^\]]*(?:\[|&&)", re.sub(r"\\.", "", pattern))
    try:
        return (
            MATCH_ALL if has_nested_class else _sequence_to_query(syntax.parse(pattern))
        )
    except (re.error, OverflowError, RecursionError):
        return MATCH_ALL


def document_slot() -> Column:
    """Return a document's position in the bitmaps. Slot collisions only add false-positive candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the inverted index as postings `(trigram, block, documents)`.

    Bit i of `documents` is set if the document in slot `64 * block + i` contains the trigram. By default all trigrams
    are indexed, so the index can be reused for any rule. Passing `trigrams` builds a much smaller index of only those.
    """
    texts = docs.select(
        document_slot().alias("slot"), F.col("text").cast("binary").alias("bytes")
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    occurrences = texts.select(
        "slot", "bytes", F.explode(starts).alias("start")
    ).select(
        "slot", F.substring("bytes", F.col("start"), 3).cast("string").alias("spelling")
    )
    if trigrams is None:
        should_index = F.col("spelling").rlike(r"\A\p{ASCII}{3}\z")
    else:
        case_variants = {
            "".join(chars)
            for trigram in trigrams
            for chars in product(*zip(trigram, trigram.upper()))
        }
        should_index = F.col("spelling").isin(sorted(case_variants))
    lowercased = F.translate("spelling", string.ascii_uppercase, string.ascii_lowercase)
    return (
        occurrences.where(should_index)
        .groupBy(lowercased.alias("trigram"), F.shiftright("slot", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("documents"))
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each `block` that matches at least one query, with one document bitmap per query in `candidates`."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(
        F.collect_list(F.struct("trigram", "documents"))
    ).alias("postings")
    blocks = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    bitmaps = F.array(*(query.bitmap(F.col("postings")) for query in queries))
    return blocks.select("block", bitmaps.alias("candidates")).where(
        F.exists("candidates", lambda bits: bits != 0)
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | str]
) -> TrigramQuery:
    parts = set(parts)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts.discard(MATCH_ALL)
    if len(parts) == 1 and isinstance(single_part := next(iter(parts)), TrigramQuery):
        return single_part
    return TrigramQuery(needs_all, frozenset(parts))


def _sequence_to_query(items: Sequence[tuple]) -> TrigramQuery:
    """Convert a parsed regex sequence to a trigram query.

    Each segment that expands to a small set of exact strings requires all trigrams of at least one of those strings.
    """
    segments, subqueries = [{""}], []
    for item in items:
        exact_strings = _spellings([item])
        if exact_strings is None:
            subqueries.append(_regex_node_to_query(*item))
            segments.append({""})
        elif len(exact_strings) * len(segments[-1]) > _MAX_EXACT_STRINGS:
            segments.append(exact_strings)
        else:
            segments[-1] = {
                prefix + suffix for prefix in segments[-1] for suffix in exact_strings
            }
    return _combine_queries(
        True,
        [
            *subqueries,
            *(
                _combine_queries(False, map(_literal_to_query, segment))
                for segment in segments
            ),
        ],
    )


def _literal_to_query(text: str) -> TrigramQuery:
    return _combine_queries(
        True, (text[start : start + 3] for start in range(len(text) - 2))
    )


def _regex_node_to_query(opcode: object, argument: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _combine_queries(False, map(_sequence_to_query, argument[1]))
    if opcode is syntax.SUBPATTERN or (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and argument[0] > 0
    ):
        return _sequence_to_query(argument[-1])
    return MATCH_ALL


def _spellings(items: Sequence[tuple]) -> set[str] | None:
    """Return all strings a parsed sequence can match, lowercased, or None if there are too many or any is non-ASCII."""
    exact_strings = {""}
    for opcode, argument in items:
        if opcode is syntax.LITERAL and argument < 128:
            alternatives = [{chr(argument).lower()}]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{""}]
        elif opcode is syntax.IN:
            alternatives = [_spellings([member]) for member in argument]
        elif opcode is syntax.BRANCH:
            alternatives = [_spellings(branch) for branch in argument[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_spellings(argument[-1])]
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and argument[1] < _MAX_EXACT_STRINGS
        ):
            alternatives = [
                _spellings(list(argument[2]) * count)
                for count in range(argument[0], argument[1] + 1)
            ]
        else:
            return None
        if None in alternatives:
            return None
        exact_strings = {
            prefix + suffix
            for prefix in exact_strings
            for alternative in alternatives
            for suffix in alternative
        }
        if len(exact_strings) > _MAX_EXACT_STRINGS:
            return None
    return exact_strings
