"""Normalization of free-text values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: Column | str) -> Column:
    """Strip and lowercase `text` for case-insensitive comparison."""
    return F.lower(strip(text))


def fold_and_collapse_whitespace(text: Column | str) -> Column:
    """Apply `fold`, then collapse each run of internal whitespace to a single space."""
    return F.regexp_replace(fold(text), f"[{WHITESPACE}]+", " ")


@dataclass(frozen=True)
class LabelRule:
    """Maps text to `label` if its case-folded form has a substring in `contains` or exactly matches one of `equals`."""

    label: str
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()

    def matches(self, folded: Column) -> Column:
        return reduce(
            or_,
            [folded.contains(substring) for substring in self.contains],
            folded.isin(*self.equals),
        )


def standardize_label(
    text: Column | str, rules: Sequence[LabelRule], null_label: str
) -> Column:
    """Return the label of the first matching rule, the stripped text if none matches, or `null_label` for null."""
    folded = fold(text)
    labels = [F.when(rule.matches(folded), rule.label) for rule in rules]
    return F.coalesce(*labels, strip(text), F.lit(null_label))
