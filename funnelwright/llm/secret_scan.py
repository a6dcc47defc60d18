"""Detect and redact credentials, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import broadcast_if_small, store
from funnelwright.llm.expressions import let, cumulative_scan
from funnelwright.llm.trigrams import (
    MATCH_ALL,
    build_index,
    document_slot,
    search_index,
    build_trigram_query,
)
from funnelwright.operators.reshape import alias_columns

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string, byte_start: int, byte_end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. `pattern` is a regular expression that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture `group` is shorter than `min_length` characters are
    then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column to `docs` with the matches of all rules, sorted by start offset and then by rule order.

    Each match has its `kind`, the index of its `rule`, `start` and `end` offsets in code points, and `byte_start` and
    `byte_end`. End offsets are exclusive.

    Each pattern is compiled to a Boolean query over trigram postings and runs only on the documents that satisfy it. A
    rule with no required trigrams runs on every text. `index` may be a materialized `trigrams.build_index` result for
    these documents; otherwise an index is built for the trigrams that the rules use.

    All rows are returned, including duplicates and rows with a null id. A null or empty text has no secrets, and long
    texts are not truncated. Other columns pass through, except that an existing `secrets` column is replaced. Empty
    input produces empty output.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    rows = docs.drop("secrets").select(
        F.struct("*").alias("row"), document_slot().alias("slot")
    )
    if queries:
        if index is None:
            index = build_index(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = store(
            search_index(index, list(queries.values())), "secret-candidates"
        )
        candidates = broadcast_if_small(candidates, F.size("candidates"))
        rows = rows.withColumn("block", F.shiftright("slot", 6)).join(
            candidates, "block", "left"
        )

    text = F.col("row.text")
    empty_spans = F.array().cast(_SPANS_TYPE)
    spans_per_rule = []
    for rule_index, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if rule in queries:
            bitmap = F.col("candidates")[list(queries).index(rule)]
            has_match = (
                F.getbit(bitmap, F.pmod("slot", F.lit(64)).cast("int")).eqNullSafe(1)
                & has_match
            )
        spans_per_rule.append(
            F.when(has_match, _find_match_spans(text, rule, rule_index)).otherwise(
                empty_spans
            )
        )
    return rows.select(
        "row.*", F.sort_array(F.concat(empty_spans, *spans_per_rule)).alias("secrets")
    )


def redacted(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each of the `secrets` in `text` with `placeholder`. Overlapping secrets share one placeholder."""

    def replace_spans(text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def redact_segment(secret: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                secret.byte_start >= prev_end,
                F.concat(slice_text(prev_end, secret.byte_start), F.lit(placeholder)),
            )

        return F.concat_ws(
            "",
            F.transform(secrets, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text_bytes)),
        )

    ends = cumulative_scan(secrets["byte_end"], F.greatest)
    redacted_text = let(
        text.cast("binary"),
        lambda text_bytes: let(
            ends, lambda max_ends: replace_spans(text_bytes, max_ends)
        ),
    )
    return F.when(F.size(secrets) > 0, redacted_text).otherwise(text)


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's match spans. Spark doesn't return match offsets, so they are summed from gap and match lengths."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_span(match: Column, end: Column, byte_end: Column) -> Column:
        fields = alias_columns(
            start=end - F.length(match.whole),
            rule=F.lit(rule_index),
            end=end,
            kind=F.lit(rule.kind),
            byte_start=byte_end - F.octet_length(match.whole),
            byte_end=byte_end,
        )
        return F.when(F.length(match.value) >= rule.min_length, F.struct(*fields))

    def compute_spans(matches: Column) -> Column:
        ends = cumulative_scan(
            F.transform(
                matches, lambda match: F.length(F.concat(match.gap, match.whole))
            ),
            add,
        )
        byte_ends = cumulative_scan(
            F.transform(
                matches, lambda match: F.octet_length(F.concat(match.gap, match.whole))
            ),
            add,
        )
        offsets = F.zip_with(
            ends, byte_ends, lambda end, byte_end: F.array(end, byte_end)
        )
        return F.array_compact(
            F.zip_with(
                matches,
                offsets,
                lambda match, offset: build_span(match, offset[0], offset[1]),
            )
        )

    return let(F.filter(parts, lambda part: part.whole.isNotNull()), compute_spans)
