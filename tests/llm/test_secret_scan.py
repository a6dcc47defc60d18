import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelwright.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    redacted,
    scan_secrets,
)
from funnelwright.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

RULES = BASE_RULES + FORMAT_RULES

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'😀 é token = "{HEX}" end',
    "PassWord: hunter2hunter2, API_KEY='abcdefgh' and apikey=short",
    "token=secret: abcdefghij",
    f"AKIA{'A' * 11} AKIA{'B' * 12} {HEX[1:]} {HEX}f{HEX}",
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY----- after",
    f"ghp_{'x' * 36} xoxb-{'1' * 10} AIza{'y' * 35} eyJ{'h' * 8}.eyJ{'p' * 8}.{'s' * 8}",
    "https://someone:made-up@example.com/path",
]


def collect_secrets(scanned_df):
    return [
        (row.text, [(secret.kind, secret.start, secret.end) for secret in row.secrets])
        for row in scanned_df.collect()
    ]


def holds(query, text):
    results = [
        part in text if isinstance(part, str) else holds(part, text)
        for part in query.parts
    ]
    return all(results) if query.needs_all else any(results)


def test_scan_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "passwd",
        "api_key",
        "=",
        ":",
        " ",
        '"',
        "é",
        "AKIA",
        "ABCDEF12",
        HEX[:16],
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS_WITH_SECRETS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(200)),
    ]
    edge_case_id_rows = [
        (None, TEXTS_WITH_SECRETS[0]),
        (3, TEXTS_WITH_SECRETS[1]),
        (3, TEXTS_WITH_SECRETS[1]),
        (-65, TEXTS_WITH_SECRETS[3]),
        (2**62, TEXTS_WITH_SECRETS[5]),
    ]
    rows = [*enumerate(texts), *edge_case_id_rows]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets", "candidates")
    )
    results = collect_secrets(scanned_df)
    assert len(results) == len(rows)
    assert all(spans == brute_force.secrets(text, RULES) for text, spans in results)
    assert {kind for _, spans in results for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert scanned_df.select("row", "slot", "candidates").first() == ("extra",) * 3


def test_redaction_replaces_overlapping_secrets_once(spark):
    many_secrets_text = f"é {HEX} " * 20_000
    texts = [
        TEXTS_WITH_SECRETS[0],
        TEXTS_WITH_SECRETS[1],
        "nothing here",
        "",
        None,
        HEX,
        many_secrets_text,
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), BASE_RULES)
    redacted_texts = dict(
        scanned_df.select(
            "doc_id", redacted(F.col("text"), F.col("secrets"), "#")
        ).collect()
    )
    expected = [
        '😀 é #" end',
        "#, #' and apikey=short",
        "nothing here",
        "",
        None,
        "#",
        "é # " * 20_000,
    ]
    assert redacted_texts == dict(enumerate(expected))


def test_full_index_supports_new_rules_and_prunes_documents(spark):
    docs = documents(
        spark, [(0, "the Badge-42"), (1, "bad edge"), (2, "BADGE-x"), (70, "é badge-7")]
    )
    index = build_index(docs)
    rule = SecretRule("badge", r"(?i)badge-\d+")
    assert dict(search_index(index, [build_trigram_query(rule.pattern)]).collect()) == {
        0: [0b101],
        1: [1 << 6],
    }
    assert dict(collect_secrets(scan_secrets(docs, [rule], index)))["é badge-7"] == [
        ("badge", 2, 9)
    ]
    assert not any(
        spans
        for _, spans in collect_secrets(scan_secrets(docs, [rule], index.limit(0)))
    )


def test_empty_table(spark):
    assert scan_secrets(documents(spark, []), BASE_RULES).collect() == []


@pytest.mark.parametrize(
    "pattern",
    ["[0-9]{32,}", "ab", "abc|d", "(abc)*", "a.c", r"\p{L}abc", "[a[b]]cd", "[^a]bc"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "cab", "[ab]", ".", r"\b"]),
    lambda inner: st.tuples(inner, inner).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "(%s|%s)" % pair)
    | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
        lambda pair: "(?:%s)%s" % pair
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "ab", "abc", "cab", " "]), max_size=6).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    for match in re.finditer(pattern, text):
        assert holds(build_trigram_query(pattern), match[0].lower())
