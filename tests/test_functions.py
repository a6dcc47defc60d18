"""Tests for column expressions. The malformed CSV text is synthetic."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelwright.analysis.vocabulary import CHANNEL_RULES
from funnelwright.functions.distributions import chi_square_p_value, student_t_p_value
from funnelwright.functions.numbers import (
    clip_lower,
    percent,
    rounded_ratio,
    snap_to_zero,
)
from funnelwright.functions.parsing import parse_csv_fields, parse_as
from funnelwright.functions.periods import period_range, period_start
from funnelwright.functions.text import (
    WHITESPACE,
    fold_and_collapse_whitespace,
    standardize_label,
)
from tests.datasets import make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over rows with columns `a` and `b` and collects the values."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in make_dataframe(spark, schema, rows).select(expression).collect()
        ]

    return evaluate_expression


def test_percent_rounds_exact_ties_away_from_zero(evaluate):
    assert evaluate(
        percent("a", "b"), "a long, b long", [(23, 80), (1, 3), (1, 0)]
    ) == [28.8, 33.3, None]
    assert evaluate(
        percent("a", "b", 2), "a long, b long", [(201, 20_000), (10**13, 10**13)]
    ) == [1.01, 100.0]


def test_rounded_ratio_matches_decimal_arithmetic(evaluate):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (1, 2, 3, 4, 8, 20, 40)
    ]
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert evaluate(rounded_ratio("a", "b", 1), "a long, b long", pairs) == expected


def test_clipping_preserves_nulls(evaluate):
    assert evaluate(clip_lower(F.col("a"), 0), "a double", [-1.0, 2.0, None]) == [
        0.0,
        2.0,
        None,
    ]
    assert evaluate(snap_to_zero("a"), "a double", [-1e-12, 1e-6, None]) == [
        0.0,
        1e-6,
        None,
    ]


def test_channel_labels_are_standardized(evaluate):
    cases = {
        " LI\t": "LinkedIn",
        "my-linkedin-ad": "LinkedIn",
        WHITESPACE + "Linked In" + WHITESPACE: "LinkedIn",
        "linked  in": "linked  in",
        "Lima": "Lima",
        " job fair\n": "job fair",
        "  ": "",
        None: "Unknown",
    }
    assert evaluate(
        standardize_label("a", CHANNEL_RULES, "Unknown"), "a string", cases
    ) == list(cases.values())


def test_whitespace_matches_unicode_white_space_property():
    separators = set(map(chr, range(0x1C, 0x20)))
    assert (
        set(WHITESPACE)
        == {char for char in map(chr, range(0x10000)) if char.isspace()} - separators
    )


def test_case_folding_preserves_accents(evaluate):
    assert evaluate(
        fold_and_collapse_whitespace("a"), "a string", [" ÉLI\xa0\n Ott ", "ЖОРА"]
    ) == ["éli ott", "жора"]


def test_period_start_and_period_range(evaluate):
    sunday = date(2024, 3, 31)
    starts = [
        evaluate(period_start("a", grain), "a date", [sunday])[0]
        for grain in ("week", "month", "quarter")
    ]
    assert starts == [date(2024, 3, 25), date(2024, 3, 1), date(2024, 1, 1)]
    quarters = evaluate(
        period_range("a", "b", "quarter"),
        "a date, b date",
        [(date(2023, 10, 1), date(2024, 4, 1))],
    )
    assert quarters == [[date(2023, 10, 1), date(2024, 1, 1), date(2024, 4, 1)]]
    with pytest.raises(ValueError, match="grain"):
        period_start("a", "fortnight")


def test_student_t_p_value_matches_closed_forms(evaluate):
    normal_p_value = math.erfc(2 / math.sqrt(2))
    cases = {
        (1.0, 1): 0.5,
        (-2.0, 2): 1 - 2 / math.sqrt(6),
        (0.0, 9): 1.0,
        (2.0, 10**7): normal_p_value,
        (2.0, 10**12): normal_p_value,
    }
    p_value = student_t_p_value(F.col("a"), F.col("b"))
    assert evaluate(p_value, "a double, b long", cases) == pytest.approx(
        list(cases.values()), abs=1e-7
    )
    assert (
        evaluate(p_value, "a double, b long", [(None, 3), (1.0, 0), (1.0, None)])
        == [None] * 3
    )


def test_chi_square_p_value_matches_closed_forms(evaluate):
    cases = {
        (20.0, 2): math.exp(-10),
        (5.4, 1): math.erfc(math.sqrt(2.7)),
        (0.0, 4): 1.0,
        (0.0, 0): 1.0,
    }
    p_value = chi_square_p_value(F.col("a"), F.col("b"))
    assert evaluate(p_value, "a double, b long", cases) == pytest.approx(
        list(cases.values())
    )
    one_stddev_above_mean = [
        (dof + math.sqrt(2 * dof), dof) for dof in (10**7, 10**7 + 1, 10**12)
    ]
    assert evaluate(
        p_value, "a double, b long", one_stddev_above_mean
    ) == pytest.approx([0.158655] * 3, abs=1e-6)


@pytest.mark.parametrize(
    ("type_name", "readable", "unreadable"),
    [
        (
            "bigint",
            {str(-(2**63)): -(2**63), "007": 7},
            [str(2**63), "17.0", "+1", " 1", "1\n", "٣"],
        ),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648", "two", ""]),
        ("double", {"-1.5": -1.5, "2": 2.0}, ["1.", ".5", "1e3", "NaN"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-09T", "0000-01-01"],
        ),
        ("boolean", {"tRUE": True, "False": False}, ["yes", "t", "1", "true "]),
    ],
)
def test_parse_as_accepts_only_the_strict_format_of_each_type(
    evaluate, type_name, readable, unreadable
):
    values = evaluate(
        parse_as(F.col("a"), type_name), "a string", [*readable, *unreadable]
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_malformed_quoting_parses_to_null(evaluate):
    malformed_lines = ['"open', 'a"b', '"a"b', 'a,"b""', ' "a"', "a\nb"]
    assert evaluate(parse_csv_fields(F.col("a")), "a string", malformed_lines) == [
        None
    ] * len(malformed_lines)


def test_very_long_lines_are_parsed_without_truncation(evaluate):
    lines = ['"' + 'x""' * 100_000 + '",end', '"a",' * 50_000]
    assert evaluate(parse_csv_fields(F.col("a")), "a string", lines) == [
        ['x"' * 100_000, "end"],
        ["a"] * 50_000 + [""],
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"aé\\\n😀', max_size=6), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    assert [
        row[0]
        for row in make_dataframe(spark, "a string", lines)
        .select(parse_csv_fields(F.col("a")))
        .collect()
    ] == records


@pytest.mark.parametrize("z", [0.1, 1.0, 1.96, 4.0])
def test_p_values_are_continuous_at_asymptotic_approximation_threshold(evaluate, z):
    exact, asymptotic = evaluate(
        student_t_p_value(F.lit(z), F.col("a")), "a double", [1e7, 1e7 + 1]
    )
    assert exact == pytest.approx(asymptotic, abs=5e-7)
    statistic = F.col("a") + z * F.sqrt(2 * F.col("a"))
    exact, asymptotic = evaluate(
        chi_square_p_value(statistic, F.col("a")), "a double", [1e7, 1e7 + 1]
    )
    assert exact == pytest.approx(asymptotic, abs=5e-7)
