"""Strict parsing of CSV records and their field values.

Spark's CSV reader and casts are permissive: they repair quotes, trim, and parse `2024-1` as a date. Quarantining bad
records requires strict validation, so these expressions accept one format per type and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|[^",\r\n]*+'

# A field as typical CSV readers parse it: only a leading quote starts quoting, so the quote in `5" disk` is literal.
_LENIENT_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,\r\n]*+'

# Regex for the only accepted format of each SQL type.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}

# Null markers commonly written by spreadsheets, databases and DataFrame libraries, including the empty string.
COMMON_NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` as a type in `TYPE_PATTERNS`. Return null if it is malformed, out of range or an invalid date."""
    return F.when(
        is_full_match(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name)
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null unless it is a single record with valid RFC 4180 quoting."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return F.when(is_plain, F.split(line, ",")).when(
        _is_strict_record(line), F.transform(split_raw_fields(line), unquote)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a parseable record into fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_LENIENT_FIELD}),"), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def normalize_quoting(record: Column) -> Column:
    """Normalize a parseable record to RFC 4180 by quoting every field that contains a quote."""

    def quote_if_needed(field: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(F.instr(field, '"') > 1, escaped).otherwise(field)

    normalized = F.array_join(
        F.transform(split_raw_fields(record), quote_if_needed), ","
    )
    return F.when(
        record.contains('"') & ~_is_strict_record(record), normalized
    ).otherwise(record)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return true if the line ends inside a quoted field, or false if it completes its record (trailing CR allowed).

    Return null if the line is malformed: text follows a closing quote, or an unquoted field contains a CR.
    """
    prefixed_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    leading_fields = f"(?:(?:{_LENIENT_FIELD}),)*+"
    return (
        F.when(~(line.contains('"') | line.contains("\r")), starts_in_quotes)
        .when(
            is_full_match(prefixed_line, rf"{leading_fields}(?:{_LENIENT_FIELD})\r?"),
            False,
        )
        .when(
            is_full_match(prefixed_line, leading_fields + _UNCLOSED_QUOTED_FIELD), True
        )
    )


def _is_strict_record(record: Column) -> Column:
    return is_full_match(F.concat(record, F.lit(",")), f"(?:(?:{_STRICT_FIELD}),)++")
