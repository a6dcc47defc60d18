"""The five cleaning rules for the hiring data.

1. Deduplicate candidates that a migration imported twice, keeping the earliest application as the original.
2. Standardize manually entered channels by mapping known spellings to a canonical name.
3. Flag candidates with no events. Deleting them would hide the data quality issue.
4. Fill missing rejection reasons with a placeholder label. Imputing a reason would fabricate data.
5. Flag swapped offer and start dates. Only the offer letter can confirm the correct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.vocabulary import CHANNEL_RULES, NO_REASON, UNKNOWN_CHANNEL
from funnelwright.functions.parsing import parse_as
from funnelwright.operators.cleaning import (
    conform_to_schema,
    dedup_earliest,
    flag_date_inversion,
    flag_has_children,
    fill_null_labels,
    standardise_labels,
)
from funnelwright.sources.schemas import CONFORMED_REQUEST_SCHEMA
from funnelwright.sources.tables import Tables
from funnelwright.workspace import materialize

# Sort columns, in priority order, for deduplicating candidates. Raw values are compared, with nulls last.
DEDUP_ORDER_COLUMNS = (
    "application_date",
    "name",
    "source_channel",
    "role_level",
    "department",
)

DEFAULT_HEADCOUNT = 1


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the earliest row for each candidate, with its values unchanged."""
    return dedup_earliest(candidates, ["candidate_id"], DEDUP_ORDER_COLUMNS)


def standardize_channel(candidates: DataFrame) -> DataFrame:
    """Replace `source_channel` with its canonical name."""
    return standardise_labels(
        candidates, "source_channel", CHANNEL_RULES, UNKNOWN_CHANNEL
    )


def applicants(candidates: DataFrame) -> DataFrame:
    """Return cleaned candidates without the `has_events` flag, which avoids reading the event log."""
    return standardize_channel(deduplicate_candidates(candidates))


def application_dates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's earliest `application_date`. Cheaper than `applicants` when only the date is needed."""
    return candidates.groupBy("candidate_id").agg(
        F.min("application_date").alias("application_date")
    )


def clean_candidates(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate candidates, standardize channels and add the `has_events` flag (rules 1 to 3)."""
    return flag_has_children(
        applicants(candidates), events, "candidate_id", "has_events"
    )


def clean_stage_events(events: DataFrame) -> DataFrame:
    """Fill missing rejection reasons (rule 4). Applies to every outcome so that the column is never null."""
    return fill_null_labels(events, "reject_reason", NO_REASON)


def clean_offers(offers: DataFrame) -> DataFrame:
    """Flag offers whose offer and start dates are inverted (rule 5)."""
    return flag_date_inversion(offers, "offer_date", "join_date", "date_inversion_flag")


def clean_funnel_tables(raw_tables: Tables) -> Tables:
    """Apply all five rules. Cleaning is idempotent, and recruiters and roles pass through unchanged."""
    return raw_tables.replacing(
        candidates=clean_candidates(raw_tables.candidates, raw_tables.stage_events),
        stage_events=clean_stage_events(raw_tables.stage_events),
        offers=clean_offers(raw_tables.offers),
    )


def clean_for_analyses(raw_tables: Tables, *attributes: str) -> Tables:
    """Return cleaned tables for a job that reads the candidates more than once.

    Candidates are materialized on first access, with only their id, date, channel and any extra `attributes`.
    """
    clean_tables = clean_funnel_tables(raw_tables)
    candidates = applicants(raw_tables.candidates).select(
        "candidate_id", "application_date", "source_channel", *attributes
    )
    return Tables(
        lambda name: (
            materialize(candidates, "clean-candidates")
            if name == "candidates"
            else clean_tables[name]
        )
    )


def conform_role_requests(requests: DataFrame, first_role_id: int) -> DataFrame:
    """Parse all-string requests into typed roles with new ids. Invalid values are set to null and counted, never imputed."""
    trimmed_cols = {
        name: F.nullif(F.trim(name), F.lit(""))
        for name in requests.columns
        if name != "request_id"
    }
    headcount = F.coalesce(
        trimmed_cols["headcount_target"], F.lit(str(DEFAULT_HEADCOUNT))
    )
    parsed_cols = {
        "headcount_target": F.when(
            ~headcount.startswith("-"), parse_as(headcount, "int")
        ),
        "open_date": parse_as(trimmed_cols["open_date"], "date"),
        "closed_date": parse_as(trimmed_cols["closed_date"], "date"),
    }
    parse_error_count = sum(
        (trimmed_cols[name].isNotNull() & value.isNull()).cast("int")
        for name, value in parsed_cols.items()
    )
    parsed_requests = requests.withColumns(
        {**trimmed_cols, **parsed_cols, "unreadable_fields": parse_error_count}
    )
    return conform_to_schema(
        parsed_requests,
        CONFORMED_REQUEST_SCHEMA,
        serial="role_id",
        first_serial=first_role_id,
    )
