"""The hiring data model: an explicit schema for each table, so that no schema is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def _struct_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


_RECRUITER_FIELDS = _struct_fields(
    recruiter_id=BIGINT, name=TEXT, team=TEXT, join_date=DATE, region=TEXT
)
_ROLE_FIELDS = _struct_fields(
    role_id=BIGINT,
    title=TEXT,
    department=TEXT,
    level=TEXT,
    headcount_target=INT,
    open_date=DATE,
    closed_date=DATE,
)
_CANDIDATE_FIELDS = _struct_fields(
    candidate_id=BIGINT,
    name=TEXT,
    source_channel=TEXT,
    application_date=DATE,
    role_level=TEXT,
    department=TEXT,
)
_EVENT_FIELDS = _struct_fields(
    event_id=BIGINT,
    candidate_id=BIGINT,
    stage_name=TEXT,
    event_date=DATE,
    recruiter_id=BIGINT,
    outcome=TEXT,
    reject_reason=TEXT,
)
_OFFER_FIELDS = _struct_fields(
    offer_id=BIGINT,
    candidate_id=BIGINT,
    offer_date=DATE,
    offer_expiry=DATE,
    accepted=BOOLEAN,
    join_date=DATE,
    salary_band=TEXT,
)

# The five core tables in dependency order: parent tables before child tables.
LOAD_ORDER = ("recruiters", "job_roles", "candidates", "stage_events", "offers")

RAW_SCHEMAS = {
    "recruiters": StructType(_RECRUITER_FIELDS),
    "job_roles": StructType(_ROLE_FIELDS),
    "candidates": StructType(_CANDIDATE_FIELDS),
    "stage_events": StructType(_EVENT_FIELDS + _struct_fields(recorded_at=TIMESTAMP)),
    "offers": StructType(_OFFER_FIELDS),
    "funnel_stages": StructType(_struct_fields(stage_name=TEXT, stage_order=BIGINT)),
    "candidate_imports": StructType(
        _CANDIDATE_FIELDS + _struct_fields(batch_date=DATE)
    ),
    "offer_changes": StructType(
        _struct_fields(change_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN)
        + _OFFER_FIELDS
    ),
    "role_requests": StructType(
        _struct_fields(
            request_id=BIGINT, **{field.name: TEXT for field in _ROLE_FIELDS[1:]}
        )
    ),
    "export_lines": StructType(
        _struct_fields(
            line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
        )
    ),
}

CLEAN_SCHEMAS = {
    **{name: RAW_SCHEMAS[name] for name in LOAD_ORDER},
    "candidates": StructType(_CANDIDATE_FIELDS + _struct_fields(has_events=BOOLEAN)),
    "offers": StructType(_OFFER_FIELDS + _struct_fields(date_inversion_flag=BOOLEAN)),
}

# Schemas of the CSV files exported by branch offices. Their events have no `recorded_at` column.
FEED_SCHEMAS = {
    **{name: RAW_SCHEMAS[name] for name in LOAD_ORDER},
    "stage_events": StructType(_EVENT_FIELDS),
}

CONFORMED_REQUEST_SCHEMA = StructType(
    _struct_fields(request_id=BIGINT)
    + _ROLE_FIELDS
    + _struct_fields(unreadable_fields=INT)
)
