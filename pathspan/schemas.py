"""Declared schemas of the inputs and stored outputs. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
SHARE = DecimalType(6, 5)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of each schema in ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SITE_LIST_SCHEMA = build_schema(line_no=LONG, line_text=TEXT)

REPORT_PAGES_SCHEMA = build_schema(
    page_id=LONG, view_id=TEXT, ga_date=DATE, fetched_at=TIMESTAMP, body=TEXT
)

REPORT_ROW_SCHEMA = build_schema(
    transaction_id=TEXT,
    source_path=ArrayType(TEXT),
    medium_path=ArrayType(TEXT),
    campaign_path=ArrayType(TEXT),
    conversion_value=MONEY,
)

CONVERSION_PATHS_SCHEMA = build_schema(
    build_schema(row_ord=LONG, website=TEXT, ga_date=DATE), REPORT_ROW_SCHEMA
)

EVENTS_SCHEMA = build_schema(event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=TEXT)

CHANNEL_SHARE_SCHEMA = build_schema(
    transaction_id=TEXT,
    source=TEXT,
    medium=TEXT,
    campaign=TEXT,
    revenue_proportion=SHARE,
)

ATTRIBUTION_SCHEMA = build_schema(
    build_schema(ga_date=DATE, website=TEXT), CHANNEL_SHARE_SCHEMA
)

_PERSON_SCHEMA = build_schema(
    inmate_number=LONG, last_nm=TEXT, first_nm=TEXT, mid_nm=TEXT
)

STAYS_SCHEMA = build_schema(
    _PERSON_SCHEMA,
    booking_number=LONG,
    in_date=TIMESTAMP,
    out_date=TIMESTAMP,
    offense_number=LONG,
    offense_date=TIMESTAMP,
    court_code=TEXT,
    court_name=TEXT,
    disposition=TEXT,
    date_of_dispo=TIMESTAMP,
    offense_notes=TEXT,
    sentence_start_date=TIMESTAMP,
    sent_prj_cmp_dt=TIMESTAMP,
    sentence_end_date=TIMESTAMP,
    billing_start_date=TIMESTAMP,
    billing_end_date=TIMESTAMP,
)

STAY_CHANGES_SCHEMA = build_schema(
    build_schema(change_id=LONG, changed_at=TIMESTAMP, change_type=TEXT), STAYS_SCHEMA
)

HOLD_DAYS_SCHEMA = build_schema(
    _PERSON_SCHEMA,
    booking_number=LONG,
    booking_day=DATE,
    out_date=TIMESTAMP,
    offense_number=LONG,
    offense_date=DATE,
    court_code=TEXT,
    court_name=TEXT,
    disposition=TEXT,
    date_of_dispo=TIMESTAMP,
    offense_notes=TEXT,
    sentence_start_date=DATE,
    sent_prj_cmp_dt=DATE,
    sentence_end_date=DATE,
    billing_start_date=DATE,
    billing_end_date=DATE,
)

CUSTODY_SEGMENTS_SCHEMA = build_schema(
    booking_number=LONG,
    credit_arrive_dt=TIMESTAMP,
    credit_release_dt=TIMESTAMP,
    release_type=TEXT,
)

ROSTER_SCHEMA = build_schema(
    _PERSON_SCHEMA,
    bdate=DATE,
    gender=TEXT,
    location=TEXT,
    category1=TEXT,
    offense=TEXT,
    court=TEXT,
    disposition=TEXT,
    date_of_dispo=TIMESTAMP,
    scheduled_cmp_dt=TIMESTAMP,
)

REPORT_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    report_kind=TEXT,
    courts=TEXT,
    locations=TEXT,
    start_date=DATE,
    end_date=DATE,
)

INPUT_SCHEMAS = {
    "site_list": SITE_LIST_SCHEMA,
    "report_pages": REPORT_PAGES_SCHEMA,
    "conversion_paths": CONVERSION_PATHS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "stays": STAYS_SCHEMA,
    "stay_changes": STAY_CHANGES_SCHEMA,
    "custody_segments": CUSTODY_SEGMENTS_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` unless the schemas have the same column names and types, in any order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise ValueError(
            f"missing columns {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )
