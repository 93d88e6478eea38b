"""Declared schemas of the input tables. All columns are nullable and tables may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
PERCENT = DecimalType(10, 2)
TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A visit's payload fields, excluding the database sync timestamp.
VISIT_CONTENT_FIELDS = {
    "visit_id": LONG,
    "visit_ts": TIMESTAMP_NTZ,
    "checkin_type": TEXT,
    "off_route": TEXT,
    "collaborator": TEXT,
    "supervisor": TEXT,
    "store_label": TEXT,
}

SCHEMAS = {
    "visits": schema(**VISIT_CONTENT_FIELDS, synced_ts=TIMESTAMP_NTZ),
    "area_map": schema(supervisor=TEXT, area=TEXT),
    "leader_phones": schema(supervisor=TEXT, raw_phone=TEXT),
    "holidays": schema(holiday_date=DATE),
    "customer_groups": schema(customer_code=LONG, group_name=TEXT),
    "customers": schema(customer_code=LONG, chain_code=LONG),
    "chains": schema(chain_code=LONG, chain_name=TEXT),
    "watch_list": schema(unit_name=TEXT, unit_kind=TEXT),
    "run_dates": schema(run_date=DATE),
    "date_ranges": schema(range_id=LONG, start_date=DATE, end_date=DATE),
    "visit_changes": schema(
        change_id=LONG, changed_ts=TIMESTAMP_NTZ, op=TEXT, **VISIT_CONTENT_FIELDS
    ),
    "send_queue": schema(
        envelope_id=LONG,
        run_date=DATE,
        queued_ts=TIMESTAMP_NTZ,
        kind=TEXT,
        recipient=TEXT,
        phone=TEXT,
        messages=TEXT_ARRAY,
    ),
    "delivery_log": schema(
        attempt_id=LONG,
        envelope_id=LONG,
        message_no=INT,
        attempt_ts=TIMESTAMP_NTZ,
        ok=BOOLEAN,
        error_text=TEXT,
    ),
}

# The tables that come from the operational database.
SOURCE_TABLES = (
    "visits",
    "area_map",
    "leader_phones",
    "holidays",
    "customer_groups",
    "customers",
    "chains",
)
