"""Declared schemas for all input tables.

No key, NOT NULL or allowed-value constraints are enforced upstream, so every column is nullable
here and ``operators.audits`` counts the violations instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from ``name=type`` keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


CANDIDATES = build_schema(
    candidate_id=STRING,
    full_name=STRING,
    email=STRING,
    status=STRING,
    created_at=TIMESTAMP,
)
OFFERS = build_schema(
    offer_id=STRING,
    candidate_id=STRING,
    offer_status=STRING,
    offer_hash=STRING,
    created_timestamp=TIMESTAMP,
    sent_timestamp=TIMESTAMP,
    viewed_timestamp=TIMESTAMP,
    signed_timestamp=TIMESTAMP,
    accepted_timestamp=TIMESTAMP,
)
INTERVIEWS = build_schema(
    interview_id=STRING,
    candidate_id=STRING,
    schedule_time=TIMESTAMP,
    interview_status=STRING,
)
OFFER_EVENTS = build_schema(
    event_id=STRING,
    candidate_id=STRING,
    offer_id=STRING,
    event_name=STRING,
    event_timestamp=TIMESTAMP,
)
OFFER_CHANGES = StructType(
    build_schema(change_id=LONG, changed_at=TIMESTAMP).fields + OFFERS.fields
)
VERIFY_REQUESTS = build_schema(request_id=LONG, offer_id=STRING, requested_at=TIMESTAMP)
CSV_LINES = build_schema(
    line_id=LONG, table_name=STRING, file_name=STRING, line_text=STRING
)
CASE_REVIEWS = build_schema(
    review_id=LONG, offer_id=STRING, reviewed_at=TIMESTAMP, finding=STRING
)

# The four core funnel tables. SCHEMAS adds their three upstream feeds and the case tables, which
# hold manually reviewed offers from another office.
FUNNEL_TABLES = {
    "candidates": CANDIDATES,
    "offers": OFFERS,
    "interviews": INTERVIEWS,
    "offer_events": OFFER_EVENTS,
}
SCHEMAS = {
    **FUNNEL_TABLES,
    "offer_changes": OFFER_CHANGES,
    "verify_requests": VERIFY_REQUESTS,
    "csv_lines": CSV_LINES,
    "case_offers": OFFERS,
    "case_events": OFFER_EVENTS,
    "case_changes": OFFER_CHANGES,
    "case_reviews": CASE_REVIEWS,
}
