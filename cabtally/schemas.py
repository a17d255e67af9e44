"""Explicit schemas for every dataset the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BYTES = BinaryType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by nullable ``name=type`` columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Trip export columns, in CSV column order.
TRIP_SCHEMA = build_schema(
    id=TEXT,
    vendor_id=INT,
    pickup_datetime=TEXT,
    dropoff_datetime=TEXT,
    passenger_count=INT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    store_and_fwd_flag=TEXT,
    trip_duration=INT,
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

FEED_SCHEMA = build_schema(*TRIP_SCHEMA, received_at=TIMESTAMP)

OBJECT_SCHEMA = build_schema(object_key=TEXT, last_modified=TIMESTAMP)

LINE_SCHEMA = build_schema(object_key=TEXT, line_no=LONG, line=TEXT)

# Quarterly summary: partition columns followed by three measures.
PERIOD = ("year", "quarter")
SUMMARY_SCHEMA = build_schema(
    year=INT,
    quarter=INT,
    trip_count=LONG,
    avg_trip_duration_seconds=DOUBLE,
    median_trip_duration_seconds=INT,
)

# Run statuses.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Batch job names as recorded in the ledger.
INGEST_JOB = "ingest_raw"
AGGREGATE_JOB = "aggregate_quarters"
LOAD_JOB = "load_serving"
ROLLBACK_JOB = "roll_back"

# Message prefix for a successful ingest, followed by the stored object's location.
STORED_AS_PREFIX = "Stored as "

EVENT_SCHEMA = build_schema(
    id=LONG,
    job_name=TEXT,
    status=TEXT,
    event_time=TIMESTAMP,
    input_path=TEXT,
    output_path=TEXT,
    records_in=LONG,
    records_out=LONG,
    message=TEXT,
)

# Run ledger: one row per run.
LEDGER_SCHEMA = build_schema(
    id=LONG,
    job_name=TEXT,
    status=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    input_path=TEXT,
    output_path=TEXT,
    records_in=LONG,
    records_out=LONG,
    message=TEXT,
)
