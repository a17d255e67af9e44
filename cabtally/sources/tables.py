"""The six input tables, each stored as ``<name>.parquet`` (a file or a folder) in one folder."""

from pyspark.sql import DataFrame, SparkSession

from cabtally import schemas
from cabtally.session import use_utc
from cabtally.sources.files import join, escape_glob

TABLE_SCHEMAS = {
    "trips": schemas.TRIP_SCHEMA,
    "trip_feed": schemas.FEED_SCHEMA,
    "raw_objects": schemas.OBJECT_SCHEMA,
    "raw_lines": schemas.LINE_SCHEMA,
    "run_events": schemas.EVENT_SCHEMA,
    "run_history": schemas.LEDGER_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, and set the session time zone to UTC."""
    reader = use_utc(spark).read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(join(escape_glob(data_dir), f"{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, splitting any backlog into micro-batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = (
        use_utc(spark)
        .readStream.schema(TABLE_SCHEMAS[name])
        .options(maxBytesPerTrigger=batch_bytes)
    )
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.parquet(join(escape_glob(data_dir), f"{{{name}.parquet}}"))
