"""Store daily sketches, a few kilobytes each, for estimating percentiles over any date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from cabtally.operators.sketches import daily_sketches
from cabtally.schemas import BYTES, DATE, LONG, build_schema
from cabtally.sources.stored import KeyedTable

_SKETCH_SCHEMA = build_schema(pickup_date=DATE, trip_count=LONG, sketch=BYTES)


def sketch_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sketch table read by ``rolling_percentiles``, with one row per pickup date."""
    return KeyedTable(spark, root, _SKETCH_SCHEMA, ["pickup_date"], year("pickup_date"))


def store_daily_sketches(sketches: KeyedTable, trips: DataFrame) -> None:
    """Upsert a sketch for each date in the cleaned ``trips``, leaving other dates unchanged."""
    sketches.upsert(daily_sketches(trips))
