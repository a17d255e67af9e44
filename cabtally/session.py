"""Spark session setup."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark defaults to INT96, which is deprecated, slow and does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "cabtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return use_utc(builder.getOrCreate())


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC for parsing naive timestamps and deriving date parts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's files and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
