"""Input readers shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabtally.operators.cleaning import clean_trips
from cabtally.operators.ledger import runs_without_messages
from cabtally.sources.tables import read_table


def read_clean_trips(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the ``trips`` table, keeping only the requested extra raw ``columns``."""
    return clean_trips(read_table(spark, data_dir, "trips"), columns)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run in the ``run_events`` table, without messages."""
    return runs_without_messages(read_table(spark, data_dir, "run_events"))
