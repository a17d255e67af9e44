"""Maintain the run ledger table."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.operators.ledger import ledger_changes, filter_valid_runs
from cabtally.schemas import LEDGER_SCHEMA
from cabtally.sources.stored import KeyedTable


def ledger_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the ledger table, with one row per run id."""
    return KeyedTable(spark, root, LEDGER_SCHEMA, key=["id"])


def import_history(ledger: KeyedTable, history_df: DataFrame) -> None:
    """Overwrite the ledger with historical runs, dropping rows that violate its constraints."""
    ledger.replace(filter_valid_runs(history_df))


def merge_events(ledger: KeyedTable, events: DataFrame) -> None:
    """Upsert run events idempotently, inserting new runs and closing open ones."""
    existing_df = ledger.rows_for(events.select("id").distinct())
    ledger.upsert(ledger_changes(existing_df, events))
