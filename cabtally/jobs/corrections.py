"""Incrementally update stored trips and their quarterly result between full exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabtally.operators.cleaning import (
    clean_trips,
    resolve_trip_columns,
    requires_window_dedup,
    with_period,
)
from cabtally.operators.feed import (
    STORED_TRIP_COLUMNS,
    affected_quarters,
    feed_changes,
    latest_records,
)
from cabtally.operators.summary import summarize
from cabtally.schemas import (
    TIMESTAMP,
    INT,
    PERIOD,
    TEXT,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    build_schema,
)
from cabtally.sources.stored import KeyedTable, TableMetadata, PartitionedTable


def trip_table(
    spark: SparkSession, root: str, columns: Sequence[str] = TRIP_COLUMNS
) -> KeyedTable:
    """Return the table of cleaned trips with the given raw ``columns``, one row per id.

    Its metadata (``note``) records the table version of the last full export and, for each
    quarter changed by a feed since then, the version of its latest change.
    """
    raw_fields = (TRIP_SCHEMA[name] for name in resolve_trip_columns(columns))
    schema = build_schema(
        *raw_fields,
        pickup_ts=TIMESTAMP,
        received_at=TIMESTAMP,
        origin=TEXT,
        year=INT,
        quarter=INT
    )
    return KeyedTable(spark, root, schema, key=["id"])


def store_export(trips: KeyedTable, export_df: DataFrame) -> None:
    """Overwrite the trip table with the cleaned trips from a full export."""
    cleaned_df = clean_trips(export_df, trips.schema.names).withColumns(
        {"received_at": lit(None).cast(TIMESTAMP), "origin": lit("export")}
    )
    metadata = {"exported": trips.version + 1, "changed": []}
    trips.replace(
        cleaned_df, metadata, ranked=requires_window_dedup(trips.schema.names)
    )


def merge_feed(trips: KeyedTable, feed_df: DataFrame) -> None:
    """Upsert feed records by id, rewriting only the affected buckets."""

    def build_metadata(changes_df: DataFrame) -> TableMetadata:
        quarter_versions = {
            (year, quarter): version
            for year, quarter, version in trips.note.get("changed", [])
        }
        quarter_versions |= {
            tuple(row): trips.version + 1
            for row in affected_quarters(changes_df).collect()
        }
        return {
            **trips.note,
            "changed": [
                [*period, version]
                for period, version in sorted(quarter_versions.items())
            ],
        }

    latest_df = latest_records(feed_df, trips.schema.names)
    existing_df = trips.rows_for(latest_df).select(*STORED_TRIP_COLUMNS)
    trips.upsert(with_period(feed_changes(existing_df, latest_df)), build_metadata)


def refresh_quarters(
    trips: KeyedTable, result: PartitionedTable
) -> list[tuple[int, int]] | None:
    """Refresh ``result`` from the stored trips, recomputing only stale quarters where possible.

    Returns the (year, quarter) partitions that were rewritten or removed, or None if a new export
    required a full refresh.
    """
    processed_version = result.note.get("trips_version", -1)
    metadata = {"trips_version": trips.version}
    if processed_version < trips.note.get("exported", 0):
        result.replace(summarize(trips.read(), PERIOD), metadata)
        return None
    stale_quarters = [
        (year, quarter)
        for year, quarter, version in trips.note.get("changed", [])
        if version > processed_version
    ]
    if stale_quarters:
        result.replace_partitions(
            summarize(trips.read().filter(is_in_quarters(stale_quarters)), PERIOD),
            stale_quarters,
            metadata,
        )
    return stale_quarters


def is_in_quarters(quarters: list[tuple[int, int]]) -> Column:
    """Check whether a row's ``year`` and ``quarter`` match one of the given pairs."""
    years = [year for year, _ in quarters]
    quarter_numbers = [quarter for _, quarter in quarters]
    # These two predicates can be pushed down for data skipping; the exact predicate cannot.
    pushdown_filter = col("year").isin(years) & col("quarter").isin(quarter_numbers)
    period_keys = [year * 4 + quarter for year, quarter in quarters]
    return pushdown_filter & (col("year") * 4 + col("quarter")).isin(period_keys)
