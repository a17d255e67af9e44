"""Command-line interface, run as ``python -m cabtally <command>`` or through ``spark-submit``.

Each command is implemented by a function below. Parameters after the Spark session become CLI
options, and those with a default are optional.
"""

import argparse
import configparser
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cabtally.jobs.aggregate import Publisher, aggregate
from cabtally.jobs.backfill import backfill
from cabtally.jobs.corrections import (
    merge_feed,
    refresh_quarters,
    store_export,
    trip_table,
)
from cabtally.jobs.ingest import ingest
from cabtally.jobs.load import load, load_history, load_ledger
from cabtally.jobs.quarantine import quarantine
from cabtally.jobs.recovery import reconcile, restore_source, roll_back
from cabtally.jobs.refresh import Locations, refresh
from cabtally.operators.summary import sort_by_period
from cabtally.plans.catalog import named_queries
from cabtally.session import build_session
from cabtally.sources.database import Database
from cabtally.sources.exports import read_export
from cabtally.sources.raw_zone import FolderZone
from cabtally.sources.results import PublishedRuns, current_result, read_result
from cabtally.sources.run_log import RunLog
from cabtally.sources.tables import read_table, stream_table
from cabtally.streaming import feed, quarters, runs

# Streaming job name -> (start function, input table).
_STREAMING_JOBS = {
    "clean-trips": (feed.append_clean_trips, "trip_feed"),
    "late-records": (feed.divert_late_records, "trip_feed"),
    "trip-versions": (feed.upsert_versions, "trip_feed"),
    "durations": (feed.monitor_durations, "trip_feed"),
    "quarters": (quarters.summarize_arrivals, "trips"),
    "ledger": (runs.maintain_ledger, "run_events"),
    "deadlines": (runs.watch_deadlines, "run_events"),
}

_ARGUMENT_HELP = {
    "source": "a CSV export: one file, or a folder of its parts in order",
    "raw": "the raw zone, which holds the snapshots",
    "current": "the folder of the current quarterly result",
    "processed": "the folder of the published runs",
    "ledger": "the folder of the run log",
    "root": "the folder that holds raw, current, processed and ledger",
    "result": "a current result or a published run",
    "trips": "the folder of the stored clean trips",
    "max_loss": "fail if more than this share of the current result's trips would disappear",
    "url": "the JDBC URL of the serving database",
    "table": "the database table",
    "properties": "a local file of key=value connection properties, such as user and password",
    "data": "the folder that holds the input tables",
    "output": "the folder to write to",
    "job": "the streaming job",
    "checkpoint": "the folder from which the stream resumes after a stop",
    "every": "keep running with a batch this often, such as '1 minute', instead of ending",
    "run": "the folder of a published run",
    "snapshot": "the folder of a landed snapshot",
}
_ARGUMENT_OPTIONS = {"max_loss": {"type": float}, "job": {"choices": _STREAMING_JOBS}}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate, so the process exits with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabtally").setLevel(logging.INFO)
    command = options.pop("command")
    if command == "queries":
        for name, query in sorted(named_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}\n")
    else:
        _COMMANDS[command](build_session(f"cabtally {command}"), **options)


def _ingest(spark: SparkSession, source: str, raw: str, ledger: str) -> None:
    """Ingest an export into the raw zone as a timestamped snapshot."""
    ingest(spark, source, raw, ledger)


def _aggregate(
    spark: SparkSession,
    raw: str,
    current: str,
    processed: str,
    ledger: str | None = None,
    max_loss: float | None = None,
) -> None:
    """Aggregate the latest snapshot by quarter and publish the result."""
    aggregate(spark, raw, current, processed, ledger, max_loss)


def _load(
    spark: SparkSession,
    result: str,
    url: str,
    table: str,
    properties: str | None = None,
    ledger: str | None = None,
) -> None:
    """Overwrite the serving table with a quarterly result."""
    load(spark, result, _load_database_config(url, properties), table, ledger)


def _refresh(
    spark: SparkSession,
    source: str,
    root: str,
    url: str,
    table: str,
    properties: str | None = None,
    max_loss: float | None = None,
) -> None:
    """Ingest, aggregate and load one export."""
    refresh(
        spark,
        source,
        Locations.under(root),
        _load_database_config(url, properties),
        table,
        max_loss,
    )


def _backfill(spark: SparkSession, raw: str, processed: str) -> None:
    """Publish a run for every retained snapshot that has not been published yet."""
    for location in backfill(FolderZone(spark, raw), PublishedRuns(spark, processed)):
        print(location)


def _load_history(
    spark: SparkSession,
    processed: str,
    url: str,
    table: str,
    properties: str | None = None,
) -> None:
    """Append published runs to a database table, skipping those already loaded."""
    print(
        f"Added {load_history(spark, processed, _load_database_config(url, properties), table)} rows"
    )


def _load_ledger(
    spark: SparkSession,
    ledger: str,
    url: str,
    table: str,
    properties: str | None = None,
) -> None:
    """Overwrite a database table with the run ledger."""
    print(
        f"Loaded {load_ledger(spark, ledger, _load_database_config(url, properties), table)} runs"
    )


def _quarantine(spark: SparkSession, source: str, output: str) -> None:
    """Quarantine an export's malformed records and the rows that cleaning would drop."""
    quarantine(spark, source, output).orderBy("reason").show(truncate=False)


def _store_trips(spark: SparkSession, source: str, trips: str, current: str) -> None:
    """Store an export's cleaned trips and quarterly result as the baseline for corrections."""
    trips_table = trip_table(spark, trips)
    store_export(trips_table, read_export(spark, source))
    refresh_quarters(trips_table, current_result(spark, current))


def _merge_feed(spark: SparkSession, data: str, trips: str, current: str) -> None:
    """Merge the trip_feed table into the stored trips and rewrite the affected quarters."""
    trips_table = trip_table(spark, trips)
    merge_feed(trips_table, read_table(spark, data, "trip_feed"))
    refresh_quarters(trips_table, current_result(spark, current))


def _stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run a streaming job over new files in its input table."""
    start_query, table = _STREAMING_JOBS[job]
    start_query(
        stream_table(spark, data, table), output, checkpoint, every
    ).awaitTermination()


def _watch(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    every: str | None = None,
    max_loss: float | None = None,
) -> None:
    """Refresh the current result whenever an ingest reports a newer snapshot."""
    publisher = Publisher(spark, *Locations.under(root), max_loss)
    arrival_events = publisher.log.arrival_stream()
    quarters.follow_snapshots(
        arrival_events, publisher, checkpoint, every
    ).awaitTermination()


def _reconcile(
    spark: SparkSession,
    current: str,
    processed: str,
    url: str,
    table: str,
    properties: str | None = None,
) -> None:
    """Compare the serving table with the current result and the latest published run."""
    comparison_df = reconcile(
        spark, _load_database_config(url, properties), table, current, processed
    )
    sort_by_period(comparison_df).show(_MAX_DISPLAY_ROWS, truncate=False)


def _rollback(
    spark: SparkSession,
    run: str,
    current: str,
    url: str,
    table: str,
    properties: str | None = None,
    ledger: str | None = None,
) -> None:
    """Restore the current result and the serving table from a published run."""
    roll_back(
        spark, run, current, _load_database_config(url, properties), table, ledger
    )


def _restore(spark: SparkSession, snapshot: str, output: str) -> None:
    """Restore a source file from the raw zone, byte for byte, as a directory of part files."""
    restore_source(spark, snapshot, output)


def _show(spark: SparkSession, result: str) -> None:
    """Show a quarterly result."""
    sort_by_period(read_result(spark, result)).show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_runs(spark: SparkSession, ledger: str) -> None:
    """Show the latest runs in a run log."""
    runs_df = RunLog(spark, ledger).ledger().orderBy("start_time", ascending=False)
    runs_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query and either write the result as Parquet or show the first rows."""
    result = named_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


_COMMANDS: dict[str, Callable[..., None]] = {
    "ingest": _ingest,
    "aggregate": _aggregate,
    "load": _load,
    "refresh": _refresh,
    "backfill": _backfill,
    "load-history": _load_history,
    "load-ledger": _load_ledger,
    "reconcile": _reconcile,
    "rollback": _rollback,
    "restore": _restore,
    "quarantine": _quarantine,
    "store-trips": _store_trips,
    "merge-feed": _merge_feed,
    "stream": _stream,
    "watch": _watch,
    "show": _show,
    "runs": _show_runs,
    "query": _query,
}


def _load_database_config(url: str, properties: str | None) -> Database:
    config = configparser.ConfigParser(interpolation=None, delimiters=("=",))
    config.optionxform = str
    if properties:
        config.read_string("[DEFAULT]\n" + Path(properties).read_text())
    return Database(url, dict(config.defaults()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabtally", description="Taxi-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            if parameter.name == "name":
                subparser.add_argument("name", choices=named_queries(), metavar="name")
            else:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    help=_ARGUMENT_HELP[parameter.name],
                    **_ARGUMENT_OPTIONS.get(parameter.name, {}),
                )
    subparsers.add_parser("queries", help="Describe the named queries.")
    return parser
