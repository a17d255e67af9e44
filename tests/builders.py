"""Builders for small test inputs. All trips, files and runs are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabtally.schemas import SUMMARY_SCHEMA, TRIP_COLUMNS
from cabtally.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(TRIP_COLUMNS)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after 2024-01-01 00:00 UTC."""
    return utc("2024-01-01") + timedelta(minutes=number)


def trip(id, pickup="2024-01-01 08:00:00", duration=600, **others) -> dict:
    return {
        "id": id,
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": None,
        "passenger_count": 1,
        "pickup_longitude": 10.005,
        "pickup_latitude": 50.005,
        "dropoff_longitude": 10.025,
        "dropoff_latitude": 50.015,
        "store_and_fwd_flag": "N",
        "trip_duration": duration,
        **others,
    }


def csv_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in TRIP_COLUMNS
    )


def write_export(path: Path, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [HEADER, *map(csv_line, rows)]))
    return str(path)


def make_lines(object_key: str, lines) -> list[dict]:
    return [
        {"object_key": object_key, "line_no": 3 * i - 4, "line": line}
        for i, line in enumerate(lines)
    ]


def make_event(id, status, event_minute, **others) -> dict:
    return {"id": id, "status": status, "event_time": minute(event_minute), **others}


def run(id, start, end=None, status="SUCCESS", **others) -> list[dict]:
    """Build the events of one run. If ``end`` is None, return only the start event."""
    start_event = make_event(
        id, "STARTED", start, **{"job_name": "job", "output_path": "out", **others}
    )
    return [start_event] if end is None else [start_event, make_event(id, status, end)]


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows):
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_part_file(folder: Path, table_name: str, rows) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps as timezone-aware datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_summary(df) -> list[tuple]:
    """Collect the quarterly summary rows in chronological order."""
    return sorted(collect_rows(df, *SUMMARY_SCHEMA.names))


def read_all_files(folder) -> dict[str, bytes]:
    """Read every file under ``folder``, so tests can assert that none was modified."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_export_bytes(folder) -> bytes:
    """Concatenate the part files of a copied export in path order."""
    return b"".join(part.read_bytes() for part in sorted(Path(folder).glob("*/part-*")))
