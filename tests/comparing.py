"""Comparing a query's result with what DuckDB computes from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cabtally.sources.tables import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view for each input table that the folder holds."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Require equal names, types and rows, in any order; doubles may differ by rounding only."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Require two collections of rows to be equal as multisets, up to rounding of doubles."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _normalize_types(table: pa.Table) -> pa.Table:
    """Drop time zones, which DuckDB's results lack, and offset widths."""
    kinds = {
        pa.timestamp("us", "UTC"): pa.timestamp("us"),
        pa.large_string(): pa.string(),
    }
    return table.cast(
        pa.schema((f.name, kinds.get(f.type, f.type)) for f in table.schema)
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    # As text, since Python's datetime has no year 0.
    columns = [
        c.cast(pa.string()) if pa.types.is_temporal(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _order(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
