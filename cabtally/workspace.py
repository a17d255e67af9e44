"""Intermediate tables in storage shared by all cluster nodes."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabtally.session import is_local
from cabtally.sources.files import FileSystem, join, escape_glob


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir`` for output that has no location of its own.

    It is left in place for inspection, so give the shared folder a retention rule.
    """
    return join(_home(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return a scan that is valid until the application ends.

    The rows are computed once, survive executor loss, and give the planner size statistics.
    """
    workspace_dir = _home(df.sparkSession)
    with FileSystem(df.sparkSession, workspace_dir).application_folder(
        workspace_dir, label
    ) as folder:
        return _written(df, folder)


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    workspace_dir = _home(df.sparkSession)
    with FileSystem(df.sparkSession, workspace_dir).temporary_folder(
        workspace_dir, label
    ) as folder:
        yield _written(df, folder)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation, which is embedded in the plan and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _home(spark: SparkSession) -> str:
    """Return the workspace path in shared storage. Only local mode may use a temp dir instead."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = _local_temp_dir()
    return join(shared_dir, "cabtally")


@cache
def _local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='cabtally-')}"
