"""Plain partitioned Parquet tables that any Parquet reader can open by path.

Each write is staged next to the table, in ``_<table>.writes``, and its partition folders are then
renamed into place. A failed write therefore leaves the table unchanged, and a table can be rebuilt
from its own rows. Nothing is deleted: replaced folders stay next to the table, and ``superseded``
lists them. Renames are recorded in a write-ahead log, ``_changes``, so the next writer can complete
an interrupted commit. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lead, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from cabtally.operators.keys import (
    aggregate_partition_id,
    join_null_safe,
    window_partition_id,
)
from cabtally.schemas import INT, TEXT, build_schema
from cabtally.sources.files import (
    FileSystem,
    base_name,
    is_hidden,
    join,
    escape_glob,
    parent,
)
from cabtally.workspace import create_local_dataframe, materialized

TableMetadata = dict[str, Any]

_BUCKET_COLUMN = "bucket"


class IncompleteCommitError(RuntimeError):
    """A commit is in progress, or was interrupted and has not yet been recovered by a writer."""


class PartitionedTable:
    """A table with one folder for each value of its integer ``partition_by`` columns.

    ``note`` is a small metadata dict committed together with the data. Opening a table completes
    any interrupted commit; with ``read_only``, it raises ``IncompleteCommitError`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str],
        read_only: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = partition_by
        self._files = FileSystem(spark, root)
        self._home = self._files.qualified(root)
        self._writes = join(parent(self._home), f"_{base_name(self._home)}.writes")
        latest_entry = self._files.last_matching(root, "_changes/[0-9]*.json")
        commit = (
            json.loads(self._files.read_text(latest_entry.path)) if latest_entry else {}
        )
        self.version: int = commit.get("version", 0)
        self.note: TableMetadata = commit.get("note", {})
        if commit and not self._files.exists(self._record(self.version, "done")):
            if read_only:
                raise IncompleteCommitError(f"{root} is in the middle of a change")
            self._swap(commit)

    def read(self) -> DataFrame:
        """Return a plain scan, valid until the partitions it covers are replaced."""
        if not self.version:
            return create_local_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(escape_glob(self.root))
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame, note: TableMetadata | None = None) -> None:
        """Overwrite the whole table with ``df``, dropping partitions that it has no rows for."""
        write_id = self._write(df)
        top_level_columns = self.partition_by[:1]
        incoming = self._folders(join(self._writes, write_id, "new"), top_level_columns)
        self._commit(
            write_id, self._folders(self._home, top_level_columns), incoming, note
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence[int]],
        note: TableMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions, dropping those that ``df`` has no rows for.

        The files of all other partitions are neither read nor written.
        """
        write_id = self._write(df)
        incoming = self._folders(join(self._writes, write_id, "new"), self.partition_by)
        requested = {
            "/".join(
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            )
            for values in partitions
        }
        existing = (
            folder for folder in requested.union(incoming) if self._holds(folder)
        )
        self._commit(write_id, sorted(existing), incoming, note)

    def superseded(self) -> list[str]:
        """List the folders of data replaced by earlier commits, for use by a retention job."""
        return [entry.path for entry in self._files.matching(self._writes, "*/old")]

    def _write(self, df: DataFrame) -> str:
        if not self.version and not all(
            is_hidden(e.name) for e in self._files.children(self.root)
        ):
            raise FileExistsError(
                f"{self.root} holds files that this library did not write"
            )
        write_id = f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        writer.parquet(join(self._writes, write_id, "new"))
        return write_id

    def _commit(
        self, write_id: str, outgoing: list, incoming: list, note: TableMetadata | None
    ) -> None:
        commit = {
            "version": self.version + 1,
            "draft": write_id,
            "outgoing": outgoing,
            "incoming": incoming,
            "note": self.note if note is None else note,
        }
        self._files.write_text(
            self._record(commit["version"], "json"), json.dumps(commit)
        )
        self._swap(commit)
        self.version, self.note = commit["version"], commit["note"]

    def _swap(self, commit: dict) -> None:
        """Apply a commit's pending renames and mark it complete."""
        old_dir, new_dir = (
            join(self._writes, commit["draft"], name) for name in ("old", "new")
        )
        for folder in commit["outgoing"]:
            if not self._files.exists(join(old_dir, folder)):
                self._move(join(self._home, folder), join(old_dir, folder))
        for folder in commit["incoming"]:
            if not self._holds(folder):
                self._move(join(new_dir, folder), join(self._home, folder))
        self._files.write_text(self._record(commit["version"], "done"), "")

    def _move(self, source: str, target: str) -> None:
        self._files.make_folder(parent(target))
        self._files.rename(source, target)

    def _holds(self, folder: str) -> bool:
        return self._files.exists(join(self._home, folder))

    def _folders(self, base_dir: str, columns: Sequence[str]) -> list[str]:
        entries = self._files.matching(
            base_dir, "/".join(f"{name}=*" for name in columns)
        )
        return ["/".join(entry.path.split("/")[-len(columns) :]) for entry in entries]

    def _record(self, version: int, extension: str) -> str:
        return join(self._home, "_changes", f"{version:010d}.{extension}")


class KeyedTable:
    """A copy-on-write table with one row per ``key``, partitioned into ``bucket=`` folders.

    A read is a plain scan, and an upsert rewrites only the affected buckets. ``bucket`` is an
    integer expression derived from the key, ideally one that colocates rows updated together. It
    defaults to a hash, with one bucket per shuffle partition when the table is first written.

    An upserted row replaces the existing row unless the existing row sorts first by ``order``.
    The retained row takes the minimum of the two values in each of the ``least`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        bucket: Column | None = None,
        order: Sequence[Column] = (),
        least: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self._bucket = bucket
        self._order, self._least = order, least
        self._stored = PartitionedTable(
            spark, root, build_schema(*schema, bucket=INT), [_BUCKET_COLUMN]
        )

    @property
    def version(self) -> int:
        return self._stored.version

    @property
    def note(self) -> TableMetadata:
        return self._stored.note.get("note", {})

    def read(self) -> DataFrame:
        return self._stored.read().drop(_BUCKET_COLUMN)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match the distinct keys in ``keys_df``.

        Spark broadcasts the keys if their source files are small enough, so a small batch does
        not trigger a shuffle of the whole table.
        """
        lookup_df = keys_df.select(*self.key)
        all_string_keys = all(
            self.schema[f.name].dataType == f.dataType == TEXT for f in lookup_df.schema
        )
        return join_null_safe(
            self.read(), lookup_df, self.key, "left_semi", by_hash=all_string_keys
        )

    def replace(
        self,
        df: DataFrame,
        note: TableMetadata | None = None,
        ranked: bool = False,
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``, which must have one row per key.

        Set ``ranked`` if ``df`` comes directly from ``keep_first_per_key`` on the key, or
        ``grouped`` if it comes from an aggregation by the key. That step's partitions then become
        the hash buckets, so each is written by one task and a second shuffle is avoided.
        """
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        is_hashed = self._bucket is None
        layout = {
            "buckets": num_buckets,
            "ranked": ranked and is_hashed,
            "grouped": grouped and is_hashed,
        }
        bucketed_df = self._bucketed(df.select(*self.schema.names), layout)
        if not (layout["ranked"] or layout["grouped"]):
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        self._stored.replace(bucketed_df, self._noted(layout, note))

    def upsert(
        self,
        df: DataFrame,
        note: TableMetadata | Callable[[DataFrame], TableMetadata] | None = None,
        grouped: bool = False,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Key matching is null-safe.

        To derive metadata from these rows, pass a callable as ``note``. It receives the copy
        materialized for the merge, with all input columns. ``grouped`` works as in ``replace``
        and applies only to the table's first write.
        """
        get_metadata = note if callable(note) else lambda _: note
        if not self.version:
            self.replace(df, get_metadata(df), grouped=grouped)
            return
        layout = self._stored.note
        observation = Observation()
        bucketed_df = self._bucketed(
            df if callable(note) else df.select(*self.schema.names), layout
        )
        observed_df = bucketed_df.observe(
            observation, collect_set(_BUCKET_COLUMN).alias("buckets")
        )
        with materialized(observed_df, "changes") as updates_df:
            affected_buckets = observation.get["buckets"]
            existing_df = self._stored.read().filter(
                col(_BUCKET_COLUMN).isin(affected_buckets)
            )
            merged_df = self._merged(
                existing_df, updates_df.select(*existing_df.columns), layout["buckets"]
            )
            metadata = self._noted(layout, get_metadata(updates_df))
            self._stored.replace_partitions(
                merged_df, [[bucket] for bucket in affected_buckets], metadata
            )

    def superseded(self) -> list[str]:
        return self._stored.superseded()

    def _merged(
        self, existing_df: DataFrame, updates_df: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Merge updates into existing rows, reusing the shuffle and sort the write requires."""
        combined_df = updates_df.withColumn("_age", lit(0)).unionByName(
            existing_df.withColumn("_age", lit(1))
        )
        key_window = Window.partitionBy(_BUCKET_COLUMN, F.hash(*self.key), *self.key)
        version_window = key_window.orderBy(*self._order, "_age")
        min_columns = {
            name: F.least(name, lead(name).over(version_window)) for name in self._least
        }
        return (
            combined_df.repartitionById(num_buckets, _BUCKET_COLUMN)
            .withColumns({"_place": rank().over(version_window), **min_columns})
            .filter(col("_place") == 1)
            .drop("_age", "_place")
        )

    def _bucketed(self, df: DataFrame, layout: TableMetadata) -> DataFrame:
        if self._bucket is not None:
            bucket = self._bucket
        elif layout.get("ranked"):
            bucket = window_partition_id(self.key, layout["buckets"])
        elif layout.get("grouped"):
            bucket = aggregate_partition_id(self.key, layout["buckets"])
        else:
            bucket = pmod(xxhash64(*self.key), layout["buckets"])
        return df.withColumn(_BUCKET_COLUMN, bucket.cast("int"))

    def _noted(
        self, layout: TableMetadata, note: TableMetadata | None
    ) -> TableMetadata:
        return {**layout, "note": self.note if note is None else note}
