"""The raw zone: full exports stored as snapshots, where the latest supersedes all earlier ones."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, timestamp_micros, unix_micros

from cabtally.operators.listing import select_latest_snapshots, filter_snapshots
from cabtally.operators.records import parse_trips
from cabtally.schemas import LONG, TEXT, TRIP_COLUMNS, TRIP_SCHEMA, build_schema
from cabtally.session import use_utc
from cabtally.sources.archive import COMPLETE_MARKER, Archive
from cabtally.sources.exports import copy_export, file_path, read_export, read_exports
from cabtally.sources.files import is_hidden, join
from cabtally.sources.tables import read_table
from cabtally.workspace import create_local_dataframe


class Snapshot(NamedTuple):
    """One export in a raw zone."""

    key: str
    modified_micros: int

    @property
    def age(self) -> tuple[int, str]:
        """A sort key that orders snapshots newest first."""
        return -self.modified_micros, self.key

    @property
    def digest(self) -> str:
        """A 16-character hex digest that identifies the snapshot in file names."""
        return hashlib.sha256(
            f"{self.modified_micros} {self.key}".encode()
        ).hexdigest()[:16]


class RawZone(Protocol):
    """Storage-independent raw zone interface used by jobs and reports."""

    root: str

    @property
    def listing(self) -> DataFrame:
        """The ``object_key`` and ``last_modified`` of every complete snapshot."""

    def snapshots(self) -> Iterator[Snapshot]:
        """Yield every complete snapshot, in no particular order."""

    def latest(self) -> Snapshot | None:
        """Return the latest complete snapshot, if any."""

    def identify(self, notification: Snapshot) -> Snapshot:
        """Resolve a snapshot notification to the key and modification time listed by the zone."""

    def read(
        self, snapshot: Snapshot, columns: Sequence[str] = TRIP_COLUMNS
    ) -> DataFrame:
        """Read a snapshot's raw trip rows."""

    def read_all(
        self,
        columns: Sequence[str] = TRIP_COLUMNS,
        only: Sequence[Snapshot] | None = None,
    ) -> DataFrame:
        """Read raw trip rows and their ``object_key`` from all snapshots, or those in ``only``."""


class FolderZone(Archive):
    """A raw zone backed by a file system.

    Its snapshots are the ``snapshot=`` folders created by ``land``, plus any other non-hidden file
    under the root, at any depth and with any extension, such as one uploaded by another tool.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(use_utc(spark), root, "snapshot")

    def land(self, source: str, name: str) -> tuple[str, int]:
        """Store an exact copy of an export as a new snapshot; return its path and line count."""
        staging_dir = self.new_draft()
        line_count = copy_export(self.spark, source, staging_dir)
        return self.commit(staging_dir, name), line_count

    @property
    def listing(self) -> DataFrame:
        snapshots_df = create_local_dataframe(
            self.spark, self.snapshots(), build_schema(object_key=TEXT, micros=LONG)
        )
        return snapshots_df.select(
            "object_key", timestamp_micros("micros").alias("last_modified")
        )

    def snapshots(self) -> Iterator[Snapshot]:
        for folder in self.complete_folders():
            yield Snapshot(folder.path, folder.modified_micros)
        yield from self._loose_files(self.root)

    def latest(self) -> Snapshot | None:
        return min(self.snapshots(), key=lambda snapshot: snapshot.age, default=None)

    def identify(self, notification: Snapshot) -> Snapshot:
        marker = (
            self.files.last_matching(notification.key, COMPLETE_MARKER) or notification
        )
        return Snapshot(self.files.qualified(notification.key), marker.modified_micros)

    def read(
        self, snapshot: Snapshot, columns: Sequence[str] = TRIP_COLUMNS
    ) -> DataFrame:
        return read_export(self.spark, snapshot.key, columns)

    def read_all(
        self,
        columns: Sequence[str] = TRIP_COLUMNS,
        only: Sequence[Snapshot] | None = None,
    ) -> DataFrame:
        keys = sorted(
            {snapshot.key for snapshot in (self.snapshots() if only is None else only)}
        )
        if not keys:
            empty_df = create_local_dataframe(
                self.spark, [], build_schema(*TRIP_SCHEMA, object_key=TEXT)
            )
            return empty_df.select("object_key", *columns)
        prefix_pattern = re.escape(
            join(self.files.qualified(self.root), f"{self.label}=")
        )
        object_key = regexp_extract(file_path(), f"(?s)^{prefix_pattern}[^/]*|.*", 0)
        return read_exports(self.spark, keys, object_key, columns)

    def _loose_files(self, folder: str) -> Iterator[Snapshot]:
        for entry in self.files.children(folder):
            if is_hidden(entry.name):
                continue
            if not entry.is_folder:
                yield Snapshot(entry.path, entry.modified_micros)
            elif not entry.name.startswith(f"{self.label}="):
                yield from self._loose_files(entry.path)


class TableZone:
    """One folder of a raw zone backed by the ``raw_objects`` and ``raw_lines`` tables."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str = "trips/"):
        self.root = f"{join(data_dir, 'raw_objects.parquet')}#{folder}"
        self.folder = folder
        self.listing = filter_snapshots(
            read_table(spark, data_dir, "raw_objects"), folder
        )
        self.lines = filter_snapshots(read_table(spark, data_dir, "raw_lines"), folder)

    def snapshots(self) -> Iterator[Snapshot]:
        return (
            Snapshot(*row)
            for row in _select_snapshot_keys(self.listing).toLocalIterator()
        )

    def latest(self) -> Snapshot | None:
        return next(iter(collect_latest_snapshots(self.listing, 1)), None)

    def identify(self, notification: Snapshot) -> Snapshot:
        return notification

    def read(
        self, snapshot: Snapshot, columns: Sequence[str] = TRIP_COLUMNS
    ) -> DataFrame:
        return self.read_all(columns, only=[snapshot]).drop("object_key")

    def read_all(
        self,
        columns: Sequence[str] = TRIP_COLUMNS,
        only: Sequence[Snapshot] | None = None,
    ) -> DataFrame:
        """Read raw trip rows and their ``object_key``.

        Without ``only``, unlisted objects are included; join to ``listing`` to drop them.
        """
        if only is None:
            return parse_trips(self.lines, columns)
        is_selected = col("object_key").isin([snapshot.key for snapshot in only])
        return parse_trips(self.lines.filter(is_selected), columns)


def collect_latest_snapshots(listing: DataFrame, count: int) -> list[Snapshot]:
    """Collect the latest ``count`` snapshots from a listing, newest first."""
    return [
        Snapshot(*row)
        for row in _select_snapshot_keys(
            select_latest_snapshots(listing, count)
        ).collect()
    ]


def _select_snapshot_keys(listing: DataFrame) -> DataFrame:
    return listing.select("object_key", unix_micros("last_modified"))
