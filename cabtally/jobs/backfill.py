"""Backfill published runs from retained snapshots."""

from datetime import datetime, timedelta, timezone
from itertools import batched

from pyspark.sql.functions import broadcast

from cabtally.functions.times import format_utc_timestamp
from cabtally.operators.cleaning import CLEANING_INPUT_COLUMNS
from cabtally.operators.snapshot_history import snapshot_summaries
from cabtally.schemas import TEXT, build_schema
from cabtally.sources.raw_zone import RawZone, Snapshot
from cabtally.sources.results import PublishedRuns
from cabtally.workspace import create_local_dataframe

_SNAPSHOTS_PER_BATCH = 256
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def backfill(raw_zone: RawZone, runs: PublishedRuns) -> list[str]:
    """Publish a run for every unpublished snapshot and return the new run paths.

    Each batch of up to 256 snapshots uses one scan, one deduplication and one write.
    """
    published_digests = runs.source_digests()
    pending = (
        snapshot
        for snapshot in raw_zone.snapshots()
        if snapshot.digest not in published_digests
    )
    run_paths = []
    for snapshots in batched(pending, _SNAPSHOTS_PER_BATCH):
        run_names = {snapshot.key: build_run_name(snapshot) for snapshot in snapshots}
        run_names_df = create_local_dataframe(
            runs.spark, run_names.items(), build_schema(object_key=TEXT, run=TEXT)
        )
        summaries_df = (
            snapshot_summaries(
                raw_zone.read_all(CLEANING_INPUT_COLUMNS, only=snapshots)
            )
            .join(broadcast(run_names_df), "object_key")
            .withColumnRenamed("object_key", "source_key")
        )
        run_paths += runs.publish_all(
            summaries_df, dict(zip(run_names.values(), snapshots))
        )
    return run_paths


def build_run_name(snapshot: Snapshot) -> str:
    """Build a run name from the snapshot's modification time and digest.

    The digest prevents collisions between snapshots modified in the same second.
    """
    timestamp = format_utc_timestamp(
        _EPOCH + timedelta(microseconds=snapshot.modified_micros)
    )
    return f"{timestamp}_{snapshot.digest}"
