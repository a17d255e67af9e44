"""Pairwise comparison within cells, without emitting all pairs or sending a skewed cell to one task."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cabtally.llm.components import union_edges
from cabtally.operators.keys import prepare_lookup

# Given a batch of members, returns a filter that keeps each row i that matches row i + offset.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, int], np.ndarray]]

# Larger cells are split into blocks of about this size; each block pair (tile) goes to one task.
_BLOCK_MEMBERS = 4096


def find_spanning_edges(members: DataFrame, verifier: Verifier) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of verified same-cell pairs.

    ``members`` has long columns ``cell`` and ``node``, and a ``detail`` column used for comparison.
    """
    skewed_cells = (
        members.groupBy("cell")
        .agg(ceil(count("*") / _BLOCK_MEMBERS).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("node"), n_blocks)
    other_block = col("other")
    tile = xxhash64("cell", least(block, other_block), greatest(block, other_block))
    return (
        members.join(prepare_lookup(skewed_cells), "cell", "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(tile.alias("tile"), "node", "detail")
        .repartition("tile")
        # A total ordering keeps the spanning forest deterministic across task retries.
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_find_tile_edges, verifier), "a long, b long")
    )


def _find_tile_edges(
    verifier: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        tiles = members["tile"].to_numpy()
        last_tile_start = int(tiles.searchsorted(tiles[-1]))
        yield _build_spanning_forest(members[:last_tile_start], verifier)
        pending = [members[last_tile_start:]]
    yield from (_build_spanning_forest(members, verifier) for members in pending)


def _build_spanning_forest(
    members: pa.RecordBatch, verifier: Verifier
) -> pa.RecordBatch:
    tiles = members["tile"].to_numpy()
    nodes = members["node"]
    verify_pairs = verifier(members)
    roots = np.arange(len(tiles))
    remaining_in_tile = tiles.searchsorted(tiles, "right") - roots - 1
    rows = np.flatnonzero(remaining_in_tile)
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        matched_rows = verify_pairs(rows[roots[rows] != roots[rows + offset]], offset)
        union_edges(roots, matched_rows, matched_rows + offset)
        rows = rows[remaining_in_tile[rows] > offset]
    non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": nodes.take(non_root_rows), "b": nodes.take(roots[non_root_rows])}
    )
