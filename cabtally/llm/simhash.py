"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

Points within Manhattan distance d differ on at most d axes. The axes are assigned to groups
round-robin, and each way of excluding d groups defines a grid with unit cells on the remaining
axes. Two such points therefore share a cell in at least one grid. Within a cell, candidate pairs
are filtered by the Manhattan bound and then by exact Hamming distance. There are no false
negatives, and each task emits only a spanning forest of the matching pairs.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, struct, xxhash64

from cabtally.llm.batches import make_text_udf
from cabtally.llm.components import min_value_by_component
from cabtally.llm.corpus import DOC_KEY_COLUMNS, select_with_key, filter_by_keys
from cabtally.llm.tiles import find_spanning_edges
from cabtally.operators.keys import keep_first_per_key, join_salted
from cabtally.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_FINGERPRINT_BITS = 64
_SEED = 42
# Shuffling a point costs about as much as this many comparisons.
_SHUFFLE_COST = 200


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. Text shorter than a shingle
    is treated as one shingle; null text, or text without words, has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    A group is a connected component of fingerprints linked at Hamming distance ``max_distance`` or
    less. Texts without words are matched like any other. Rows with a null ``doc_id`` are grouped
    but never supply the group's id. Duplicate rows each get the same result, and other columns are
    ignored.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("least.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each group, preserving all columns.

    Ties are broken by text hash, then by the remaining columns.
    """
    retained_keys = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        col("least") == _dedup_sort_key()
    )
    retained_keys = materialize(
        retained_keys.groupBy(*DOC_KEY_COLUMNS).agg(F.count("*").alias("rows")),
        "representatives",
    )
    unique_keys = retained_keys.filter(col("rows") == 1)
    tied_keys = retained_keys.filter(col("rows") > 1)
    unique_docs = filter_by_keys(docs, unique_keys, "semi")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = select_with_key(
        filter_by_keys(docs, tied_keys, "semi"), struct("*").alias("row")
    )
    return unique_docs.union(
        keep_first_per_key(
            tied_docs, DOC_KEY_COLUMNS, [col("row").cast("string")]
        ).select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = 2,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the near-duplicate components of distinct fingerprints.

    Shorter segments give a tighter bound. ``segment_bits`` affects performance, not the components.
    """
    if (
        _FINGERPRINT_BITS % segment_bits
        or not 0 <= max_distance <= _FINGERPRINT_BITS // segment_bits - 2
    ):
        raise ValueError(
            "Segments must divide 64 bits, and outnumber max_distance by two"
        )
    grid_masks = lit(
        _choose_grid_masks(fingerprints.count(), max_distance, segment_bits)
    )
    points = fingerprints.select(
        "fingerprint", _unary_segment_counts(segment_bits).alias("point")
    )
    cell = xxhash64("grid", col("point").bitwiseAND(col("grid")))
    cell_members = points.withColumn("grid", explode(grid_masks)).select(
        cell, "fingerprint", "point"
    )
    return find_spanning_edges(
        cell_members.toDF("cell", "node", "detail"),
        partial(_make_verifier, max_distance),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(select_with_key(docs, fingerprint), "fingerprints")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first")
        ),
        "distinct",
    )
    groups = min_value_by_component(
        distinct_fingerprints.toDF("node", "value"),
        find_hamming_edges(distinct_fingerprints, max_distance),
    )
    return join_salted(
        doc_fingerprints, groups.toDF("fingerprint", "least"), ["fingerprint"], "inner"
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS)


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _unary_segment_counts(segment_bits: int) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    coordinates = []
    for offset in range(0, _FINGERPRINT_BITS, segment_bits):
        count = f"bit_count((fingerprint >>> {offset}) & {2**segment_bits - 1})"
        coordinates.append(f"shiftleft(shiftleft(1L, {count}) - 1, {offset})")
    return expr(" | ".join(coordinates))


def _choose_grid_masks(
    n_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return a bitmask of each grid's axes. Larger inputs justify more grids with finer cells."""
    n_axes = _FINGERPRINT_BITS // segment_bits
    segment_mask = 2**segment_bits - 1
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        expected_cell_size = n_points * collision_prob ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (_SHUFFLE_COST + expected_cell_size)

    n_groups = min(range(max_distance + 2, n_axes + 1), key=estimate_cost)
    group_masks = [
        sum(
            segment_mask << (axis * segment_bits)
            for axis in range(group, n_axes, n_groups)
        )
        for group in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _make_verifier(max_distance: int, members: pa.RecordBatch) -> Callable:
    """Build a pair filter that checks point Manhattan distance, then fingerprint Hamming distance."""
    points, fingerprints = (
        members[name].to_numpy().view(np.uint64) for name in ("detail", "node")
    )

    def filter_by_distance(
        values: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        return rows[
            np.bitwise_count(values[rows] ^ values[rows + offset]) <= max_distance
        ]

    return lambda rows, offset: filter_by_distance(
        fingerprints, filter_by_distance(points, rows, offset), offset
    )
