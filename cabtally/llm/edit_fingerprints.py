"""Locality-sensitive fingerprints that tolerate character insertions, deletions and substitutions.

At each step, a random walk emits the character at its pointer and advances if the random bit for
that step and character is set. All texts use the same bits, so two walks diverge after an edit
until they resynchronise, and then stay aligned. This embeds edit distance into Hamming distance
between the outputs (Chakraborty, Goldenberg and Koucký, 2016).

A fingerprint consists of one-byte samples from several walks. Each sample is drawn uniformly from
the whole walk, and texts of similar length sample the same steps. Fingerprints that match on a full
band of samples form candidate pairs. Candidates are verified on all samples when searching a
corpus, or by exact edit distance when the texts are available.
"""

import random
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, substring, xxhash64

from cabtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    make_text_udf,
)
from cabtally.llm.components import min_value_by_component
from cabtally.llm.tiles import find_spanning_edges
from cabtally.llm.words import code_points, mix64
from cabtally.operators.keys import join_salted
from cabtally.workspace import materialize

NUM_WALKS = 8
SAMPLES_PER_WALK = 16
SAMPLES_PER_BAND = 8
MAX_EDITS = 32
# Maximum edit distance as a fraction of the longer text's length, even for very short texts.
MAX_EDIT_RATIO = 0.2

_NUM_SAMPLES = NUM_WALKS * SAMPLES_PER_WALK
_END_SYMBOL = 0
_ALPHABET_SIZE = 256
_ADVANCE_TABLE_PERIOD = 1 << 12
_STEPS_PER_BATCH = 128
# Each step is vectorised over all texts in a slice, so larger slices reduce the cost per text.
_SLICE_BYTES = 24 << 20


def edit_fingerprint(text: Column | str) -> Column:
    """Compute a 128-byte fingerprint of the full text. Null or empty text yields all zeros."""
    return make_text_udf(
        lambda texts: _to_binary_array(_embed_texts(texts)), "binary", _SLICE_BYTES
    )(text)


def compare_versions(
    text: Column | str, others: Sequence[Column | str], max_edits: int = MAX_EDITS
) -> Column:
    """Return a struct of the text's ``fingerprint`` and its comparison with each of ``others``.

    Each entry in ``others`` has that text's ``fingerprint``, its ``likeness`` (the fraction of
    matching samples), a ``candidate`` flag and the exact edit ``distance``, which is null except
    for candidates within ``max_edits`` and ``MAX_EDIT_RATIO``. Null texts are treated as empty.
    """
    result_schema = """struct<fingerprint: binary, others: array<struct<
        fingerprint: binary, likeness: double, candidate: boolean, distance: long
    >>>"""
    return make_text_udf(
        partial(_compare_batch, max_edits), result_schema, _SLICE_BYTES
    )(text, *others)


def edit_duplicate_groups(docs: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Return each row's ``doc_id`` and ``group_id``, the minimum id in its connected component.

    Two texts are connected if their fingerprints share a band and the fraction of matching samples
    is at least ``min_likeness``. No such pair is missed, and no text is shuffled. The embedding
    itself is probabilistic: the fewer the edits, the more likely two texts are to be connected.

    Null texts are treated as empty, and a null ``doc_id`` never identifies a group. Duplicate rows
    each get the same result; other columns are ignored.
    """
    fingerprints = docs.select("doc_id", edit_fingerprint("text").alias("fingerprint"))
    doc_nodes = materialize(fingerprints, "fingerprints").withColumn(
        "node", xxhash64("fingerprint")
    )
    distinct_nodes = materialize(
        doc_nodes.groupBy("node", "fingerprint").agg(F.min("doc_id").alias("value")),
        "distinct",
    )
    band_hashes = array(
        *(
            xxhash64(
                lit(offset), substring("fingerprint", offset + 1, SAMPLES_PER_BAND)
            )
            for offset in range(0, _NUM_SAMPLES, SAMPLES_PER_BAND)
        )
    )
    banded = distinct_nodes.select(explode(band_hashes), "node", "fingerprint").toDF(
        "cell", "node", "detail"
    )
    edges = find_spanning_edges(banded, partial(_make_verifier, min_likeness))
    components = min_value_by_component(distinct_nodes.select("node", "value"), edges)
    grouped = join_salted(
        doc_nodes.select("doc_id", "node"), components, ["node"], "inner"
    )
    return grouped.select("doc_id", col("least").alias("group_id"))


def bounded_edit_distance(a: str, b: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if above ``limit`` (Ukkonen's diagonal algorithm)."""
    target_diagonal = len(b) - len(a)
    unreached = -len(a) - len(b) - 2
    if abs(target_diagonal) > limit:
        return None
    frontier = {0: _common_prefix_length(a, 0, b, 0)}
    for edits in range(limit + 1):
        if frontier.get(target_diagonal) == len(a):
            return edits
        remaining_edits = limit - edits - 1
        get_previous = frontier.get
        frontier = {}
        min_diagonal = max(-edits - 1, target_diagonal - remaining_edits)
        max_diagonal = min(edits + 1, target_diagonal + remaining_edits)
        for diagonal in range(
            max(min_diagonal, -len(a)), min(max_diagonal, len(b)) + 1
        ):
            pos = max(
                get_previous(diagonal, unreached) + 1,
                get_previous(diagonal + 1, unreached) + 1,
                get_previous(diagonal - 1, unreached),
            )
            pos = min(pos, len(a), len(b) - diagonal)
            frontier[diagonal] = pos + _common_prefix_length(a, pos, b, pos + diagonal)
    return None


def _common_prefix_length(a: str, i: int, b: str, j: int) -> int:
    """Return the common prefix length of ``a[i:]`` and ``b[j:]`` using galloping search."""
    length, stride = 0, 1
    while stride:
        chunk = a[i + length : i + length + stride]
        if chunk and b.startswith(chunk, j + length):
            length, stride = length + len(chunk), stride * 2
        else:
            stride //= 2
    return length


def _edit_distance_within_limit(max_edits: int, a: str, b: str) -> int | None:
    limit = min(max_edits, int(MAX_EDIT_RATIO * max(len(a), len(b))))
    # Reject most pairs cheaply: an edit changes one chunk and shifts the others by at most one.
    chunk_starts = range(0, len(a), 8)
    num_unmatched = sum(
        b.find(a[start : start + 8], max(start - limit, 0), start + 8 + limit) < 0
        for start in chunk_starts
    )
    return bounded_edit_distance(a, b, limit) if num_unmatched <= limit else None


def _make_verifier(min_likeness: float, members: pa.RecordBatch) -> Callable:
    samples = np.frombuffer(b"".join(members["detail"].to_pylist()), np.uint8).reshape(
        -1, _NUM_SAMPLES
    )

    def filter_similar(rows: np.ndarray, offset: int) -> np.ndarray:
        return rows[
            (samples[rows] == samples[rows + offset]).mean(axis=1) >= min_likeness
        ]

    return filter_similar


def _compare_batch(max_edits: int, texts: list[str], *others: list[str]) -> pa.Array:
    versions = [other for row in zip(*others) for other in row]
    text_fingerprints, version_fingerprints = np.split(
        _embed_texts(texts + versions), [len(texts)]
    )
    sample_matches = (
        np.repeat(text_fingerprints, len(others), axis=0) == version_fingerprints
    )
    is_candidate = (
        sample_matches.reshape(len(versions), -1, SAMPLES_PER_BAND)
        .all(axis=2)
        .any(axis=1)
    )
    distances = [
        (
            _edit_distance_within_limit(max_edits, texts[i // len(others)], version)
            if is_candidate[i]
            else None
        )
        for i, version in enumerate(versions)
    ]
    comparisons = to_struct_array(
        fingerprint=_to_binary_array(version_fingerprints),
        likeness=sample_matches.mean(axis=1),
        candidate=is_candidate,
        distance=pa.array(distances, pa.int64()),
    )
    return to_struct_array(
        fingerprint=_to_binary_array(text_fingerprints),
        others=to_list_array(comparisons, [len(others)] * len(texts)),
    )


def _to_binary_array(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in fingerprints], pa.binary())


def _embed_texts(texts: list[str]) -> np.ndarray:
    """Return one row of samples per text. Duplicate texts are embedded only once."""
    row_by_text = {}
    row_idx = [row_by_text.setdefault(text, len(row_by_text)) for text in texts]
    offsets = lengths_to_offsets([len(text) + 1 for text in row_by_text])
    symbol_buffer = np.full(offsets[-1], _END_SYMBOL, np.uint8)
    for text, offset in zip(row_by_text, offsets):
        symbol_buffer[offset : offset + len(text)] = (
            code_points(text) % (_ALPHABET_SIZE - 1) + 1
        )
    return _run_random_walks(symbol_buffer, offsets[:-1])[row_idx]


def _run_random_walks(symbol_buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run all walks over all texts in lockstep until each reaches the end of its text."""
    advance_table = _build_advance_table()
    schedule = _build_sampling_schedule()
    samples = np.zeros((len(offsets), _NUM_SAMPLES), np.uint8)
    active_idx = np.arange(len(offsets))
    pointers = np.repeat(offsets[:, None], NUM_WALKS, axis=1)
    first_step = 0
    while len(active_idx):
        table_offsets = np.tile(
            np.arange(NUM_WALKS) * _ALPHABET_SIZE, (len(active_idx), 1)
        )
        for step in range(first_step, first_step + _STEPS_PER_BATCH):
            symbols = symbol_buffer.take(pointers)
            for sample_idx, mask in schedule.get(step, ()):
                sampled_symbols = symbols[:, sample_idx // SAMPLES_PER_WALK]
                unfinished = np.flatnonzero(sampled_symbols != _END_SYMBOL)
                samples[active_idx[unfinished], sample_idx] = (
                    sampled_symbols[unfinished] ^ mask
                )
            pointers += advance_table[step % _ADVANCE_TABLE_PERIOD].take(
                table_offsets + symbols
            )
        first_step += _STEPS_PER_BATCH
        unfinished = (symbol_buffer.take(pointers) != _END_SYMBOL).any(axis=1)
        active_idx = active_idx[unfinished]
        pointers = pointers[unfinished]
    return samples


def _build_advance_table() -> np.ndarray:
    """Build pointer-advance bits indexed by step, then (walk, symbol). Walks stop at the end symbol."""
    num_bits = _ADVANCE_TABLE_PERIOD * NUM_WALKS * _ALPHABET_SIZE
    packed_bits = mix64(
        np.arange(1, num_bits // 64 + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    advance_table = np.unpackbits(packed_bits.astype("<u8").view(np.uint8)).reshape(
        _ADVANCE_TABLE_PERIOD, -1
    )
    advance_table[:, _END_SYMBOL::_ALPHABET_SIZE] = 0
    return advance_table


def _build_sampling_schedule() -> dict[int, list[tuple[int, int]]]:
    """Map steps to the samples they replace, using size-1 reservoir sampling shared by all texts.

    Each replacement has its own XOR mask, so symbols from different steps match only by chance.
    """
    rng = random.Random(0)
    schedule = defaultdict(list)
    for sample_idx in range(_NUM_SAMPLES):
        step = 0
        while step < 1 << 34:
            schedule[step].append((sample_idx, int(rng.random() * _ALPHABET_SIZE)))
            step = int((step + 1) / (1 - rng.random()))
    return schedule
