"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit is normalised to its case-folded words and hashed. Digests are grouped across the whole
corpus; the first-ranked occurrence is kept and all others are removed from their documents.

Line-level deduplication alone would miss a passage pasted into the middle of a line. Texts are
therefore also split into overlapping word n-grams at content-defined positions (winnowing), which
are treated as units too. Any duplicate passage of ``PASSAGE_WORDS + PASSAGE_STRIDE - 1`` words is
then removed, except for fewer than ``PASSAGE_STRIDE`` words at either end.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, lit, struct, when

from cabtally.llm.batches import iter_text_batches
from cabtally.llm.corpus import DOC_KEY_COLUMNS, select_with_key
from cabtally.llm.words import SpanHasher, Words
from cabtally.operators.keys import join_null_safe

PASSAGE_WORDS = 20
PASSAGE_STRIDE = 12

_SEPARATORS = {"line": "\n", "paragraph": r"\n[^\S\n]*\n"}
_SECOND_BASE = 0xC2B2AE3D27D4EB4D
_REMEMBERED_DIGESTS = 1 << 18
_NO_PLACE = np.iinfo(np.int64).max
_UNITS = """doc_id long, text_hash int, rank long,
    digest long, digest_rest int, start int, end int, outranked boolean"""
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT = """doc_id long, text string, removed_chars long,
    removed_spans array<struct<start: int, end: int>>"""
_LINE_HEAD = re.compile(r"[^\w\n]")
_TRAILING_MARKS = re.compile(r"[^\w\s]*[^\S\n]*")
_LINE_TAIL = re.compile(r"[^\w\n]*(?:\n(?:[^\S\n]*\n)*|\Z)")
_WORD_CHARACTER = re.compile(r"\w")


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    passages: bool = True,
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed_spans`` per row.

    Spans are disjoint, sorted, end-exclusive code point offsets into the original text. ``unit``
    is ``line`` or ``paragraph``; every unit with at least one word is considered, however short.
    ``passages`` also deduplicates the word n-grams described in the module docstring.

    Occurrences are ordered by the integer ``rank``, then ``doc_id`` (both nulls last), then text
    hash, then position, so duplicates within a document are removed too. Duplicate rows count as
    one document and each get the same result. Null text stays null. Other columns are ignored.
    """
    if unit not in _SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(_SEPARATORS)}")
    docs = select_with_key(
        docs.withColumn("doc_id", col("doc_id").cast("long")),
        (lit(0) if rank is None else rank).cast("long").alias("rank"),
        "text",
    )
    # Sorting keeps a partition's batches deterministic on retry, regardless of input row order.
    sort_order = [asc_nulls_last("rank"), asc_nulls_last("doc_id"), "text_hash"]
    units = docs.sortWithinPartitions(*sort_order).mapInArrow(
        partial(_extract_dedup_units, _SEPARATORS[unit], passages), _UNITS
    )

    # Duplicates already detected within a task need no global ranking, so salt them by document
    # key to avoid skew. Even a line present in every document is ranked globally once per task.
    is_local_duplicate = col("outranked")
    window = Window.partitionBy(
        "digest", "digest_rest", when(is_local_duplicate, F.hash(*DOC_KEY_COLUMNS))
    )
    duplicate_spans = (
        units.withColumn("place", F.rank().over(window.orderBy(*sort_order, "start")))
        .filter(is_local_duplicate | (col("place") > 1))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )
    joined = join_null_safe(docs, duplicate_spans, DOC_KEY_COLUMNS, "left").select(
        "doc_id", "text", "repeats"
    )
    return joined.mapInArrow(_remove_duplicate_spans, _RESULT)


class _FirstOccurrenceCache:
    """Per-task cache of each digest's first position, for documents processed in rank order.

    The cache has a fixed size. Eviction is safe: the digest is simply ranked globally again.
    """

    def __init__(self, size: int):
        self._digests = np.zeros(size, np.int64)
        self._rests = np.zeros(size, np.int32)
        self._places = np.full(size, _NO_PLACE)

    def meet(
        self, digests: np.ndarray, secondary_digests: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Record a batch of occurrences and return the earliest known position of each one's digest."""
        digests, first_indices, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        secondary_digests = secondary_digests[first_indices]
        slots = digests % len(self._places)
        is_hit = (self._digests[slots] == digests) & (
            self._rests[slots] == secondary_digests
        )
        first_positions = np.where(is_hit, self._places[slots], _NO_PLACE)
        np.minimum.at(first_positions, inverse, positions)

        # When digests collide on a slot, a cache hit takes priority over new entries.
        priority_order = np.argsort(~is_hit, kind="stable")
        slots, first_per_slot = np.unique(slots[priority_order], return_index=True)
        to_cache = priority_order[first_per_slot]
        self._digests[slots], self._rests[slots] = (
            digests[to_cache],
            secondary_digests[to_cache],
        )
        self._places[slots] = first_positions[to_cache]
        return first_positions[inverse]


def _extract_dedup_units(
    separator: str, passages: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _FirstOccurrenceCache(_REMEMBERED_DIGESTS)
    last_doc_key = None
    last_doc_index = 0
    for batch, texts in iter_text_batches(batches):
        words = Words(texts)
        hasher = SpanHasher(words.hashes)
        word_starts, word_ends = _segment_word_bounds(words, separator)
        if passages:
            anchors = _select_anchors(words, hasher)
            word_starts, word_ends = np.append(word_starts, anchors), np.append(
                word_ends, anchors + PASSAGE_WORDS
            )
        digests = hasher(word_starts, word_ends).view(np.int64)
        secondary_digests = SpanHasher(words.hashes, _SECOND_BASE)(
            word_starts, word_ends
        ).astype(np.int32)
        starts, ends = (
            offsets.astype(np.int32) for offsets in words.spans(word_starts, word_ends)
        )

        # Duplicate rows count as one document and share its index, even across batches.
        doc_keys = batch.select([*DOC_KEY_COLUMNS, "rank"])
        key_rows = [last_doc_key, *doc_keys.to_pylist()]
        doc_indices = last_doc_index + np.cumsum(
            [prev != row for prev, row in pairwise(key_rows)]
        )
        last_doc_key = key_rows[-1]
        last_doc_index = doc_indices[-1]
        positions = (doc_indices[words.text[word_starts]] << 32) | starts
        is_duplicate = positions > cache.meet(digests, secondary_digests, positions)

        yield pa.record_batch(
            [
                *doc_keys.take(words.text[word_starts]).columns,
                digests,
                secondary_digests,
                starts,
                ends,
                is_duplicate,
            ],
            [
                *doc_keys.column_names,
                "digest",
                "digest_rest",
                "start",
                "end",
                "outranked",
            ],
        )


def _segment_word_bounds(words: Words, separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each line or paragraph with a word."""
    breaks = [match.end() for match in re.finditer(separator, words.characters.joined)]
    bounds = np.union1d(words.starts.searchsorted(breaks), words.firsts)
    return bounds[:-1], bounds[1:]


def _select_anchors(words: Words, hasher: SpanHasher) -> np.ndarray:
    """Return the start of the minimum-hash n-gram in each window of ``PASSAGE_STRIDE`` n-grams."""
    window_starts = words.windows(PASSAGE_WORDS + PASSAGE_STRIDE - 1)
    if not len(window_starts):
        return window_starts
    ngram_starts = np.arange(len(words) - PASSAGE_WORDS + 1)
    argmins = sliding_window_view(
        hasher(ngram_starts, ngram_starts + PASSAGE_WORDS), PASSAGE_STRIDE
    ).argmin(axis=1)
    anchors = window_starts + argmins[window_starts]
    return anchors[np.diff(anchors, prepend=-1) > 0]


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        removed_spans = [[] for _ in texts]
        for row in np.flatnonzero(batch["repeats"].is_valid()):
            starts, ends = (
                field.to_pylist() for field in batch["repeats"][row].values.flatten()
            )
            removed_spans[row] = _merge_and_extend_spans(
                texts[row], sorted(zip(starts, ends))
            )
            bounds = [
                0,
                *(offset for span in removed_spans[row] for offset in span),
                None,
            ]
            texts[row] = "".join(
                texts[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(
                    texts, pa.string(), mask=np.asarray(batch["text"].is_null())
                ),
                "removed_chars": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, _SPANS),
            }
        )


def _merge_and_extend_spans(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge spans with no word between them and extend them over trailing punctuation.

    Lines that would be left without words are covered entirely.
    """
    merged = spans[:1]
    for start, end in spans[1:]:
        if _WORD_CHARACTER.search(text, merged[-1][1], start):
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)

    extended = []
    for start, end in merged:
        prefix_start = start
        while prefix_start and _LINE_HEAD.match(text, prefix_start - 1):
            prefix_start -= 1
        at_line_start = prefix_start == 0 or text[prefix_start - 1] == "\n"
        if at_line_start and (tail := _LINE_TAIL.match(text, end)):
            extended.append((prefix_start, tail.end()))
        else:
            extended.append((start, _TRAILING_MARKS.match(text, end).end()))
    return extended
