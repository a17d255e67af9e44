"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Documents and benchmark items are normalised to templates that replace such words with typed
placeholders. Sliding windows over the templates are joined on their hash. Matches are then checked
for consistent substitution: a value that recurs in the item must always have the same replacement.

Each text gets two templates: a word-level one, and a phrase-level one that treats ``Mary Jane``,
``twenty-five`` or ``3/4`` as a single placeholder. The phrase-level template finds replacements
with a different word count; the word-level template is independent of the separators between words.

A Bloom filter applied during the scan drops windows that occur in no item, so only likely matches
reach the join and the benchmark can be of any size.
"""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from cabtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from cabtally.llm.bloom import broadcast_bloom_filter, may_contain
from cabtally.llm.corpus import DOC_KEY_COLUMNS, select_with_key, filter_by_keys
from cabtally.llm.words import SpanHasher, Words, WordLookup
from cabtally.operators.keys import join_null_safe, prepare_lookup
from cabtally.workspace import materialize

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and ratio. UNIT_NAMES also match with a plural "s".
UNIT_SYMBOLS = (
    "mm cm m km ft feet inches mph mg g kg oz lb lbs ml l $ € £ ¥ % °".split()
)
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro yen percent degree
""".split()

# Common English sentence starters, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    after an and at but each find for from given he her his how if in it its of on she the their
    then there they this to we what when where which who why with you
""".split()

_LITERAL, _OPENER, _NUMBER, _UNIT, _NAME = range(5)
_WORD_KINDS = WordLookup(
    dict.fromkeys(SENTENCE_STARTERS, _OPENER)
    | dict.fromkeys(NUMBER_WORDS, _NUMBER)
    | dict.fromkeys(
        [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES)], _UNIT
    ),
    np.uint8,
)

# Windows with fewer literals must match verbatim, or they would match any list of numbers or names.
_MIN_LITERALS = 3

# Single-character separators that join the words of a multi-word name, number or unit.
_JOINER_CODE_POINTS = [ord(character) for character in " -/"]

_WINDOWS_SCHEMA = """array<struct<
    hash: long, phrased: boolean, first: long, length: long, start: long, end: long,
    first_word: long, last_word: long, text_words: long,
    slots: array<struct<is_name: boolean, value: long>>
>>"""


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.75,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    A pair matches if shared windows cover at least ``min_words`` words of the item, or all of a
    shorter item. Case, whitespace and punctuation are ignored. Windows with the same offset between
    document and item are verified together: their consistency is the fraction of distinct
    substitutions that neither map a value to a second replacement nor merge two names. Below
    ``min_consistency``, only verbatim windows count.

    Items shorter than ``window`` are matched in full. Null and empty texts never match. Items with
    fewer than ``shortest_item`` words are skipped because they could occur in any text by chance.

    The result has the document key, ``item_id``, ``matched_words``, ``coverage`` (of the item),
    ``reparameterised``, and the ``start`` and ``end`` of the span containing the matches.
    """
    items = benchmark.select("item_id", "text").distinct()
    lowercase_hashes = make_text_udf(_hash_lowercase_words, "array<long>")("text")
    vocabulary = materialize(
        items.select(explode(lowercase_hashes).alias("hash")), "vocabulary"
    )
    vocabulary_bloom = broadcast_bloom_filter(vocabulary, vocabulary.count())

    item_windows_udf = make_text_udf(
        partial(_extract_item_windows, vocabulary_bloom, window, shortest_item),
        _WINDOWS_SCHEMA,
    )
    item_windows = materialize(
        items.select(
            "item_id", F.hash("text").alias("version"), inline(item_windows_udf("text"))
        ),
        "item-windows",
    )
    counts_by_length = dict(item_windows.groupBy("length").count().collect())
    window_bloom = broadcast_bloom_filter(item_windows, sum(counts_by_length.values()))
    lengths = {window, *counts_by_length}
    doc_windows_udf = make_text_udf(
        partial(_extract_document_windows, vocabulary_bloom, window_bloom, lengths),
        _WINDOWS_SCHEMA,
    )

    item = struct("item_id", "version", "text_words").alias("item")
    original = struct("first", "first_word", "last_word", "slots").alias("original")
    lookup = prepare_lookup(item_windows.select("hash", "phrased", item, original))
    candidates = select_with_key(docs, inline(doc_windows_udf("text"))).join(
        lookup, ["hash", "phrased"]
    )
    matched_words = col("matched_words")
    item_words = col("item.text_words")
    return (
        _verify_alignments(candidates, min_consistency)
        .groupBy(*DOC_KEY_COLUMNS, "item")
        .agg(
            size(_collect_array_union("covered")).alias("matched_words"),
            (
                size(_collect_array_union("covered"))
                > size(_collect_array_union("verbatim"))
            ).alias("reparameterised"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter(matched_words >= least(item_words, lit(min_words)))
        .withColumn("coverage", matched_words / item_words)
        .select(
            *DOC_KEY_COLUMNS,
            "item.item_id",
            matched_words,
            "coverage",
            "reparameterised",
            "start",
            "end",
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match (or nulls) for each row.

    The best match covers the most words, with ties broken by the greatest ``item_id``. Duplicate
    rows each get the same result, other columns are ignored, and an empty benchmark flags nothing.
    """
    match_struct = struct(
        "matched_words", "item_id", "coverage", "reparameterised", "start", "end"
    )
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(count("*").alias("n_items"), F.max(match_struct).alias("best"))
    )
    return join_null_safe(
        select_with_key(docs), matches_by_doc, DOC_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark, **options).select(*DOC_KEY_COLUMNS),
        "contaminated",
    )
    return filter_by_keys(docs, contaminated_keys, "anti")


def _verify_alignments(candidates: DataFrame, min_consistency: float) -> DataFrame:
    """Check each item-document alignment for consistency and compute the item words it covers."""
    shift = (col("first") - col("original.first")).alias("shift")
    word_positions = sequence("original.first_word", "original.last_word")
    is_verbatim = col("slots") == col("original.slots")
    substitutions = zip_with(
        "original.slots",
        "slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    alignments = candidates.groupBy(*DOC_KEY_COLUMNS, "item", "phrased", shift).agg(
        _collect_array_union(word_positions).alias("by_template"),
        _collect_array_union(when(is_verbatim, word_positions)).alias("verbatim"),
        _collect_array_union(substitutions).alias("swaps"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    conflicts = count_duplicates(col("swaps.old")) + count_duplicates(
        F.filter("swaps.new", lambda s: s.is_name)
    )
    is_consistent = size("swaps") - conflicts >= min_consistency * size("swaps")
    covered = when(is_consistent, col("by_template")).otherwise(col("verbatim"))
    return alignments.withColumn("covered", covered).filter(size("covered") > 0)


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


class _Windows(NamedTuple):
    """Window structs (see ``_WINDOWS_SCHEMA``) and the index of each window's source text."""

    values: pa.Array
    text: np.ndarray


class _Template:
    """Text normalised to ``terms``: literals and placeholders for words (phrases if ``phrased``)."""

    def __init__(self, words: Words, kinds: np.ndarray, phrased: bool):
        self._words, self._phrased = words, phrased
        self._bounds = (
            _find_phrase_boundaries(words, kinds)
            if phrased
            else np.arange(len(words) + 1)
        )
        self.terms = words.grouped(self._bounds) if phrased else words
        self._kinds = kinds = kinds[self._bounds[:-1]]
        is_slot = kinds >= _NUMBER
        self._slots = np.flatnonzero(is_slot)
        self._slots_before = lengths_to_offsets(is_slot)
        self._by_type = SpanHasher(np.where(is_slot, kinds, self.terms.hashes))
        self._by_value = SpanHasher(self.terms.hashes + kinds)

    def sought(self, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices of all windows, and of texts too short for a full window."""
        term_counts = np.diff(self.terms.firsts)
        window_starts = self.terms.windows(window)
        is_short = (term_counts >= max(shortest, 1)) & (term_counts < window)
        starts = np.concatenate([window_starts, self.terms.firsts[:-1][is_short]])
        return starts, np.concatenate(
            [window_starts + window, self.terms.firsts[1:][is_short]]
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes = self._by_type(starts, stops)
        verbatim_idx = np.flatnonzero(
            stops - starts - self._slot_counts(starts, stops) < _MIN_LITERALS
        )
        hashes[verbatim_idx] = self._by_value(starts[verbatim_idx], stops[verbatim_idx])
        return hashes

    def windows(self, starts: np.ndarray, stops: np.ndarray) -> _Windows:
        terms = self.terms
        text_idx = self.terms.text[starts]
        slot_counts = self._slot_counts(starts, stops)
        slots = self._slots[concat_ranges(self._slots_before[starts], slot_counts)]
        slot_hashes = terms.hashes[slots].view(np.int64)
        char_starts, char_ends = terms.spans(starts, stops)
        window_structs = to_struct_array(
            hash=self.hashes(starts, stops).view(np.int64),
            phrased=np.full(len(starts), self._phrased),
            first=starts - terms.firsts[text_idx],
            length=stops - starts,
            start=char_starts,
            end=char_ends,
            first_word=self._bounds[starts] - self._words.firsts[text_idx],
            last_word=self._bounds[stops] - self._words.firsts[text_idx] - 1,
            text_words=np.diff(self._words.firsts)[text_idx],
            slots=to_list_array(
                to_struct_array(is_name=self._kinds[slots] == _NAME, value=slot_hashes),
                slot_counts,
            ),
        )
        return _Windows(window_structs, text_idx)

    def _slot_counts(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._slots_before[stops] - self._slots_before[starts]


def _classify_words(words: Words, ordinary: np.ndarray) -> np.ndarray:
    """Classify each word as a number, unit, name or literal.

    A name is a capitalised word missing from ``ordinary``, the Bloom filter of the benchmark's
    lowercase words. The rule needs no context, so an item is classified the same way wherever it
    appears in a sentence.
    """
    kinds = _WORD_KINDS[words.hashes]
    kinds[words.is_number] = _NUMBER
    is_upper = words.characters.each(str.isupper, bool)
    capitalised_idx = np.flatnonzero(
        is_upper[words.starts] & ~is_upper[words.ends - 1] & (kinds == _LITERAL)
    )
    kinds[capitalised_idx[~may_contain(ordinary, words.hashes[capitalised_idx])]] = (
        _NAME
    )
    return kinds


def _find_phrase_boundaries(words: Words, kinds: np.ndarray) -> np.ndarray:
    """Return all word boundaries except those between joined placeholders of the same kind."""
    same_kind_idx = (
        np.flatnonzero((kinds[1:] >= _NUMBER) & (kinds[1:] == kinds[:-1])) + 1
    )
    previous_ends = words.ends[same_kind_idx - 1]
    is_joined = (words.starts[same_kind_idx] == previous_ends + 1) & np.isin(
        words.characters.codes[previous_ends], _JOINER_CODE_POINTS
    )
    return np.delete(np.arange(len(words) + 1), same_kind_idx[is_joined])


def _hash_lowercase_words(texts: list[str]) -> pa.Array:
    words = Words(texts)
    lowercase_idx = np.flatnonzero(
        words.characters.each(str.islower, bool)[words.starts]
    )
    return to_list_array(
        words.hashes[lowercase_idx].view(np.int64),
        np.bincount(words.text[lowercase_idx], minlength=len(texts)),
    )


def _extract_item_windows(
    ordinary: Broadcast, window: int, shortest: int, texts: list[str]
) -> pa.Array:
    """Extract all windows, plus variants with names as literals to match single-case copies."""
    words = Words(texts)
    kinds = _classify_words(words, ordinary.value)
    word_template, phrase_template = (
        _Template(words, kinds, phrased) for phrased in (False, True)
    )
    literal_name_template = _Template(
        words, np.where(kinds == _NAME, _LITERAL, kinds), phrased=False
    )
    starts, stops = word_template.sought(window, shortest)
    has_names = word_template.hashes(starts, stops) != literal_name_template.hashes(
        starts, stops
    )
    window_batches = [
        word_template.windows(starts, stops),
        literal_name_template.windows(starts[has_names], stops[has_names]),
        phrase_template.windows(*phrase_template.sought(window, shortest)),
    ]
    return _group_windows_by_text(window_batches, len(texts))


def _extract_document_windows(
    ordinary: Broadcast, wanted: Broadcast, lengths: Collection[int], texts: list[str]
) -> pa.Array:
    words, window_batches = Words(texts), []
    kinds = _classify_words(words, ordinary.value)
    for phrased in (False, True):
        template = _Template(words, kinds, phrased)
        for length in lengths:
            starts = template.terms.windows(length)
            candidate_starts = starts[
                may_contain(wanted.value, template.hashes(starts, starts + length))
            ]
            window_batches.append(
                template.windows(candidate_starts, candidate_starts + length)
            )
    return _group_windows_by_text(window_batches, len(texts))


def _group_windows_by_text(
    window_batches: Sequence[_Windows], texts: int
) -> pa.ListArray:
    """Group windows into one list per text, where ``texts`` is the number of texts."""
    values = pa.concat_arrays([windows.values for windows in window_batches])
    text_idx = np.concatenate([windows.text for windows in window_batches])
    return to_list_array(
        values.take(text_idx.argsort(kind="stable")),
        np.bincount(text_idx, minlength=texts),
    )
