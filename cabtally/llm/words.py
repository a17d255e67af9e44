"""Vectorized word segmentation and hashing for batches of texts, using numpy arrays."""

import copy
import unicodedata
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from cabtally.llm.batches import lengths_to_offsets

_GAP, _APOSTROPHE, _POINT, _SIGN, _LETTER, _DIGIT, _SINGLE = range(7)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        powers = np.full(len(values) + 1, base, np.uint64).cumprod()
        self._sums = np.zeros_like(powers)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._powers_to_end = powers[::-1]
        self._unshift = np.uint64(pow(base, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers_to_end[starts]
        return mix64(shifted * self._unshift)


class CharacterBuffer:
    """Concatenated newline-terminated texts; ``origins`` holds the start offset of each."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join([*texts, ""])
        self.codes = code_points(self.joined).astype(np.intp)
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def each(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        table[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return table.take(self.codes)


class Words:
    """The words in a batch of texts, in order, with case-insensitive hashes.

    A word is a run of letters (``don't``), a number (``1,250.5``), an ideograph, or a currency,
    percent or degree sign next to a number. ``starts`` and ``ends`` index into ``characters``.
    ``text`` holds each word's text index, and ``firsts`` the index of each text's first word.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = CharacterBuffer(texts)
        classes = characters.each(_classify_character, np.int8)
        for joiner, word_class in ((_APOSTROPHE, _LETTER), (_POINT, _DIGIT)):
            idx = np.flatnonzero(classes == joiner)
            classes[
                idx[(classes[idx - 1] == word_class) & (classes[idx + 1] == word_class)]
            ] = word_class
        idx = np.flatnonzero(classes == _SIGN)
        prev_idx = np.where(classes[idx - 1] == _GAP, idx - 2, idx - 1)
        follows_number = (classes[prev_idx] == _DIGIT) & (
            characters.codes[idx - 1] != ord("\n")
        )
        classes[idx[follows_number | (classes[idx + 1] == _DIGIT)]] = _SINGLE
        boundaries = np.flatnonzero(
            (classes != np.roll(classes, 1)) | (classes == _SINGLE)
        )
        word_segments = np.flatnonzero(classes[boundaries] >= _LETTER)
        self.starts = boundaries[word_segments]
        self.ends = boundaries[word_segments + 1]
        self.in_word = classes >= _LETTER
        self.is_number = classes[self.starts] == _DIGIT
        self.firsts = self.starts.searchsorted(characters.origins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

        self._folded = characters.joined.casefold().replace("’", "'")
        self._starts, self._ends = self.starts, self.ends
        # Case folding expands some characters, such as the sharp s, so offsets need remapping.
        if len(self._folded) > len(characters.joined):
            folded_offsets = lengths_to_offsets(
                characters.each(lambda c: len(c.casefold()), np.int8)
            )
            self._starts, self._ends = (
                folded_offsets[self.starts],
                folded_offsets[self.ends],
            )
        self._hash = SpanHasher(code_points(self._folded))
        self.hashes = self._hash(self._starts, self._ends)

    def __len__(self) -> int:
        return len(self.starts)

    def grouped(self, boundaries: np.ndarray) -> "Words":
        """Merge each group between ``boundaries`` into one word. Groups must not span texts."""
        merged = copy.copy(self)
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        merged.starts, merged.ends = self.starts[first_idx], self.ends[last_idx]
        merged.is_number, merged.text = self.is_number[first_idx], self.text[first_idx]
        merged.firsts = first_idx.searchsorted(self.firsts)
        merged._starts, merged._ends = self._starts[first_idx], self._ends[last_idx]
        merged.hashes = self._hash(merged._starts, merged._ends)
        return merged

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` characters; words of that length or shorter get 0."""
        stem_ends = self._starts + length
        return self._hash(
            self._starts, np.where(stem_ends < self._ends, stem_ends, self._starts)
        )

    def spellings(self, text_idx: int) -> list[str]:
        """Return the case-folded words of one text."""
        word_slice = slice(self.firsts[text_idx], self.firsts[text_idx + 1])
        spans = zip(self._starts[word_slice].tolist(), self._ends[word_slice].tolist())
        return [self._folded[start:end] for start, end in spans]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.firsts[1:][self.text]
        )

    def spans(
        self, start_idx: np.ndarray, stop_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end code-point offsets within their text."""
        text_offsets = self.characters.origins[self.text[start_idx]]
        return (
            self.starts[start_idx] - text_offsets,
            self.ends[stop_idx - 1] - text_offsets,
        )


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return hashes of the given words that are compatible with ``Words.hashes``."""
    folded = [word.casefold() for word in words]
    offsets = lengths_to_offsets([len(word) for word in folded])
    return SpanHasher(code_points("".join(folded)))(offsets[:-1], offsets[1:])


class WordLookup:
    """A vectorized lookup table keyed by word hash. Missing words map to zero."""

    def __init__(self, values: dict[str, float], dtype: type):
        hashes = word_hashes(values)
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._values = np.array([*values.values()], dtype)[order]
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[hashes.astype(np.uint16)] = True

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        result = np.zeros(len(hashes), self._values.dtype)
        candidates = np.flatnonzero(self._may_be_listed[hashes.astype(np.uint16)])
        positions = self._hashes.searchsorted(hashes[candidates], "right") - 1
        is_match = self._hashes[positions] == hashes[candidates]
        result[candidates[is_match]] = self._values[positions[is_match]]
        return result


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _SINGLE if unicodedata.east_asian_width(character) == "W" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if category == "Sc" or character in "%°":
        return _SIGN
    if character in "'’":
        return _APOSTROPHE
    return _POINT if character in ".," else _GAP
