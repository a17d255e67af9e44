"""Batch text encoding from a tokenizer definition, tokenizing each distinct word only once."""

import codecs
import json
import re
import string
from itertools import count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabtally.llm.batches import lengths_to_offsets, concat_ranges

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32
_PUNCTUATION = ".,;:!?"
# Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+$"


def _build_byte_alphabet() -> str:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100 up."""
    substitutes = map(chr, count(0x100))
    characters = map(chr, range(0x100))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BYTE_ALPHABET = _build_byte_alphabet()
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
# UTF-8 continuation bytes of the accented Latin letters with lead byte 0xC3.
_ENDS_ACCENTED = _build_byte_mask({*range(0x80, 0xC0)} - {0x97, 0xB7})
_IS_PUNCTUATION = _build_byte_mask(_PUNCTUATION.encode())
# Every whitespace character begins with one of these bytes in UTF-8.
_MAY_BEGIN_SPACE = _build_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a word or of its trailing punctuation, so texts
    are split at those boundaries and token ids are cached per piece. Other tokenizer types
    receive whole texts. Truncation and padding are disabled regardless of the definition.
    """

    def __init__(self, definition: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_words = by_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        encoded = [text.encode() for text in texts]
        content = b"".join(encoded)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[
                _find_word_boundaries(np.frombuffer(content, np.uint8), is_boundary)
            ] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = split_buffer(content, boundaries).dictionary_encode()
        packed = self._packed_ids(pieces.dictionary)
        sizes = np.fromiter(map(len, packed), np.int64) // 4
        indices = pieces.indices.to_numpy()
        positions = concat_ranges(lengths_to_offsets(sizes)[indices], sizes[indices])
        ids = np.frombuffer(b"".join(packed), np.uint32)[positions]
        return (
            ids,
            lengths_to_offsets(sizes[indices])[boundaries.searchsorted(text_offsets)],
        )

    def _packed_ids(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return each piece's token ids as packed uint32 bytes, encoding only cache misses."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, pieces), object)
        misses = np.flatnonzero(~packed.astype(bool))
        texts = distinct_pieces.take(misses).cast(pa.large_string())
        is_word = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self._by_words
        )
        packed[misses[is_word]] = self._merged(pieces[misses[is_word]])
        for idx in misses[~is_word]:
            ids = self._tokenizer.encode(
                pieces[idx].decode(), add_special_tokens=False
            ).ids
            packed[idx] = np.array(ids, np.uint32).tobytes()

        cacheable = misses[
            pc.binary_length(texts).to_numpy() <= _MAX_CACHED_PIECE_BYTES
        ]
        to_cache = cacheable[: _MAX_CACHED_PIECES - len(self._known)]
        self._known.update(zip(pieces[to_cache], packed[to_cache]))
        return packed

    def _merged(self, words: np.ndarray) -> np.ndarray:
        """Return packed ids for plain words, applying BPE directly as they need no splitting."""
        byte_level_text, _ = codecs.charmap_decode(
            b",".join(words), "strict", _BYTE_ALPHABET
        )
        ids, offsets, get_id = [], [0], attrgetter("id")
        for tokens in map(
            self._merge, byte_level_text.split(",") if byte_level_text else ()
        ):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        packed = split_buffer(np.array(ids, np.uint32), 4 * np.array(offsets))
        return packed.to_numpy(zero_copy_only=False)


def split_buffer(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of a buffer as a binary array split at the given 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def supports_word_splitting(definition: str) -> bool:
    """Return whether a tokenizer is guaranteed to encode ``Encoder``'s pieces independently."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(rf"[\s{_PUNCTUATION}]|^[^<]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(content: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can safely be split.

    Splits fall before the last space or newline preceding a word, and before punctuation that
    follows a letter. A newline is not part of the next word, so it also gets a split after it.
    """
    spaces = np.flatnonzero((content[:-1] == ord(" ")) | (content[:-1] == ord("\n")))
    next_byte = content[spaces + 1]
    # Do not split whitespace at the end of a text or before a special token.
    spaces = spaces[
        ~(
            _MAY_BEGIN_SPACE[next_byte]
            | (next_byte == ord("<"))
            | is_text_start[spaces + 1]
        )
    ]
    punctuation = np.flatnonzero(_IS_PUNCTUATION.take(content))
    prev_byte, lead_byte = (
        content.take(punctuation - lag, mode="clip") for lag in (1, 2)
    )
    ends_word = _IS_LETTER[prev_byte] | (
        _ENDS_ACCENTED[prev_byte] & (lead_byte == 0xC3)
    )
    return np.concatenate(
        [spaces, spaces[content[spaces] == ord("\n")] + 1, punctuation[ends_word]]
    )
