"""A Huffman-shaped wavelet matrix: near-entropy sequence storage, queryable without decompression.

Bit plane l stores bit l of the code of every token whose code is long enough. Between planes,
tokens are stably sorted by that bit, and codes are assigned so that completed codes sort last.
See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import heapq

import numpy as np

from cabtally.llm.batches import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitVector:
    """A packed bit vector with cumulative popcounts per 512-bit block for rank and select."""

    def __init__(self, words: np.ndarray, ones_before: np.ndarray):
        self.words, self.ones_before = words, ones_before
        self._blocks = words.reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        words = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_WORDS, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(words, lengths_to_offsets(popcounts)[:-1])

    def unpacked(self, start: int, stop: int) -> np.ndarray:
        packed = self.words.view(np.uint8)[start // 8 : stop // 8 + 1]
        return np.unpackbits(packed, bitorder="little")[start % 8 :][
            : stop - start
        ].view(bool)

    def bit(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = (bit_offset[:, None] - np.arange(0, _BLOCK_BITS, 64)).clip(
            0, 64
        )
        low_bits = self._blocks[block] << (64 - prefix_lengths).astype(np.uint64)
        return self.ones_before[block] + np.bitwise_count(low_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = block_ranks.searchsorted(ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block]
        skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_idx = skipped.sum(axis=1)
        remaining = remaining - popcounts.sum(axis=1, where=skipped)
        bits = np.unpackbits(
            words[np.arange(len(word_idx)), word_idx].view(np.uint8), bitorder="little"
        )
        bit_offset = (
            bits.reshape(-1, 64).cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]
        ).sum(axis=1)
        return block * _BLOCK_BITS + word_idx * 64 + bit_offset


class WaveletMatrix:
    """Supports access, rank and select queries over a sequence of token ids.

    ``symbols`` holds the distinct ids in ascending order of ``code_lengths``, and ``counts`` their
    frequencies. The bit planes are concatenated in ``bits``.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        code_lengths: np.ndarray,
        counts: np.ndarray,
        bits: BitVector,
    ):
        self.symbols = symbols
        self.code_lengths = code_lengths
        self.counts = counts
        self.bits = bits
        self._codes, self._prefixes, self._first_leaf = _build_code_layout(code_lengths)
        self._sizes = _plane_sizes(counts, self._first_leaf)
        self._starts = lengths_to_offsets(self._sizes[:-1])
        self._ones_before = bits.rank(self._starts)
        self._zeros = self._sizes[:-1] - np.diff(self._ones_before)

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        frequencies = np.bincount(tokens)
        symbols = np.flatnonzero(frequencies)
        lengths = _huffman_code_lengths(frequencies[symbols])
        order = lengths.argsort(kind="stable")
        symbols, lengths = symbols[order], lengths[order]
        codes, _, first_leaf = _build_code_layout(lengths)
        sizes = _plane_sizes(frequencies[symbols], first_leaf)

        codebook = np.zeros(len(frequencies), np.min_scalar_type(1 << len(sizes)))
        codebook[symbols] = codes
        sequence = codebook[tokens]
        starts = lengths_to_offsets(sizes)
        planes = np.empty(starts[-1], bool)
        for level in range(len(sizes) - 1):
            plane = planes[starts[level] : starts[level + 1]]
            np.not_equal(sequence & (1 << level), 0, out=plane)
            partitions = [sequence.compress(~plane), sequence.compress(plane)]
            sequence = np.concatenate(partitions)[: sizes[level + 1]]
        return cls(
            symbols.astype(np.uint32),
            lengths,
            frequencies[symbols],
            BitVector.of(planes),
        )

    def __len__(self) -> int:
        return int(self._sizes[0])

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the sorts from the last plane to the first."""
        sequence = self.symbols[:0]
        for level in reversed(range(len(self._zeros))):
            leaves = slice(self._first_leaf[level], self._first_leaf[level + 1])
            partitioned = np.append(
                sequence, self.symbols[leaves].repeat(self.counts[leaves])
            )
            plane = self.bits.unpacked(self._starts[level], self._starts[level + 1])
            sequence = np.empty_like(partitioned)
            sequence[np.flatnonzero(~plane)] = partitioned[: self._zeros[level]]
            sequence[np.flatnonzero(plane)] = partitioned[self._zeros[level] :]
        return sequence

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError("Position outside the sequence")
        tokens = np.empty(len(positions), np.uint32)
        pending = np.arange(len(positions))
        node = np.zeros(len(positions), np.int64)
        for level in range(len(self._zeros)):
            bit = self.bits.bit(self._starts[level] + positions)
            positions = self._descend(level, bit, positions)
            node = node + bit * self._prefixes[level]
            leaf = node - self._prefixes[level + 1]
            is_leaf = leaf >= 0
            tokens[pending[is_leaf]] = self.symbols[
                self._first_leaf[level] + leaf[is_leaf]
            ]
            pending = pending[~is_leaf]
            positions = positions[~is_leaf]
            node = node[~is_leaf]
        return tokens

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        return len(
            self._run_of(self._path(token), start, len(self) if stop is None else stop)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        path = self._path(token)
        leaf_range = self._run_of(path, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for level, bit in reversed(list(enumerate(path))):
            start = self._starts[level]
            ones = self._ones_before[level]
            ranks = positions + (ones - self._zeros[level] if bit else start - ones)
            positions = self.bits.select(bit, ranks) - start
        return positions

    def _path(self, token: int) -> list[bool]:
        """Return the bits of a token's code, or an empty list if the token does not occur."""
        return [
            bool((self._codes[leaf] >> level) & 1)
            for leaf in np.flatnonzero(self.symbols == token)
            for level in range(self.code_lengths[leaf])
        ]

    def _run_of(self, path: list[bool], start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to their range at its leaf level."""
        bounds = np.clip([start, stop], 0, len(self) if path else 0)
        for level, bit in enumerate(path):
            bounds = self._descend(level, bit, bounds)
        return range(*bounds)

    def _descend(
        self, level: int, bit: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        ones = (
            self.bits.rank(self._starts[level] + positions) - self._ones_before[level]
        )
        return np.where(bit, self._zeros[level] + ones, positions - ones)


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for parent in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_count + right_count, parent))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(counts)], np.uint8).clip(min=1)


def _build_code_layout(
    code_lengths: np.ndarray,
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return codes for ascending lengths, plus per-level internal node counts and leaf offsets."""
    leaf_counts = np.bincount(code_lengths, minlength=1)[1:]
    prefixes = np.zeros(1, np.int64)
    codes = [np.empty(0, np.int64)]
    internal_counts = [1]
    for level, num_leaves in enumerate(leaf_counts):
        children = np.append(prefixes, prefixes | (1 << level))
        prefixes, leaf_codes = np.split(children, [len(children) - num_leaves])
        codes.append(leaf_codes)
        internal_counts.append(len(prefixes))
    return np.concatenate(codes), internal_counts, lengths_to_offsets(leaf_counts)


def _plane_sizes(counts: np.ndarray, first_leaf: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each plane, followed by a trailing zero."""
    cumulative_counts = lengths_to_offsets(counts)
    return cumulative_counts[-1] - cumulative_counts[first_leaf]
