"""A size-limited Bloom filter, built with Spark and probed with NumPy."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

MAX_WORDS = 1 << 22

# Each hash sets three bits in one 64-bit word, so a lookup needs a single memory access.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


def broadcast_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter over the 64-bit ``hash`` column, capped at 32 MiB."""
    num_words = min(1 << max(expected_items, 1024).bit_length(), MAX_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = shiftrightunsigned("hash", _WORD_SHIFT).bitwiseAND(num_words - 1)
    nonzero_words = (
        hashes.groupBy(word_index.alias("word"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def may_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned hashes for membership. False positives are possible, false negatives are not."""
    words = bitset.take(((hashes >> _WORD_SHIFT) & (len(bitset) - 1)).view(np.int64))
    first, second, third = (words >> ((hashes >> shift) & 63) for shift in _BIT_SHIFTS)
    return (first & second & third & 1).astype(bool)
