"""Run NumPy code on Arrow batches of text in size-limited slices.

Texts are never split: one that exceeds the slice size is processed on its own. Task memory
therefore scales with the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps lists of texts to one value per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(decode_texts(column[row_slice]) for column in columns))
                for row_slice in iter_row_slices(columns, slice_bytes)
            ]
        )

    return arrow_udf(apply, result_type)


def iter_row_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``slice_bytes`` of text; oversized rows get their own slice."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in columns
    )
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < len(row_sizes):
        stop = max(
            int(offsets.searchsorted(offsets[start] + slice_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches by ``text`` column size and yield each slice with its decoded texts."""
    for batch in batches:
        for row_slice in iter_row_slices([batch["text"]], slice_bytes):
            yield batch[row_slice], decode_texts(batch["text"][row_slice])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
