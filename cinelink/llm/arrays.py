"""Arrow text columns as numpy arrays, and ragged slices of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The slices between neighbouring offsets as an Arrow column, without copying the bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every slice, one slice after another."""
    ends = offsets_of(lengths)
    return np.repeat(np.asarray(starts, np.int64) - ends[:-1], lengths) + np.arange(ends[-1])


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches whose texts hold about ``size`` bytes, a longer text alone."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        start, total = 0, 0
        for row, length in enumerate(lengths):
            if total and total + length > size:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += length
        if start < batch.num_rows:
            yield batch.slice(start)


def list_column(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list per row from all rows' values and each row's number of them."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), values)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data), "<u8")
    for shift in range(min(8, len(data))):
        count = (len(data) - shift + 7) // 8
        out[shift::8] = padded[shift : shift + 8 * count].view("<u8")
    return out
