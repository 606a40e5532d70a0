"""Task-side helpers for ragged arrays, stored as one flat array of values plus the start offset of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(counts_to_offsets(values)[offsets])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges [start, stop) into parallel arrays of (range index, value)."""
    offsets = counts_to_offsets(stops - starts)
    range_idx = offsets_to_row_indices(offsets)
    return range_idx, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_idx]


def iter_chunks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `max_values` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths(column: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string or binary value; 0 for nulls."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    return (
        (pc.list_value_length(column) if is_list else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group records into one list of structs per row. Records must already be sorted by `row_indices`."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return lists(counts_to_offsets(np.bincount(row_indices, minlength=n_rows)), records)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from data and offset buffers; the inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)
