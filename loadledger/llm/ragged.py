"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of sequence sizes."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_row_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one index array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    totals = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    is_nonempty = sizes > 0
    totals[is_nonempty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct row, in sorted row order, and each row's code into that array.

    Columns must hold non-negative integers. They are bit-packed into one key, which is compacted to dense codes
    whenever it would exceed 63 bits.
    """
    key = np.zeros(len(columns[0]), np.int64)
    key_bits = 0
    for column in columns:
        column_bits = int(column.max(initial=0)).bit_length()
        if key_bits + column_bits > 63:
            key, key_bits = _factorize_key(key)[1], len(key).bit_length()
        key <<= column_bits
        key |= column
        key_bits += column_bits
    return _factorize_key(key)


def _factorize_key(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    is_run_start = mark_run_starts(key[order])
    codes = np.empty(len(key), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], codes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and sizes of an Arrow list array. Null lists are treated as empty."""
    sizes = list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
