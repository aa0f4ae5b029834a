"""NumPy helpers for ragged arrays within a single Arrow batch."""

import numpy as np
import pyarrow as pa
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    order = np.argsort(values)
    is_start = is_run_start(values[order])
    return np.sort(order[~(is_start & np.roll(is_start, -1))])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test whether each value is in ``sorted_values``, which must be ascending and non-empty."""
    return sorted_values[np.searchsorted(sorted_values[:-1], values)] == values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` unsigned 64-bit hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of an Arrow string array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(data: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an int64 array."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{data[0]}").ravel().astype(np.int64)
