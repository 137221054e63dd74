"""Helpers for ragged arrays, stored as flat values with ``offsets`` that delimit each sequence."""

import numpy as np
import pyarrow as pa
import zstandard

# A 64-bit constant for bit mixing. It is odd, so multiplication by it is invertible.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets: 0, followed by the end of each sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows and return their starts and ends. ``starts`` must be ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) >= width
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + width


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each sequence."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets; inverse of :func:`to_binary_array`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that unused high bytes take almost no space."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def decompress_ints(compressed: bytes, dtype) -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )
