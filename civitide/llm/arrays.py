"""NumPy helpers for vectorized processing of Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that distributes consecutive integers evenly.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

SLICE_BYTES = 2**20
SLICE_ROWS = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand contiguous group sizes into each element's group index and position in its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of at most :data:`SLICE_ROWS` rows and about ``size`` bytes of text."""
    for batch in batches:
        byte_offsets = sum(
            get_bytes_and_offsets(batch[name])[1][:-1] for name in columns
        )
        slice_ids = byte_offsets // size + np.arange(len(batch)) // SLICE_ROWS
        for start, end in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    span, chunk = expand_group_indices(chunk_counts)
    remaining = lengths[span] - 8 * chunk
    excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    hashes = mix64(
        mix64(windows[starts[span] + 8 * chunk] << excess_bits)
        + remaining.view(np.uint64)
    )
    return np.add.reduceat(hashes, counts_to_offsets(chunk_counts)[:-1])
