"""NumPy building blocks for tasks: 64-bit hashing, and many lists laid end to end.

Such lists are one flat array plus their *bounds*: list `i` is `flat[bounds[i] : bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on every other."""
    hashes = (hashes ^ (hashes >> 30)) * MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_GAMMA + right)


def lengths_to_bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in any of the ranges."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return depth[:-1].cumsum(dtype=np.int32) > 0


def list_sums(flat: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    totals = np.zeros(len(flat) + 1, dtype)
    np.cumsum(flat, out=totals[1:])
    return np.diff(totals[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and bounds of a column of number lists; a null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_bounds(lengths)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text or binary column without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list as the bytes of its elements."""
    offsets = (bounds * flat.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
