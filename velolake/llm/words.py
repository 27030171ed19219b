"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from velolake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_pairs,
    run_bounds,
    mix64,
)

# Target bytes of text that a task processes at a time. A single longer text is never split.
BATCH_BYTES = 1 << 20

_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def build_byte_classes(apart: str = "") -> bytes:
    """Build a `find_words` lookup table: 0 for ASCII whitespace, 2 for bytes in `apart`, else 1."""
    return bytes(
        0 if chr(byte) in string.whitespace else 1 + (chr(byte) in apart)
        for byte in range(256)
    )


_DEFAULT_BYTE_CLASSES = build_byte_classes()


class Words(NamedTuple):
    """Tokenized texts: word `i` is `data[starts[i] : ends[i]]`; `bounds` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `BATCH_BYTES` of text in `column`."""
    for batch in batches:
        _, bounds = flatten_bytes(batch[column])
        slice_bounds = run_bounds(bounds[:-1] // BATCH_BYTES)
        for start, end in zip(slice_bounds[:-1], slice_bounds[1:]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def find_words(texts: pa.Array, byte_classes: bytes = _DEFAULT_BYTE_CLASSES) -> Words:
    """Split texts into words: maximal runs of bytes of the same class, excluding whitespace."""
    data, text_bounds = flatten_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, text_bounds)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_lane(span_idx, offset):
        n_bytes = np.minimum(lengths[span_idx] - offset, 8)
        return lanes[starts[span_idx] + offset] & _LANE_MASKS[n_bytes]

    hashes = hash_pairs(lengths.astype(np.uint64), read_lane(slice(None), 0))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        active_idx = np.flatnonzero(lengths > offset)
        hashes[active_idx] = hash_pairs(
            hashes[active_idx], read_lane(active_idx, offset)
        )
    for span in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_phrases(
    word_hashes: np.ndarray, starts: np.ndarray, lengths, base=GOLDEN_GAMMA
) -> np.ndarray:
    """Hash each short sequence of word hashes. Each odd `base` gives a different hash function."""
    phrase_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(lengths, initial=0) if len(starts) else 0):
        phrase_hashes *= base
        phrase_hashes += word_hashes.take(starts + offset, mode="clip") * (
            offset < lengths
        )
    return mix64(phrase_hashes)
