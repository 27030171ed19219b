"""HyperMinHash sketches of shingle sets.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020). Each shingle is hashed to one
of `REGISTERS` buckets. A bucket stores its minimum hash, compressed like a floating-point number to
the leading zero count and the `MANTISSA_BITS` bits after the first set bit. The probability that a
register matches between two sets is about their Jaccard similarity, plus a small collision rate.

Small sets leave buckets empty, and these would match across all small sets. Empty buckets therefore
copy a filled one, following Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing" (2017). Densified registers are used for LSH banding but not for similarity estimates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velolake.llm.arrays import (
    lengths_to_bounds,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
)
from velolake.llm.words import find_words, hash_phrases

BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
# Register layout: 1 bit for the densified flag, 5 for the leading zero count, 10 for the mantissa.
REGISTER = np.dtype("<u2")
DENSIFIED_FLAG = 1 << 15
MAX_ZEROS = 31
MANTISSA_BITS = 10

_FRACTION_BITS = 52
# Row `b` is the fixed pseudorandom order in which empty bucket `b` probes for a filled bucket.
_DENSIFICATION_ORDER = (
    mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1).argsort()
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.uint8)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each ASCII-lowercased text, and the per-text bounds.

    A text with fewer than `shingle_words` words produces a single shingle of all its words.
    """
    words = find_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    bounds = lengths_to_bounds(shingle_counts)
    shingles = hash_phrases(words.hashes(), starts, np.repeat(widths, shingle_counts))
    for start, end in zip(bounds[:-1], bounds[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][shingle_counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(list_sums(is_first, bounds))


def sketch_sets(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. All registers of an empty set are flagged densified."""
    buckets = (shingles >> (64 - BUCKET_BITS)).astype(np.int64)
    fractions = (shingles & ((1 << _FRACTION_BITS) - 1) | 1) / (1 << _FRACTION_BITS)
    min_hashes = np.ones((len(bounds) - 1, REGISTERS))
    np.minimum.at(
        min_hashes.reshape(-1), parent_indices(bounds) * REGISTERS + buckets, fractions
    )

    is_filled = min_hashes < 1
    significands, exponents = np.frexp(min_hashes)
    mantissas = ((2 * significands - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    packed = np.minimum(-exponents, MAX_ZEROS) << MANTISSA_BITS | mantissas
    registers = np.where(is_filled, packed, DENSIFIED_FLAG).astype(REGISTER)

    rows, empty_buckets = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for source_by_bucket in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        sources = source_by_bucket[empty_buckets]
        can_copy = is_filled[rows, sources]
        registers[rows[can_copy], empty_buckets[can_copy]] |= registers[
            rows[can_copy], sources[can_copy]
        ]
        rows = rows[~can_copy]
        empty_buckets = empty_buckets[~can_copy]
    return registers


def _collision_probability(load: np.ndarray) -> np.ndarray:
    """Return the mean width of the hash range encoded the same as the minimum of `load` hashes."""
    lower_bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    prob_none_below = np.exp(-np.multiply.outer(load, lower_bounds))
    return (prob_none_below - prob_none_below**2) @ lower_bounds / (1 << MANTISSA_BITS)


_LOADS = np.geomspace(1 / REGISTERS, 2.0**MAX_ZEROS, 400)
_COLLISION_PROBABILITIES = _collision_probability(_LOADS)


def expected_collisions(size, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of these sizes."""
    union_sizes = size + other_sizes
    return (
        size
        * (other_sizes / union_sizes)
        * np.interp(union_sizes / REGISTERS, _LOADS, _COLLISION_PROBABILITIES)
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other set, and the register counts used."""
    is_filled = sketch < DENSIFIED_FLAG
    match_counts = np.count_nonzero((other_sketches == sketch) & is_filled, axis=1)
    filled_counts = np.count_nonzero(
        (other_sketches < DENSIFIED_FLAG) | is_filled, axis=1
    )
    return (
        match_counts - expected_collisions(size, other_sizes)
    ) / filled_counts, filled_counts


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate within `miss_rate` at `threshold`."""
    widths = range(1, REGISTERS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (REGISTERS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)
