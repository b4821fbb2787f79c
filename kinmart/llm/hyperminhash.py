"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2020).

Each shingle is assigned to a bucket by its hash. A 16-bit register compresses each bucket's minimum hash to its
leading zero count and the ten bits after the first set bit.
"""

import numpy as np
import pyarrow as pa

from kinmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from kinmart.llm.words import WHITE_SPACE, tokenize

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 30
_VALUE_BITS = 52
# Marks a register copied into an empty bucket by densification. These registers are used only for LSH banding.
_DENSIFIED_FLAG = 1 << 15
# For each bucket, the order in which other buckets are probed for a register to copy.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, -1)
).astype(np.uint8)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = tokenize(texts, WHITE_SPACE)
    # Zero-pad each text so that a text shorter than ``width`` still produces one shingle.
    offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
    combined = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(combined)]
        )
    counts = np.where(words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0)
    hashes = splitmix64(combined[concat_ranges(offsets[:-1], counts)])
    bounds = lengths_to_offsets(counts).tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    is_first = run_start_mask(segment_ids(counts), hashes)
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[bounds])


def compute_fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint of each set as two 64-bit words. Equal sets have equal fingerprints."""
    sums = np.zeros((len(sizes), 2), np.uint64)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    sums[sizes > 0] = np.stack(
        [np.add.reduceat(terms, starts) for terms in (hashes, splitmix64(hashes))],
        axis=1,
    )
    return sums


def compute_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the sketch of each set as one row of registers.

    Empty buckets are filled by densification (Shrivastava, 2017), so that an LSH band of a small set still depends on
    several shingles.
    """
    register_idx = segment_ids(sizes) * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(
        np.int64
    )
    is_min = run_start_mask(register_idx)
    fraction, exponent = np.frexp(
        ((hashes[is_min] << BUCKET_BITS) >> (64 - _VALUE_BITS) | 1).astype(np.float64)
    )
    n_zeros = np.minimum(_VALUE_BITS - exponent, _MAX_LEADING_ZEROS)
    sparse = np.zeros(len(sizes) * BUCKETS, np.uint16)
    sparse[register_idx[is_min]] = (n_zeros + 1) << MANTISSA_BITS | (
        (2 * fraction - 1) * (1 << MANTISSA_BITS)
    ).astype(np.int32)
    registers = sparse.copy()
    empty_idx = np.flatnonzero((sparse == 0) & np.repeat(sizes > 0, BUCKETS))
    for probe_buckets in _DENSIFICATION_ORDER.T:
        bucket = empty_idx & (BUCKETS - 1)
        candidates = sparse[empty_idx - bucket + probe_buckets[bucket]]
        registers[empty_idx] = candidates | _DENSIFIED_FLAG
        empty_idx = empty_idx[candidates == 0]
    return registers.reshape(-1, BUCKETS)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    With Poisson-distributed bucket counts, the minimum hashes are exponentially distributed. The probability that both
    have a given leading zero count has a closed form, and the mantissa divides that range into equal cells.
    """
    totals, inverse = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _MAX_LEADING_ZEROS + 2)
    tail_prob = np.exp(-np.outer(totals / BUCKETS, lower_bounds))
    collision_factor = (tail_prob - tail_prob**2) @ lower_bounds / (1 << MANTISSA_BITS)
    return (
        collision_factor[inverse]
        * left_sizes
        * right_sizes
        / (left_sizes + right_sizes)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for pairs of non-empty sketches."""
    matching = ((left == right) & (left < _DENSIFIED_FLAG)).sum(axis=1, dtype=np.int16)
    occupied = ((left & right) < _DENSIFIED_FLAG).sum(axis=1, dtype=np.int16)
    return (
        np.maximum(matching - expected_collisions(left_sizes, right_sizes), 0)
        / occupied,
        occupied,
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, with a false negative rate within ``miss_rate`` at ``similarity``."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)
