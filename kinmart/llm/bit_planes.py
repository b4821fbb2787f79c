"""Exact bit-sliced inner products of many sparse count vectors with one signed vector (O'Neil and Quass, 1997).

Bit plane k of a vector is a bitmap holding bit k of each bucket's value. The inner product of two vectors is the sum,
over all pairs of planes, of the popcount of their bitwise AND multiplied by the planes' powers of two.
"""

from collections.abc import Iterator

import numpy as np

from kinmart.llm.arrays import run_start_mask, runs


def to_signed_bit_planes(values: np.ndarray) -> np.ndarray:
    """Encode integers in the fewest two's-complement bit planes, each a row of 64-bit words. The sign plane is last."""
    padded = np.pad(values.astype(np.int64), (0, -len(values) % 64))
    n_planes = int(np.maximum(padded, ~padded).max()).bit_length() + 1
    bits = (padded >> np.arange(n_planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def iter_count_planes(
    row_ids: np.ndarray, buckets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bit planes of the per-row bucket counts, ``width`` words wide, least significant bit first.

    Each plane is paired with the ids of the rows that have a bit set in it, since only long texts use higher planes.
    """
    cells = np.sort(row_ids * (64 * width) + buckets)
    starts, ends = runs(run_start_mask(cells))
    cells, counts = cells[starts], ends - starts
    while len(cells):
        set_bits = cells[counts & 1 == 1]
        word_starts = np.flatnonzero(run_start_mask(set_bits >> 6))
        rows, words = np.divmod(set_bits[word_starts] >> 6, width)
        is_new_row = run_start_mask(rows)
        plane = np.zeros((is_new_row.sum(), width), np.uint64)
        plane[np.cumsum(is_new_row) - 1, words] = np.bitwise_or.reduceat(
            np.uint64(1) << (set_bits & 63).view(np.uint64), word_starts
        )
        yield rows[is_new_row], plane
        cells = cells[counts > 1]
        counts = counts[counts > 1] >> 1


def weighted_counts(
    row_ids: np.ndarray, buckets: np.ndarray, n_rows: int, weight_planes: np.ndarray
) -> np.ndarray:
    """Sum the bucket weights over each row's occurrences. ``weight_planes`` comes from :func:`to_signed_bit_planes`."""
    powers = 1 << np.arange(len(weight_planes))
    powers[-1] *= -1
    totals = np.zeros(n_rows, np.int64)
    for bit, (rows, plane) in enumerate(
        iter_count_planes(row_ids, buckets, weight_planes.shape[1])
    ):
        popcounts = [
            np.bitwise_count(plane & weights).sum(axis=1, dtype=np.int32)
            for weights in weight_planes
        ]
        totals[rows] += (powers @ popcounts) << bit
    return totals
