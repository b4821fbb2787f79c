"""The three computations that run as Python inside tasks, on Arrow batches, for want of a built-in.

This module travels with the tasks, so executors don't need the package installed. It must therefore import
nothing else from the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _longest_common_substring(first: str, second: str) -> str:
    """The longest substring of both; of several, the earliest in ``first``."""
    start, best = 0, ""
    while start + len(best) < len(first):
        longer = first[start : start + len(best) + 1]
        if longer in second:
            best = longer
        else:
            start += 1
    return best


def matched_characters(first: str, second: str, needed: int = 0) -> int:
    """Characters in common by Ratcliff and Obershelp's measure; 0 as soon as ``needed`` is out of reach.

    The longest shared substring counts, and so, in the same way, do the parts to its left and to its right.
    """
    reachable = min(len(first), len(second))
    pending = [(first, second)]
    while pending and reachable >= needed:
        one, other = pending.pop()
        reachable -= min(len(one), len(other))
        if shared := _longest_common_substring(one, other):
            sides = [
                side
                for side in zip(one.split(shared, 1), other.split(shared, 1))
                if all(side)
            ]
            reachable += len(shared) + sum(min(map(len, side)) for side in sides)
            pending += sides
    return reachable if reachable >= needed else 0


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one mixing of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def minhash_signatures(
    texts: pd.Series, bands: int, band_width: int, sketch_words: int
) -> np.ndarray:
    """A row of 64-bit words for each text of three or more characters, from the MinHashes of its trigrams.

    The first ``bands`` words each hash a band of MinHashes. The others hold one bit from each of 64 MinHashes.
    """
    lengths = texts.str.len().to_numpy(np.int64)
    ends = np.cumsum(lengths)
    points = np.frombuffer(
        ("".join(texts) + "  ").encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    runs = (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]
    grams = _splitmix64(np.delete(runs, np.concatenate([ends - 2, ends - 1]))).astype(
        np.uint32
    )
    starts = np.cumsum(lengths - 2) - (lengths - 2)
    count = max(bands * band_width, 64 * sketch_words)
    factors = (
        _splitmix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    least = [
        np.minimum.reduceat(grams * factor, starts) + np.uint64(i << 32)
        for i, factor in enumerate(factors)
    ]
    minhashes = _splitmix64(np.stack(least, axis=1))
    band_hashes = (
        minhashes[:, : bands * band_width]
        .reshape(len(texts), bands, band_width)
        .sum(axis=2)
    )
    sketch = np.packbits(minhashes[:, : 64 * sketch_words] & 1, axis=1).view(np.uint64)
    return np.hstack([band_hashes, sketch]).view(np.int64)


def least_connected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From edges ``(a, b)``, each ``node`` with the least node it is connected to, as ``component``."""
    parent = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [root(node) for node in parent]}
        )
