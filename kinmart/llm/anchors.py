"""Content-defined anchors for matching identical byte windows (winnowing; Schleimer et al., 2003).

A window's anchor is the minimum hash of its n-grams. Identical windows have the same anchor, and adjacent windows
usually do, so a text has far fewer anchor runs than bytes.
"""

from collections.abc import Iterator

import numpy as np

from kinmart.llm.arrays import run_start_mask, sliding_uint64, runs

MAX_RUN_WINDOWS = 4096
_PART_BYTES = 1 << 20
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 29
    return values


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash every n-gram of ``gram_size`` bytes by repeatedly combining the hashes of two shorter n-grams."""
    width, base_grams = (
        (8, sliding_uint64(data)[: len(data) - 7]) if gram_size >= 8 else (1, data)
    )
    hashes = base_grams.astype(np.uint64)
    while width < gram_size:
        step = min(width, gram_size - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    return _mix_hashes(hashes)


def _find_minimizers(data: np.ndarray, window: int, gram_size: int) -> np.ndarray:
    """Return the window start, n-gram start and hash wherever the minimizer (leftmost minimum-hash n-gram) changes."""
    blocks = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _STRIDE):
        hashes = _gram_hashes(data[base : base + _STRIDE + window - 1], gram_size)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, window - gram_size + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = np.flatnonzero(run_start_mask(minima))
        gram_starts = (minima[starts] & _POSITION_MASK).view(np.int64)
        blocks.append(
            np.stack(
                [base + starts, base + gram_starts, hashes[gram_starts].view(np.int64)]
            )
        )
    minimizers = np.hstack(blocks)
    return minimizers[:, run_start_mask(minimizers[1])]


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield all windows as runs sharing an ``anchor``, with ``text`` index, ``first`` offset and ``windows`` count.

    ``places`` counts the anchor's occurrences in the run. It exceeds one only in periodic text, where a run can
    contain duplicate windows. Runs are yielded in chunks of bounded size, regardless of text length.
    """
    for base in range(0, len(data), _PART_BYTES):
        yield _compute_anchor_runs(
            data[base : base + _PART_BYTES + window - 1],
            offsets - base,
            window,
            gram_size,
        )


def _compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram_size: int
) -> dict[str, np.ndarray]:
    starts, gram_starts, anchors = _find_minimizers(data, window, gram_size)
    text_ids = np.searchsorted(offsets, gram_starts, "right") - 1
    first = np.maximum(starts, offsets[text_ids]) - offsets[text_ids]
    stop = (
        np.minimum(
            np.append(starts, len(data) - window + 1)[1:],
            offsets[text_ids + 1] - window + 1,
        )
        - offsets[text_ids]
    )
    text_ids, first, stop, anchors = (
        column[first < stop] for column in (text_ids, first, stop, anchors)
    )
    run_starts, run_ends = runs(
        run_start_mask(text_ids, anchors, first // MAX_RUN_WINDOWS)
    )
    return {
        "text": text_ids[run_starts],
        "first": first[run_starts].astype(np.int32),
        "windows": (stop[run_ends - 1] - first[run_starts]).astype(np.int32),
        "anchor": anchors[run_starts],
        "places": (run_ends - run_starts).astype(np.int32),
    }
