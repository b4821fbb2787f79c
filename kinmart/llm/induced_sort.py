"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

This is SA-IS (Nong, Zhang and Chan, 2009), with priority queues in place of bucket pointers as in Bingmann, Fischer and
Osipov (2013). A suffix is *L-type* if it is greater than the next suffix and *S-type* if it is smaller; an *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending
sweep induces the order of the L-type suffixes, and a descending sweep induces the order of the S-type suffixes. Run on
unsorted LMS suffixes, the same two sweeps sort the LMS substrings. Naming those substrings by rank gives a reduced text
of at most half the length, whose suffixes are sorted recursively to get the order of the LMS suffixes.

A queue entry packs a suffix's position and its LCP length with the previous entry. LCP lengths are computed directly
for LMS suffixes and induced for all other suffixes (Fischer, 2011), up to a given cap.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
    stable_argsort,
)
from kinmart.llm.spill import SpillingQueue, Workspace

_PREFIX_BITS = 15
_PREFIX_MASK = (1 << _PREFIX_BITS) - 1
MAX_PREFIX = _PREFIX_MASK - 1
_BLOCK_SIZE = 1 << 16


class _CommonPrefixLengths:
    """Computes LCP lengths in a byte array that ends with ``cap`` bytes of padding."""

    def __init__(self, padded: np.ndarray, cap: int):
        self.windows = sliding_window_view(padded, cap)
        self.size = len(padded) - cap
        self.cap = cap

    def measure(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.full(len(left), self.cap)
        pending = np.arange(len(left))
        for width in (16, self.cap):
            mismatches = (
                self.windows[left[pending], :width]
                != self.windows[right[pending], :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(pending)), first_mismatch]
            lcp[pending[has_mismatch]], pending = (
                first_mismatch[has_mismatch],
                pending[~has_mismatch],
            )
        return np.minimum(lcp, self.size - np.maximum(left, right))

    def induce(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        running_min: np.ndarray,
    ) -> np.ndarray:
        """Return LCP lengths for the suffixes induced by a block's ``sources``, which are grouped by first symbol.

        For adjacent suffixes with the same first symbol, the LCP is one plus the range minimum between their sources.
        ``running_min`` is updated in place to carry that minimum across blocks for each symbol; it starts at -1.
        """
        lcp = np.append(lcp, self.cap).astype(np.int16)
        starts, stops = runs(run_start_mask(symbols))
        range_min = np.roll(np.minimum.reduceat(lcp, sources + 1), 1)
        range_min[starts] = np.minimum(
            running_min[symbols[starts]], np.minimum.accumulate(lcp)[sources[starts]]
        )
        tail_min = np.minimum.accumulate(lcp[::-1])[::-1]
        np.minimum(running_min, tail_min[0], out=running_min)
        running_min[symbols[starts]] = tail_min[sources[stops - 1] + 1]
        return np.minimum(range_min + 1, self.cap)


class _RecursionLevel:
    """One SA-IS recursion level. ``bounds`` splits the alphabet into buckets: one symbol, or several that fit in a block."""

    def __init__(self, text: np.ndarray, bounds: np.ndarray, workspace: Workspace):
        self.text = text
        self.bounds = bounds
        self.workspace = workspace
        self.block = min(_BLOCK_SIZE, workspace.memory)
        self.index_type = np.int32 if len(text) < 1 << 31 else np.int64

    def descending(
        self, lcp_calculator: _CommonPrefixLengths | None = None
    ) -> Iterator[np.ndarray]:
        """Iterate over blocks of entries for all suffixes, in descending order."""
        lms_positions = self._valleys()
        order = self._valley_order(lms_positions)

        def iter_seeds() -> Iterator[np.ndarray]:
            for block in self._blocks(len(order)):
                positions = lms_positions[
                    order[np.arange(block.start - 1, block.stop)]
                ].astype(np.int64)
                lcp = (
                    lcp_calculator.measure(positions[:-1], positions[1:])
                    if lcp_calculator
                    else 0
                )
                yield positions[1:] << _PREFIX_BITS | lcp

        return (entries for entries, _ in self._induce(iter_seeds(), lcp_calculator))

    def _blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )

    def _valleys(self) -> np.ndarray:
        lms_positions = self.workspace.zeros(len(self.text) // 2, self.index_type)
        count = 0
        run_starts = np.zeros(0, np.int64)
        for block in self._blocks(len(self.text) - 1):
            run_starts = np.append(
                run_starts[-1:],
                block.start
                + 1
                + np.flatnonzero(self.text[1:][block] != self.text[block]),
            )
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            block_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms_positions[count : count + len(block_lms)], count = (
                block_lms,
                count + len(block_lms),
            )
        return lms_positions[:count]

    def _valley_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``lms_positions`` in ascending suffix order."""
        order, names = (
            self.workspace.zeros(len(lms_positions), self.index_type) for _ in range(2)
        )
        if len(lms_positions) < 2:
            return order
        lms_index_lookup = self.workspace.zeros(
            len(self.text) // 2 + 1, self.index_type
        )
        for block in self._blocks(len(lms_positions)):
            lms_index_lookup[lms_positions[block] >> 1] = np.arange(
                block.start, block.stop
            )

        def sort_lms_substrings() -> Iterator[np.ndarray]:
            unsorted_seeds = (
                lms_positions[block].astype(np.int64) << _PREFIX_BITS
                for block in self._blocks(len(lms_positions))
            )
            for entries, is_s_type in self._induce(unsorted_seeds, None):
                s_positions = entries[is_s_type] >> _PREFIX_BITS
                yield lms_index_lookup[
                    s_positions[
                        (s_positions > 0)
                        & (self.text[s_positions - 1] > self.text[s_positions])
                    ]
                    >> 1
                ]

        _fill_from_blocks(order[::-1], sort_lms_substrings())
        last_name, n_distinct, bucket_bounds = 0, 0, []
        for block in self._blocks(len(order)):
            ranks = np.arange(block.start, block.stop)
            is_new = ~self._same_pieces(
                lms_positions, order[ranks - 1], order[block]
            ) | (ranks == 0)
            names[order[block]] = block_names = np.maximum.accumulate(
                np.where(is_new, ranks, last_name)
            )
            last_name = block_names[-1]
            n_distinct = n_distinct + is_new.sum()
            bucket_bounds += [block_names[0], block_names[0] + 1]
        if n_distinct < len(order):
            reduced = _RecursionLevel(
                names, np.unique([*bucket_bounds, len(names)]), self.workspace
            )
            _fill_from_blocks(
                order[::-1],
                (entries >> _PREFIX_BITS for entries in reduced.descending()),
            )
        return order

    def _same_pieces(
        self, lms_positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare pairs of LMS substrings for equality, both endpoints included. The last substring equals no other."""
        lengths, right_lengths = (
            lms_positions.take(side + 1, mode="clip") - lms_positions[side] + 1
            for side in (left, right)
        )
        is_equal = lengths == right_lengths
        left_indices = concat_ranges(lms_positions[left[is_equal]], lengths[is_equal])
        right_indices = left_indices + np.repeat(
            lms_positions[right[is_equal]] - lms_positions[left[is_equal]],
            lengths[is_equal],
        )
        is_equal[is_equal] = np.logical_and.reduceat(
            self.text[left_indices] == self.text[right_indices],
            lengths_to_offsets(lengths[is_equal])[:-1],
        )
        return is_equal

    def _induce(
        self,
        lms_blocks: Iterable[np.ndarray],
        lcp_calculator: _CommonPrefixLengths | None,
    ) -> Iterator[tuple]:
        """Induce all suffixes from ascending LMS entries, as descending blocks of entries with their S-type masks."""
        l_entries = self.workspace.zeros(len(self.text) + 1, np.int64)
        count = _fill_from_blocks(
            l_entries,
            (
                entries[is_induced]
                for entries, is_induced in self._sweep(
                    lms_blocks, False, lcp_calculator
                )
            ),
        )
        # In reverse order, each position takes the LCP length of the entry that originally followed it.
        current = l_entries[:count][::-1]
        successors = l_entries[1 : count + 1][::-1]
        seeds = (
            current[block] & ~_PREFIX_MASK | successors[block] & _PREFIX_MASK
            for block in self._blocks(count)
        )
        return self._sweep(seeds, True, lcp_calculator)

    def _priorities(self, symbols: np.ndarray, descending: bool) -> np.ndarray:
        """Return even priorities in sweep order. Seeds use the next odd value so they follow a bucket's induced entries."""
        is_bytes = symbols.itemsize == 1
        buckets = (
            symbols.astype(np.uint16)
            if is_bytes
            else np.searchsorted(self.bounds[1:], symbols, "right")
        )
        return 2 * (len(self.bounds) - 2 - buckets if descending else buckets)

    def _passes_on(
        self, positions: np.ndarray, is_induced: np.ndarray | bool, descending: bool
    ) -> tuple:
        """Return a mask of the suffixes that induce their predecessor in this sweep, and each preceding symbol."""
        prev_symbols = self.text[positions - 1]
        symbols = self.text[positions]
        return (
            (prev_symbols < symbols if descending else prev_symbols > symbols)
            | (prev_symbols == symbols) & is_induced
        ) & (positions > 0), prev_symbols

    def _sweep(
        self,
        seeds: Iterable[np.ndarray],
        descending: bool,
        lcp_calculator: _CommonPrefixLengths | None,
    ) -> Iterator[tuple]:
        """Yield blocks of seed and induced entries in sweep order, each with a mask of the induced entries."""
        queue = SpillingQueue(self.workspace)
        running_min = np.full(256, -1, np.int16)
        last_position = np.array([len(self.text)])
        for entries in seeds:
            queue.push(
                self._priorities(self.text[entries >> _PREFIX_BITS], descending) + 1,
                entries,
            )
        if not descending:
            # The empty suffix sorts first and induces the last position.
            queue.push(
                self._priorities(self.text[-1:], descending),
                last_position - 1 << _PREFIX_BITS,
            )
            if lcp_calculator:
                running_min[self.text[-1]] = 0
        while (priority := queue.least()) is not None:
            bucket = (
                len(self.bounds) - 2 - priority // 2 if descending else priority // 2
            )
            low, high = self.bounds[bucket : bucket + 2]
            if high - low == 1:
                entries = queue.pop(priority, self.block)
                is_induced = np.full(len(entries), priority % 2 == 0)
            else:
                pending = (
                    queue.pop(p, self.block) >> _PREFIX_BITS
                    for p in (priority & ~1, priority | 1)
                )
                entries, is_induced = self._settle(*pending, low, high, descending)
            positions = entries >> _PREFIX_BITS
            induces_prev, prev_symbols = self._passes_on(
                positions, is_induced, descending
            )
            sources = np.flatnonzero(
                induces_prev
                if high - low == 1
                else induces_prev & ((prev_symbols < low) | (prev_symbols >= high))
            )
            lcp = 0
            if lcp_calculator:
                if priority % 2:
                    entries[:1] = positions[
                        :1
                    ] << _PREFIX_BITS | lcp_calculator.measure(
                        last_position, positions[:1]
                    )
                sources = sources[stable_argsort(prev_symbols[sources])]
                last_position = positions[-1:]
                lcp = lcp_calculator.induce(
                    entries & _PREFIX_MASK, sources, prev_symbols[sources], running_min
                )
            queue.push(
                self._priorities(prev_symbols[sources], descending),
                positions[sources] - 1 << _PREFIX_BITS | lcp,
            )
            yield entries, is_induced

    def _settle(
        self,
        queued: np.ndarray,
        seeds: np.ndarray,
        low: int,
        high: int,
        descending: bool,
    ) -> tuple:
        """Sort a multi-symbol bucket in one step, including the suffixes induced within it.

        Induced suffixes sort by first symbol and then by the rank of their source, which is not known yet. Pointer
        doubling along the source chains resolves all ranks together.
        """
        frontier = np.concatenate([queued, seeds])
        frontiers = [frontier]
        sources = [np.arange(len(frontier))]
        total = 0
        is_induced = sources[0] < len(queued)
        while len(frontier):
            induces_prev, prev_symbols = self._passes_on(
                frontier, is_induced, descending
            )
            in_bucket = np.flatnonzero(
                induces_prev & (prev_symbols >= low) & (prev_symbols < high)
            )
            sources.append(total + in_bucket)
            total = total + len(frontier)
            frontier = frontier[in_bucket] - 1
            is_induced = True
            frontiers.append(frontier)
        positions = np.concatenate(frontiers)
        source = np.concatenate(sources)
        ranks = np.arange(total)
        is_seed = (ranks >= len(queued)) & (ranks < len(frontiers[0]))
        symbols = self.text[positions].astype(np.int64)
        ranks = np.where(is_seed, ranks + 1, np.minimum(ranks, len(queued)))
        keys = (high - symbols if descending else symbols - low) * (total + 1) + ranks
        order = stable_argsort(keys)
        while not (is_run_start := run_start_mask(keys[order])).all():
            ranks[order] = np.cumsum(is_run_start)
            keys = ranks * (total + 1) + ranks[source]
            source = source[source]
            # Only ties can still be out of order, and merge sort is fast on nearly sorted input.
            order = order[np.argsort(keys[order], kind="stable")]
        return positions[order] << _PREFIX_BITS, ~is_seed[order]


def _fill_from_blocks(target: np.ndarray, blocks: Iterable[np.ndarray]) -> int:
    count = 0
    for block in blocks:
        target[count : count + len(block)], count = block, count + len(block)
    return count


def iter_suffixes_descending(
    text: np.ndarray, cap: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a byte array's suffixes in descending order, as blocks of positions and LCP lengths with the previous suffix.

    LCP lengths are limited to ``cap``, which must be between 1 and ``MAX_PREFIX``.
    """
    if not len(text):
        return
    padded = workspace.zeros(len(text) + cap, np.uint8)
    padded[: len(text)] = text
    for entries in _RecursionLevel(
        padded[: len(text)], np.arange(257), workspace
    ).descending(_CommonPrefixLengths(padded, cap)):
        yield entries >> _PREFIX_BITS, entries & _PREFIX_MASK
