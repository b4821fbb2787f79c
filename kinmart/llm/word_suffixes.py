"""Word-level suffix array for one document shard, with vectorized multi-pattern search."""

import numpy as np

from kinmart.llm.arrays import run_start_mask, stable_argsort

_COMPARISONS_PER_BATCH = 1 << 20


class SuffixArray:
    """Suffix array of ``text``, sorted on the first ``depth`` symbols by prefix doubling (Manber and Myers, 1993).

    Symbols must be non-negative, and ``text`` must end in a unique sentinel. Patterns are given as start
    offsets into a separate symbol array, which must end in a negative sentinel.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.order = text, np.arange(len(text))
        rank = text.copy()
        tied = np.arange(len(text))
        prefix_len = 1
        radix = max(len(text), int(text.max()) + 1)
        while len(tied) and prefix_len < max(depth, 2):
            suffixes = self.order[tied]
            keys = rank[suffixes] * radix + rank.take(
                suffixes + prefix_len, mode="clip"
            )
            sort_order = stable_argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            prefix_len = 2 * prefix_len

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the length of each pattern's longest prefix found in the text, and one position where it occurs."""
        rank, low_lcp, high_lcp = self._search(
            patterns, starts, lengths, past_equal=False
        )
        return np.maximum(low_lcp, high_lcp), self.order.take(
            rank - (low_lcp > high_lcp), mode="clip"
        )

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the half-open range of ``order`` that contains all occurrences of each pattern."""
        return tuple(
            self._search(patterns, starts, lengths, past_equal)[0]
            for past_equal in (False, True)
        )

    def _search(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple:
        """Binary search for each pattern's lower bound, or its upper bound if ``past_equal`` is set.

        Also return the longest common prefix (LCP) lengths with the suffixes on either side of that bound.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.text))
        low_lcp = np.zeros_like(low)
        high_lcp = np.zeros_like(low)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            suffix = self.order[mid]
            lcp = self._extend(
                suffix,
                patterns,
                start,
                np.minimum(low_lcp[active], high_lcp[active]),
                length,
            )
            go_right = np.where(
                lcp == length,
                past_equal,
                self.text[suffix + lcp] < patterns[start + lcp],
            )
            low[active[go_right]], low_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, low_lcp, high_lcp

    def _extend(
        self, suffixes, patterns, starts, lcp: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Extend known common prefixes to the first mismatch or limit, doubling the comparison window each iteration."""
        active = np.flatnonzero(lcp < limits)
        window_size = 1
        while len(active):
            offsets = lcp[active, None] + np.arange(window_size)
            text_symbols = self.text.take(suffixes[active, None] + offsets, mode="clip")
            mismatches = text_symbols != patterns.take(
                starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), window_size
            )
            active = active[~has_mismatch & (lcp[active] < limits[active])]
            window_size = min(
                2 * window_size, 1 + _COMPARISONS_PER_BATCH // (len(active) + 1)
            )
        return np.minimum(lcp, limits)
