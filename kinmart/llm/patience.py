"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def _unique_item_positions(items: Sequence[Hashable], index_range: range) -> dict:
    positions: dict = {}
    for position in index_range:
        positions[items[position]] = None if items[position] in positions else position
    return {
        item: position for item, position in positions.items() if position is not None
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_range: range,
    right_range: range,
) -> list[tuple[int, int]]:
    """Return index pairs at which to split the alignment. Fall back to the first common element if none is unique."""
    unique_right = _unique_item_positions(right, right_range)
    if unique_pairs := [
        (i, unique_right[item])
        for item, i in _unique_item_positions(left, left_range).items()
        if item in unique_right
    ]:
        return _longest_increasing_subsequence(unique_pairs)
    first_positions = {right[j]: j for j in reversed(right_range)}
    return next(
        (
            [(i, first_positions[left[i]])]
            for i in left_range
            if left[i] in first_positions
        ),
        [],
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs of matched elements, in ascending order on both sides."""
    matches = []
    stack = [(range(len(left)), range(len(right)))]
    while stack:
        left_range, right_range = stack.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if (
            left_range
            and right_range
            and (anchors := _find_anchors(left, right, left_range, right_range))
        ):
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            stack += [
                (range(a[0] + 1, b[0]), range(a[1] + 1, b[1]))
                for a, b in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def common_blocks(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[range]:
    """Return the maximal index ranges of ``left`` that align with a contiguous range of ``right``."""
    blocks, previous = [], None
    for i, j in align(left, right):
        start = blocks.pop().start if previous == (i - 1, j - 1) else i
        blocks.append(range(start, i + 1))
        previous = (i, j)
    return blocks
