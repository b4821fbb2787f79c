"""Brute-force reference implementations of the library's distributed algorithms."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime
from difflib import SequenceMatcher
from fractions import Fraction


def clean_text(text: str) -> str:
    transliterated = text.translate(
        str.maketrans(
            dict(zip("ßæÆœŒøØ\xa0", ["ss", "ae", "AE", "oe", "OE", "o", "O", " "]))
        )
    )
    return " ".join(
        re.sub(
            r"[^A-Za-z\s]",
            "",
            unicodedata.normalize("NFD", transliterated),
            flags=re.ASCII,
        ).split()
    )


def count_matching_chars(candidate: str, name: str) -> int:
    return sum(
        block.size
        for block in SequenceMatcher(
            None, candidate, name, autojunk=False
        ).get_matching_blocks()
    )


def score_pairs(
    names: Iterable[str], candidates: Iterable[str], cutoff: float = 0.88
) -> dict[tuple[str, str], float]:
    """Return the similarity of each (name, candidate) pair scoring at least ``cutoff``, including exact matches."""
    scores = {}
    for name in names:
        matcher = SequenceMatcher(None, "", name, autojunk=False)
        for candidate in candidates:
            matcher.set_seq1(candidate)
            if (
                matcher.real_quick_ratio() > cutoff - 0.01
                and matcher.quick_ratio() > cutoff - 0.01
            ):
                if 2 * count_matching_chars(candidate, name) >= Fraction(
                    str(cutoff)
                ) * (len(name) + len(candidate)):
                    scores[name, candidate] = matcher.ratio()
    return scores


def find_best_matches(names: Iterable[str]) -> dict[str, str]:
    sorted_matches = sorted(
        (score, candidate, name)
        for (name, candidate), score in score_pairs(names, names).items()
        if name != candidate
    )
    return {name: candidate for _, candidate, name in sorted_matches}


def get_first_seen_times(
    rows: Iterable[tuple[str | None, datetime | None]],
) -> dict[str, datetime | None]:
    """Return the earliest timestamp for each cleaned name in ``(raw_name, timestamp)`` rows."""
    timestamps_by_name = defaultdict(list)
    for raw_name, timestamp in rows:
        if raw_name is not None:
            timestamps_by_name[clean_text(raw_name)].append(timestamp)
    return {
        name: min(filter(None, timestamps), default=None)
        for name, timestamps in timestamps_by_name.items()
    }


def build_aliases(first_seen: Mapping[str, datetime | None]) -> dict[str, str]:
    """Alias names to their best matches in first-seen order, skipping any whose match is already aliased."""
    best_matches = find_best_matches(first_seen)
    skipped = {}
    for name in sorted(
        first_seen, key=lambda name: (first_seen[name] or datetime.max, name)
    ):
        skipped[name] = skipped.get(best_matches.get(name)) is False
    return {name: match for name, match in best_matches.items() if not skipped[name]}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def area_under_roc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    labeled_scores = list(labeled_scores)
    positives, negatives = (
        [score for label, score in labeled_scores if label is target_label]
        for target_label in (True, False)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
