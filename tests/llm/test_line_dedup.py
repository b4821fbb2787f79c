"""Tests for patience diff and deduplication of the line blocks it aligns."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinmart.llm import line_dedup
from kinmart.llm.line_dedup import (
    MIN_BLOCK_BYTES,
    deduplicate_lines,
    drop_duplicate_lines,
)
from kinmart.llm.near_dedup import SimilarityConfig
from kinmart.llm.patience import align, common_blocks
from kinmart.llm.reports import texts_without_copied_lines
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

A, B, C, D, E, G, H = (random_text(seed, 12) for seed in range(7))


def join_lines(*lines: str) -> str:
    return "\n".join(lines)


def test_unique_lines_anchor_the_alignment():
    assert align("}a}}b", "}}ab}") == [(0, 0), (1, 2), (4, 3)]
    assert common_blocks("xabcyde", "abczde") == [range(1, 4), range(5, 7)]
    assert common_blocks("xaay", "zaaw") == [range(1, 3)]


@given(st.text("abcd", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_maximal_common_subsequence(left, right):
    boundaries = [(-1, -1), *align(left, right), (len(left), len(right))]
    assert all(left[i] == right[j] for i, j in boundaries[1:-1])
    for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
        assert (
            i < next_i
            and j < next_j
            and not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])
        )


def test_handles_edge_case_rows(spark, either_size):
    cases = [
        (1, join_lines(A, "}", "", B, C), join_lines(A, "}", "", B, C), []),
        (2, join_lines(D, f"  {A}\r", "}", "", B, E), join_lines(D, E), [1]),
        (3, join_lines(A, "}", "", B, C), "", [1]),
        (4, join_lines(E, "}", G, C), join_lines("}", G), [1, 2]),
        (5, join_lines(H, H), join_lines(H, H), []),
        (5, join_lines(H, "same id"), join_lines(H, "same id"), []),
        (6, join_lines("twice", D), "twice", [2]),
        (6, join_lines("twice", D), "twice", [2]),
        (7, None, None, []),
        (8, "", "", []),
        (9, "\n\n", "\n\n", []),
        (None, A, A, []),
    ]
    docs = add_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "n_lines", "hashes"
    )
    result = deduplicate_lines(docs).select("doc_id", "text", "copied_from", "findings")
    assert_same_rows(
        result, [(doc_id, text, sources, "extra") for doc_id, _, text, sources in cases]
    )


def test_handles_long_texts_and_many_duplicates(spark, as_if_large):
    lines = [f"line {n}" for n in range(3_000)]
    rows = [
        (0, join_lines(*lines)),
        (1, join_lines("new", *lines[5:1_500], "inserted", *lines[1_500:])),
        (2, join_lines(A, B)),
    ]
    rows += [(n, join_lines(A, B, f"own {n}")) for n in range(3, 600)]
    expected = [
        rows[0],
        (1, "new\ninserted"),
        rows[2],
        *((n, f"own {n}") for n in range(3, 600)),
    ]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_removes_block_whose_lines_first_appear_in_different_documents(
    spark, either_size
):
    # The menu is synthetic test data.
    menu = ["Home", "Our products", "About us", "Careers", "Contact"]
    unchanged_rows = [
        *enumerate(menu),
        (10, join_lines(*menu)),
        (11, A),
        (12, join_lines(B, "}")),
    ]
    rows = [
        *unchanged_rows,
        (13, join_lines(*menu)),
        (14, join_lines(C, *menu, D)),
        (15, join_lines(A, "}")),
        (16, join_lines(A, "}", E)),
    ]
    expected = [
        (13, "", [10]),
        (14, join_lines(C, D), [10]),
        (15, "}", [11]),
        (16, E, [15]),
    ]
    result = deduplicate_lines(documents(spark, rows)).select(
        "doc_id", "text", "copied_from"
    )
    assert_same_rows(result, [*((*row, []) for row in unchanged_rows), *expected])


@pytest.mark.parametrize("min_bytes", [1, MIN_BLOCK_BYTES, 70])
def test_removed_blocks_match_brute_force(spark, min_bytes):
    rng = random.Random(3)
    line_pool = [
        "",
        "}",
        " }\r",
        "ação",
        *(f"entry {n}" * (1 + n % 2) for n in range(4)),
        A,
    ]
    texts = [
        *line_pool,
        *(
            join_lines(*rng.choices(line_pool, k=size))
            for size in [*range(1, 40)] * 3 + [300, 300]
        ),
    ]
    multi_page_block = join_lines(line_pool[5], *[""] * 300, line_pool[7], line_pool[4])
    rows = list(
        enumerate([*texts, multi_page_block, join_lines(B, multi_page_block, C)])
    )
    result = deduplicate_lines(documents(spark, rows), min_bytes).select(
        "doc_id", "text"
    )
    assert_same_rows(result, brute_force.remove_duplicate_blocks(rows, min_bytes))


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = add_colliding_columns(
        documents(
            spark, [(1, A), (2, f"{A}\n"), (3, ""), (4, None), (5, join_lines(A, B))]
        ),
        "needed",
    )
    result = drop_duplicate_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), [(1, A), (3, ""), (4, None), (5, B)]
    )


def test_drops_near_duplicate_but_keeps_document_with_shared_footer(spark):
    body = [random_text(100 + n, 12) for n in range(30)]
    near_duplicate = [
        f"{line} edited" if n % 10 == 0 else line for n, line in enumerate(body)
    ]
    docs = documents(
        spark,
        [
            (1, join_lines(*body, A)),
            (2, join_lines(*near_duplicate, A)),
            (3, join_lines(B, A)),
        ],
    )
    assert_same_rows(drop_duplicate_lines(docs), [(1, join_lines(*body, A)), (3, B)])
    assert drop_duplicate_lines(docs, min_kept_share=0).count() == 3


def test_drops_heavily_edited_copy_iff_jaccard_meets_threshold(spark, either_size):
    def get_shingles(text):
        words = text.split()
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    body = [random_text(seed, 60) for seed in range(100, 140)]
    rows = [
        (0, join_lines(*body)),
        (50, join_lines(*body[:8], random_text(1, 1_900))),
        (51, None),
        (52, ""),
        (None, join_lines(*body)),
    ]
    for n_edits in range(20, 40):
        edited_lines = (
            line.replace(" ", f" x{n_edits} ", 4) for line in body[:n_edits]
        )
        rows.append((n_edits, join_lines(*edited_lines, *body[n_edits:])))
    original_shingles = get_shingles(rows[0][1])
    duplicate_ids = {
        n
        for n, text in rows[5:]
        if 5 * len(get_shingles(text) & original_shingles)
        >= 4 * len(get_shingles(text) | original_shingles)
    }
    assert 3 < len(duplicate_ids) < 17
    docs = add_colliding_columns(documents(spark, [*rows, rows[5]]), "is_copy", "other")
    result = drop_duplicate_lines(docs, copies=SimilarityConfig())
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id"), [(n,) for n, _ in rows if n not in duplicate_ids]
    )


def test_realigns_moved_and_repeated_blocks(spark):
    docs = documents(
        spark, [(1, join_lines(A, B, C, D)), (2, join_lines(D, E, A, B, C, G, A, B))]
    )
    assert_same_rows(
        deduplicate_lines(docs).select("text", "n_deleted"),
        [(join_lines(A, B, C, D), 0), (join_lines(E, G), 6)],
    )


def test_keeps_lines_not_aligned_by_diff(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "common_blocks", lambda left, right: [])
    rows = [(1, join_lines(A, B, C)), (2, join_lines(A, B, C)), (3, join_lines(D, A))]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_handles_empty_input(spark):
    assert collect_rows(deduplicate_lines(documents(spark, []))) == []


def test_report_removes_long_duplicate_lines_and_keeps_first_occurrences(spark, medium):
    results = {
        row[0]: row for row in collect_rows(texts_without_copied_lines(spark, medium))
    }
    seen, n_duplicates, n_missed = set(), 0, 0
    for doc_id, text in sorted(
        read_test_columns(medium, "documents", "doc_id", "text")
    ):
        _, deduped_text, n_lines, n_deleted, sources = results[doc_id]
        before, after = text.split("\n"), (
            deduped_text.split("\n") if n_deleted < n_lines else []
        )
        assert (n_lines, n_deleted) == (len(before), len(before) - len(after)) and all(
            s < doc_id for s in sources
        )
        assert [line for line in before if line.strip() not in seen] == [
            x for x in after if x.strip() not in seen
        ]
        n_duplicates += sum(
            line.strip() in seen and len(line) >= MIN_BLOCK_BYTES for line in before
        )
        n_missed += sum(
            line.strip() in seen and len(line) >= MIN_BLOCK_BYTES for line in after
        )
        seen.update(line.strip() for line in before)
    assert n_duplicates > 500 and n_missed == 0
