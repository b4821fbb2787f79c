"""Tests for external-memory induced suffix sorting and substring deduplication."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kinmart.llm import anchors
from kinmart.llm.batches import flatten_to_bytes
from kinmart.llm.induced_sort import iter_suffixes_descending
from kinmart.llm.reports import repeated_passages
from kinmart.llm.spill import SpillingQueue, Workspace
from kinmart.llm.substring_dedup import RepeatSearchConfig, remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows


def assert_suffixes_sorted(text: bytes, max_lcp: int, workspace: Workspace) -> None:
    blocks = iter_suffixes_descending(np.frombuffer(text, np.uint8), max_lcp, workspace)
    actual = [
        pair
        for positions, lcps in blocks
        for pair in zip(positions.tolist(), lcps.tolist())
    ]
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [b"", *(text[start : start + max_lcp] for start in expected_order)]
    assert actual == [
        (start, len(os.path.commonprefix(prefixes[n : n + 2])))
        for n, start in enumerate(expected_order)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abc", b"\x00", b"\xff", b"cabcab"]),
        max_size=60,
    ).map(b"".join),
    st.sampled_from([1, 5, 40]),
    st.sampled_from([3, 16, 10_000]),
)
@example(b"a" * 50, 7, 4)
@example(b"ab" * 40, 200, 10_000)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, text, max_lcp, memory_entries
):
    with Workspace(str(tmp_path_factory.getbasetemp()), memory_entries) as workspace:
        assert_suffixes_sorted(text, max_lcp, workspace)


def test_shard_exceeding_memory_spills_to_disk_and_cleans_up(tmp_path):
    text = (random_text(1, 900, "abc") * 3 + random_text(2, 900, "abc")).encode()
    with Workspace(str(tmp_path), len(text) // 100) as workspace:
        assert_suffixes_sorted(text, 200, workspace)
        assert workspace.files_made > 100
    assert not list(tmp_path.iterdir())


def test_concatenates_large_text_with_bounded_memory(tmp_path):
    with Workspace(str(tmp_path), 50_000) as workspace:
        tracemalloc.start()
        text = workspace.joined(np.full(40_000, n, np.uint8) for n in range(200))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < len(text) / 10 and np.array_equal(
            text, np.repeat(np.arange(200), 40_000)
        )


def test_priority_queue_is_stable_across_spills(tmp_path):
    priorities = np.random.default_rng(0).integers(5, size=200)
    with Workspace(str(tmp_path), 30) as workspace:
        queue, popped = SpillingQueue(workspace), []
        for batch in np.split(np.arange(200), 25):
            queue.push(priorities[batch], batch)
        while (priority := queue.least()) is not None:
            popped += queue.pop(priority, 7).tolist()
    assert popped == np.argsort(priorities, kind="stable").tolist()


def test_anchor_runs_cover_every_window_once_regardless_of_chunk_size(monkeypatch):
    texts = [random_text(1, 400), "", "short", "z" * 700, random_text(1, 100)]

    def get_window_anchors() -> list[tuple]:
        chunks = anchors.iter_anchor_runs(*flatten_to_bytes(pa.array(texts)), 50, 17)
        runs = (run for chunk in chunks for run in zip(*chunk.values()))
        return [
            (text_index, run_start + n, anchor)
            for text_index, run_start, n_windows, anchor, _ in runs
            for n in range(n_windows)
        ]

    unchunked = get_window_anchors()
    monkeypatch.setattr(anchors, "_PART_BYTES", 97)
    assert get_window_anchors() == unchunked
    assert [row[:2] for row in unchunked] == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 49)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(5)
    passage = random_text(1, 60)
    base = random_text(2, 300)
    rows = [
        (
            n,
            f"{random_text(100 + n, rng.randint(0, 50))} {passage} {random_text(200 + n, 30)}",
        )
        for n in range(30)
    ]
    rows += [(40 + n, base[: 40 * n] + "é!" + base[40 * n :]) for n in range(20)]
    rows += [
        (70, None),
        (71, ""),
        (72, "x" * 200),
        (73, "y" * 201),
        (74, "ab" * 30_000),
        (75, random_text(3, 9_000)),
    ]
    at_threshold = random_text(4, 99)[:200]
    below_threshold = random_text(5, 99)[:199]
    rows += [
        (76, f"1{at_threshold}2{below_threshold}3"),
        (77, f"4{at_threshold}5{below_threshold}6"),
        (78, random_text(3, 9_000)[10_000:45_000]),
    ]
    split_passage = random_text(6, 99)[:300]
    rows += [
        (80, split_passage[:150]),
        (81, split_passage[150:]),
        (82, split_passage),
        (83, "é" + random_text(9, 50)),
        (84, "©" + random_text(9, 50)),
    ]
    return rows + [
        (90, random_text(7, 50)),
        (90, random_text(7, 50)),
        (90, random_text(8, 50)),
        (None, base),
        (None, random_text(10, 80)),
    ]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(50, 4, shard_bytes=20_000, memory_entries=4_000),
    ],
)
def test_edge_case_rows_match_brute_force(spark, request, search):
    if search != RepeatSearchConfig():
        request.getfixturevalue("as_if_large")
    rows = make_edge_case_corpus()
    result = remove_repeated_substrings(
        add_colliding_columns(documents(spark, rows), "kept"), search
    )
    assert result.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "kept",
        "n_bytes",
        "removed",
        "n_removed",
    ]
    assert_same_rows(
        result.select("doc_id", "n_bytes", "removed", "kept"),
        brute_force.find_duplicate_spans(rows, search.min_bytes),
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, tiny):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force.find_duplicate_spans(
            read_test_columns(tiny, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(repeated_passages(spark, tiny), expected)
