"""Tests for HyperMinHash sketches and near-duplicate grouping."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinmart.llm import hyperminhash, near_dedup
from kinmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kinmart.llm.reports import near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    words = random_text(2, 400).split()
    rows = [
        (n, apply_random_edits(random_text(1, 130), n, 1 + n % 3)) for n in range(60)
    ]
    rows += [(100 + n, " ".join(words[7 * n : 7 * n + 104])) for n in range(12)]
    rows += [
        (120, random_text(3, 104)),
        (121, random_text(3, 89)),
        (122, random_text(4, 104)),
        (123, random_text(4, 88)),
    ]
    rows += [
        (130, None),
        (131, ""),
        (132, " \n"),
        (133, "Two words"),
        (134, "two\tWORDS "),
        (135, "É"),
        (136, "é"),
    ]
    rows += [
        (140, random_text(5, 40_000)),
        (141, apply_random_edits(random_text(5, 40_000), 0, 50)),
        (142, "la " * 9),
        (143, "la " * 90),
    ]
    rows += [
        (150, random_text(6, 20)),
        (150, random_text(6, 20)),
        (150, random_text(7, 20)),
        (None, random_text(7, 20)),
        (None, random_text(8, 20)),
    ]
    return rows + [(200 + n, random_text(9, 30)) for n in range(40)]


@pytest.mark.parametrize(
    "words, shared", [(30, 25), (400, 300), (20_000, 18_000), (20_000, 0)]
)
def test_jaccard_estimate_is_close_to_exact_value(words, shared):
    texts = [
        random_text(1, words),
        f"{random_text(1, shared)} {random_text(2, words - shared)}",
    ]
    left, right = map(brute_force.shingles, texts)
    hashes, sizes = hyperminhash.compute_shingle_sets(pa.array(texts), 5)
    registers = hyperminhash.compute_sketches(hashes, sizes)
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[:1], registers[1:], sizes[:1], sizes[1:]
    )
    assert sizes.tolist() == [len(left), len(right)]
    assert estimate[0] == pytest.approx(len(left & right) / len(left | right), abs=0.08)


def test_expected_collisions_match_empirical_mean():
    hashes = np.sort(
        np.random.default_rng(0).integers(1 << 64, size=(300, 2_000), dtype=np.uint64)
    )
    sizes = np.full(300, 2_000)
    registers = hyperminhash.compute_sketches(hashes.ravel(), sizes)
    mean_collisions = (registers[:150, None] == registers[150:]).sum(axis=2).mean()
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.15
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_corpus()
    groups = near_duplicate_groups(
        add_colliding_columns(documents(spark, rows), "kept"), SimilarityConfig(0.85)
    )
    assert_same_rows(groups, brute_force.find_near_duplicate_groups(rows, "0.85"))


def test_finds_all_duplicates_in_multi_block_buckets(spark, as_if_large):
    rows = make_edge_case_corpus()
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85, block_nodes=2, tile_nodes=7)
    )
    assert_same_rows(groups, brute_force.find_near_duplicate_groups(rows, "0.85"))


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_templated_page_groups_match_brute_force(spark, threshold):
    rows = [
        (n, f"{random_text(0, 170)} {random_text(n, 4 + n % 45)}")
        for n in range(1, 260)
    ] + [(300, random_text(0, 170))]
    rows += [
        (400 + n, apply_random_edits(rows[n][1], n, 1 + n % 4))
        for n in range(35, 260, 9)
    ]
    groups = near_duplicate_groups(
        documents(spark, rows),
        SimilarityConfig(float(threshold), block_nodes=2, tile_nodes=50),
    )
    assert_same_rows(groups, brute_force.find_near_duplicate_groups(rows, threshold))


def test_candidate_pairs_scale_linearly_for_templated_pages(spark, monkeypatch):
    pair_counts, original_saved = [], near_dedup.saved

    def save_and_count_pairs(df):
        df = original_saved(df)
        if "partners" in df.columns:
            pair_counts[-1] += df.agg(F.sum(F.size("partners"))).first()[0] or 0
        return df

    monkeypatch.setattr(near_dedup, "saved", save_and_count_pairs)
    for n_pages in (2_000, 4_000):
        pair_counts.append(0)
        docs = documents(
            spark,
            [
                (n, f"{random_text(0, 170)} {random_text(n, 30)}")
                for n in range(1, n_pages + 1)
            ],
        )
        assert near_duplicate_groups(docs).where("kept").count() == n_pages
    assert pair_counts[1] < 2.4 * pair_counts[0]


def test_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (1, apply_random_edits(text, 1, 1)),
        (1, apply_random_edits(text, 2, 1)),
        (3, "other"),
        (3, "other"),
        (4, None),
        (5, ""),
    ]
    docs = add_colliding_columns(
        documents(spark, [*rows, (None, text), (None, "anonymous")])
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in (1, 3, 4, 5, None)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, medium):
    expected = brute_force.find_near_duplicate_groups(
        read_test_columns(medium, "documents", "doc_id", "text"), "0.85"
    )
    assert_same_rows(near_duplicates(spark, medium), expected)
