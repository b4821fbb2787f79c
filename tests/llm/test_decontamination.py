"""Tests for benchmark decontamination using suffix array search over documents."""

import hashlib
import pickle

import pytest
from pyspark.sql import functions as F

from kinmart.llm import decontamination
from kinmart.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    with_contamination,
    with_matched_item_ids,
)
from kinmart.llm.reports import benchmark_overlap
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

QUESTION = random_text(1, 30)
WORDS = QUESTION.split()
ITEMS = [
    (1, QUESTION),
    (10, " ".join(WORDS[5:20])),
    (2, "Três Tristes"),
    (3, "?!"),
    (4, None),
    (5, "la " * 12),
]
ITEMS += [
    (None, random_text(2, 12)),
    (1, QUESTION),
    (1, random_text(3, 10)),
    (6, random_text(4, 3_000)),
]
DOCS = [
    (1, f"{random_text(5, 9)} {QUESTION.upper()}"),
    (2, ",\n".join(WORDS[3:13])),
    (3, " ".join(WORDS[3:12])),
]
DOCS += [
    (4, " ".join(WORDS[12:21])),
    (5, "três_tristes TRÊS tristes"),
    (6, None),
    (7, ""),
    (8, "La, " * 5_000),
]
DOCS += [
    (None, random_text(2, 12)),
    (9, f"{random_text(3, 10)} and {QUESTION}"),
    (9, "clean"),
    (9, "clean"),
]
DOCS += [(10, random_text(4, 90_000))]


def make_benchmark_df(spark, items):
    return literal_table(spark, "item_id long, text string", items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 18_000])
def test_edge_case_rows_match_brute_force(spark, block_bytes):
    docs_df = add_colliding_columns(documents(spark, DOCS), "n_hit", "item_id")
    benchmark_df = add_colliding_columns(make_benchmark_df(spark, ITEMS))
    result_df = with_matched_item_ids(
        with_contamination(docs_df, benchmark_df, block_bytes=block_bytes), benchmark_df
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.measure_contamination(DOCS, ITEMS),
    )


def test_handles_small_vocabulary_with_many_partial_matches(spark):
    def make_text(seed: int, num_words: int) -> str:
        return " ".join(word[0] for word in random_text(seed, num_words, "abc").split())

    docs = [(n, make_text(n, 5 * n)) for n in range(40)]
    items = [(n, make_text(100 + n, 3 + n)) for n in range(12)]
    result_df = with_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), window=6
    )
    result_df = with_matched_item_ids(
        result_df, make_benchmark_df(spark, items), window=6
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.measure_contamination(docs, items, 6),
    )

    matches = collect_rows(
        longest_matches(documents(spark, docs), make_benchmark_df(spark, items))
    )
    assert len(matches) == sum(len(item.split()) for _, item in items)
    for item_id, item_start, n_words, doc_id, doc_start in matches:
        suffix = items[int(item_id)][1].split()[item_start:]
        assert (
            docs[doc_id][1].split()[doc_start : doc_start + n_words] == suffix[:n_words]
        )
        assert n_words == len(suffix) or not any(
            " ".join(suffix[: n_words + 1]) in doc for _, doc in docs
        )


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs_df = add_colliding_columns(
        literal_table(spark, "doc_id long, text string", DOCS),
        "contaminated",
        "n_words",
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_same_rows(
        clean_df.select("doc_id", "n_words"), [(n, "extra") for n in (3, 4, 6, 7, 9, 9)]
    )


def test_shared_prompt_matches_once_without_materializing_text(spark, monkeypatch):
    prompt = random_text(-1, 20)
    original_saved = decontamination.saved
    saved_columns = set()
    items = [(n, f"{prompt} {random_text(n, 12)}") for n in range(5_000)]
    docs = [
        (n, f"{random_text(-2 - n, 9)} {prompt} {random_text(n, n % 13)}")
        for n in range(30)
    ] + [(99, "clean")]
    monkeypatch.setattr(
        decontamination,
        "saved",
        lambda df: saved_columns.update(df.columns) or original_saved(df),
    )
    result_df = with_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), block_bytes=400_000
    ).drop("text")
    assert result_df.where("size(matches) > 3 OR size(windows) > 8").isEmpty()
    item_counts_df = with_matched_item_ids(
        result_df, make_benchmark_df(spark, items), n_items=F.size("item_ids")
    )
    expected = [
        (*row[:3], len(row[3]))
        for row in brute_force.measure_contamination(docs, items)
    ]
    assert_same_rows(
        item_counts_df.select("doc_id", "n_words", "n_hit", "n_items"), expected
    )
    assert "text" not in saved_columns


def test_executors_can_unpickle_benchmark_without_package(spark):
    (block,) = decontamination._blocks(make_benchmark_df(spark, ITEMS), 1 << 20)
    assert b"kinmart" not in pickle.dumps(block.value)


def test_handles_empty_inputs(spark):
    assert (
        collect_rows(
            with_contamination(documents(spark, []), make_benchmark_df(spark, ITEMS))
        )
        == []
    )
    assert drop_contaminated(
        documents(spark, DOCS), make_benchmark_df(spark, [])
    ).count() == len(DOCS)
    assert (
        collect_rows(
            longest_matches(documents(spark, []), make_benchmark_df(spark, ITEMS))
        )
        == []
    )


def test_benchmark_overlap_report_matches_brute_force(spark, medium):
    docs = read_test_columns(medium, "documents", "doc_id", "text")
    items = read_test_columns(medium, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.measure_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium), expected)
