"""Tests for hashed n-gram features, bit-sliced dot products and importance resampling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinmart.llm import importance
from kinmart.llm.bit_planes import (
    iter_count_planes,
    to_signed_bit_planes,
    weighted_counts,
)
from kinmart.llm.importance import (
    HashedNgramFeatures,
    ImportanceModel,
    fit_importance_model,
    filter_resampled,
    resample,
)
from kinmart.llm.reports import resampled_documents
from kinmart.operators.ordered import number_rows
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "Z", "9", "É", "🌸", " ", "_", "\0", "\n", "long" * 12]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 3),
)
def test_ngram_buckets_match_brute_force(texts, max_ngram_size):
    doc_indices, buckets, _ = HashedNgramFeatures(max_ngram_size).of(
        pa.array(texts, pa.string())
    )
    for doc_index, text in enumerate(texts):
        assert buckets[
            doc_indices == doc_index
        ].tolist() == brute_force.hash_ngram_features(text, max_ngram_size)


@pytest.mark.parametrize(
    "low, high", [(0, 1), (-1, 0), (-8, 8), (-8, 9), (-30_000, 30_000)]
)
def test_bit_plane_dot_products_are_exact(low, high):
    rng = np.random.default_rng(0)
    weights = rng.integers(low, high, 10_000)
    doc_indices, buckets = (
        rng.integers(1, 9, 50_000),
        np.minimum(rng.zipf(1.2, 50_000), 10_000) - 1,
    )
    doc_indices, buckets = np.append(doc_indices, [9] * 4_096), np.append(
        buckets, [63] * 4_096
    )
    expected = [
        weights[buckets[doc_indices == doc_index]].sum() for doc_index in range(11)
    ]
    assert (
        weighted_counts(
            doc_indices, buckets, 11, to_signed_bit_planes(weights)
        ).tolist()
        == expected
    )


def test_each_plane_encodes_one_bit_of_every_count():
    planes = iter_count_planes(
        np.array([0, 2, 2, 2, 2, 2, 2]), np.array([1, 64, 64, 64, 64, 64, 0]), width=2
    )
    actual = [(doc_indices.tolist(), plane.tolist()) for doc_indices, plane in planes]
    assert actual == [([0, 2], [[2, 0], [1, 1]]), ([], []), ([2], [[0, 1]])]


def test_edge_case_rows_match_brute_force(spark, either_size):
    rows = [(n, random_text(n, 10 + n % 30, "abcDÉ,")) for n in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (203, "one"),
        (None, random_text(1, 40)),
        (-5, random_text(2, 20)),
    ]
    rows += [
        (204, random_text(3, 150_000)),
        (205, "la " * 70_000),
        (206, "x" * 600_000),
        *rows[:60],
    ]
    targets = [random_text(n, 30, "abcDÉ,") for n in range(0, 40, 2)] + [
        None,
        "",
        "la la",
    ]
    docs_df = add_colliding_columns(
        documents(spark, rows), "weight", "score", "rank", "place", "weighed"
    )
    model = fit_importance_model(
        docs_df, add_colliding_columns(documents(spark, enumerate(targets)), "bucket")
    )
    assert_same_rows(
        resample(docs_df, model).drop("n_words"),
        brute_force.importance_sample(rows, targets),
    )


def test_breaks_ties_by_lowest_doc_id(spark):
    zero_weight_model = ImportanceModel(
        HashedNgramFeatures(buckets=70), np.zeros(70, int)
    )
    actual = collect_rows(
        resample(
            documents(spark, [(n, "same") for n in range(3_000)]),
            zero_weight_model,
            0.999,
            min_words=1,
        )
    )
    sorted_rows = sorted(actual, key=lambda row: (-row[3], row[0]))
    assert len({row[3] for row in actual}) < 2_500
    assert [row[4] for row in sorted_rows] == [*range(1, 2_998), None, None, None]


def test_rows_below_cutoff_are_not_sorted(spark, monkeypatch):
    sorted_row_counts = []

    def spy_number_rows(df, order, name):
        sorted_row_counts.append(df.count())
        return number_rows(df, order, name)

    monkeypatch.setattr(importance, "number_rows", spy_number_rows)
    docs_df = documents(spark, [(n, "same") for n in range(4_000)])
    zero_weight_model = ImportanceModel(
        HashedNgramFeatures(buckets=70), np.zeros(70, int)
    )
    assert (
        resample(docs_df, zero_weight_model, 0.1, min_words=1).dropna().count() == 400
    )
    assert filter_resampled(docs_df, zero_weight_model, 0.1, min_words=1).count() == 400
    assert 400 <= sorted_row_counts[0] < 410 and sorted_row_counts[1] < 10


def test_sample_favors_target_distribution(spark):
    docs_df = documents(
        spark,
        [(n, random_text(n, 50, "ab" if n < 100 else "xy")) for n in range(1_000)],
    )
    model = fit_importance_model(
        docs_df, documents(spark, [(0, random_text(-1, 20_000, "ab"))])
    )
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            resample(docs_df, model, 0.1).dropna().select("doc_id")
        )
    ]
    assert len(sampled_ids) == 100 and sum(doc_id < 100 for doc_id in sampled_ids) > 60


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    rows = [(n, random_text(n, 25)) for n in range(8)]
    assert (
        collect_rows(resample(empty_df, fit_importance_model(empty_df, empty_df))) == []
    )
    result_df = resample(
        documents(spark, rows), fit_importance_model(documents(spark, rows), empty_df)
    )
    assert_same_rows(result_df.drop("n_words"), brute_force.importance_sample(rows, []))


def test_resampled_documents_report_matches_brute_force(spark, medium):
    targets = [text for (text,) in read_test_columns(medium, "benchmark", "text")]
    expected = brute_force.importance_sample(
        read_test_columns(medium, "documents", "doc_id", "text"), targets
    )
    result_df = resampled_documents(spark, medium)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_filter_resampled_returns_exactly_the_sampled_rows_unchanged(spark, share):
    # Add enough duplicates that the 50% cutoff falls among them.
    texts = {n: random_text(n, 15 + n) for n in range(30)} | {
        30: None,
        31: "",
        None: random_text(40, 20_000),
    }
    docs_df = add_colliding_columns(
        documents(spark, [*texts.items(), *[(9, texts[9])] * 60]),
        "score",
        "rank",
        "whole",
        "number",
    )
    model = ImportanceModel(HashedNgramFeatures(), np.arange(10_000) - 5_000)
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            resample(docs_df, model, share).dropna(subset="rank").select("doc_id")
        )
    ]
    sampled_df = filter_resampled(docs_df, model, share)
    assert sampled_df.columns == docs_df.columns and len(sampled_ids) == int(share * 86)
    assert_same_rows(
        sampled_df.select("doc_id", "text", "score"),
        [(doc_id, texts[doc_id], "extra") for doc_id in sampled_ids],
    )


def test_filter_resampled_handles_empty_corpus(spark):
    assert (
        collect_rows(
            filter_resampled(
                documents(spark, []),
                ImportanceModel(HashedNgramFeatures(), np.ones(10_000, int)),
            )
        )
        == []
    )
