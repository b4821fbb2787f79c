"""Tests for mixing sources according to a weight schedule."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinmart.llm.curriculum import Schedule, mix_sources, assign_weights_round_robin
from kinmart.llm.reports import mixed_sources
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import random_text, read_test_columns, add_colliding_columns
from tests.support import assert_same_rows, collect_rows


def make_corpus_df(spark, rows, num_partitions=3):
    return literal_table(
        spark, "doc_id long, source string, text string", rows
    ).repartition(num_partitions)


def make_schedule(spark, weights, knots=(0, 1)):
    return Schedule(
        literal_table(spark, "source string, weights array<double>", weights.items()),
        knots,
    )


def get_source_sizes(rows) -> Counter:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


def test_draw_order_follows_ramp_and_step_schedule(spark):
    rows = [(n, "abc"[n % 3], "word " * (1 + n % 7)) for n in range(6_000)]
    knots = (0, 0.5, 0.5, 1)
    weights = {"a": [4, 0, 1, 1], "b": [0, 2, 1, 1], "c": [0, 0, 2, 2]}
    draws_df = mix_sources(
        make_corpus_df(spark, rows), make_schedule(spark, weights, knots)
    ).draws
    step, position, source, words = map(
        np.array,
        zip(*collect_rows(draws_df.select("step", "position", "source", "words"))),
    )
    assert (step == np.arange(1, len(step) + 1)).all() and (
        np.diff(position) >= 0
    ).all()
    total_words = words.sum()
    ramp_progress = np.minimum(position, 0.5)
    flat_progress = np.maximum(position - 0.5, 0)
    expected_shares = {
        "a": ramp_progress - ramp_progress**2 + flat_progress / 4,
        "b": ramp_progress**2 + flat_progress / 4,
        "c": flat_progress / 2,
    }
    assert total_words == pytest.approx(get_source_sizes(rows).total(), abs=2)
    for name, expected_share in expected_shares.items():
        assert (
            np.abs(
                np.cumsum(words * (source == name)) - total_words * expected_share
            ).max()
            < 7
        )


def test_each_epoch_reshuffles_documents_without_replacement(spark):
    rows = [(n, "a", "two words") for n in range(1_000)]
    draws_df = mix_sources(
        make_corpus_df(spark, rows), make_schedule(spark, {"a": [1, 1]}), budget=2.5
    ).draws
    doc_ids = [doc_id for (doc_id,) in collect_rows(draws_df.select("doc_id"))]
    first_epoch = doc_ids[:1_000]
    second_epoch = doc_ids[1_000:2_000]
    third_epoch = doc_ids[2_000:]
    assert (
        sorted(first_epoch) == sorted(second_epoch) == list(range(1_000))
        and first_epoch != second_epoch
    )
    assert len(set(third_epoch)) == len(third_epoch) == 500


@pytest.mark.parametrize("budget", ["0", "0.3", "2.5", "9"])
def test_redistributes_excess_budget_from_small_sources(spark, budget):
    rows = [(100 * s + n, f"s{s}", "w " * 2**s) for s in range(9) for n in range(5)]
    weights = {f"s{s}": 9 - s for s in range(8)}
    mix = mix_sources(
        make_corpus_df(spark, rows),
        make_schedule(spark, {s: [w, w] for s, w in weights.items()}),
        float(budget),
    )
    targets = brute_force.compute_mix_targets(
        get_source_sizes(rows), weights, Fraction(budget)
    )
    actual = collect_rows(
        mix.per_document().groupBy("source", "target").agg(F.sum("taken"))
    )
    assert_same_rows([row[:2] for row in actual], targets.items())
    assert all(
        abs(sampled_words - target) <= 0.5 for _, target, sampled_words in actual
    )


def test_handles_edge_case_rows(spark, either_size):
    rows = [
        (1, "b", None),
        (2, "b", ""),
        (3, "B", " \t\n"),
        (4, None, "a\xa0b c\x0bd"),
        (None, "é", "no id"),
    ]
    rows += [
        (5, "b", random_text(1, 90_000)),
        (6, "", "x y z"),
        (6, "", "x y z"),
        (6, "", "other"),
        (None, "é", "no id"),
    ]
    docs_df = add_colliding_columns(
        make_corpus_df(spark, rows), "size", "target", "weight", "epoch", "number"
    )
    weights_df = assign_weights_round_robin(docs_df, (5, 2, 1))
    assert_same_rows(
        weights_df, [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    )
    result_df = (
        mix_sources(docs_df, Schedule.sharpening(weights_df))
        .per_document()
        .select("doc_id", "size", "target", "taken")
    )
    remaining_budget = 90_014 - 21 - 12 - 9
    expected = [
        (1, 0, remaining_budget, 0),
        (2, 0, remaining_budget, 0),
        (3, 0, 0, 0),
        (4, 3, 9, 9),
        (5, 90_000, remaining_budget, remaining_budget),
        (6, 1, 21, 3),
    ]
    expected += [(6, 3, 21, 9), (None, 2, 12, 6)] * 2
    assert_same_rows(
        result_df,
        [
            (doc_id, size, float(target), sampled_words)
            for doc_id, size, target, sampled_words in expected
        ],
    )


def test_order_with_skewed_source_depends_on_seed_not_partitioning(spark, as_if_large):
    rows = [
        (n, "hot" if n % 3 == 0 else f"s{n % 400}", "w " * (n % 11))
        for n in range(4_000)
    ]

    def collect_draws(num_partitions: int, seed: int) -> list[tuple]:
        docs_df = make_corpus_df(spark, rows, num_partitions)
        mix = mix_sources(
            docs_df,
            Schedule.sharpening(assign_weights_round_robin(docs_df, (5, 2, 1))),
            seed=seed,
        )
        return collect_rows(mix.draws.select("step", "doc_id", "epoch", "words"))

    assert (
        collect_draws(1, seed=1) == collect_draws(7, seed=1) != collect_draws(7, seed=2)
    )


def test_empty_corpus_produces_empty_mix(spark):
    docs_df = make_corpus_df(spark, [])
    mix = mix_sources(
        docs_df, Schedule.sharpening(assign_weights_round_robin(docs_df, (5, 2, 1)))
    )
    assert collect_rows(mix.draws) == collect_rows(mix.per_document()) == []


def test_rejects_invalid_schedules(spark):
    with pytest.raises(ValueError, match="ascend"):
        make_schedule(spark, {}, (0, 0.7, 0.2, 1))
    for weights in ([1.0], [1.0, -1.0], [1.0, None], [float("nan"), 1.0], None):
        with pytest.raises(ValueError, match="for each knot"):
            mix_sources(make_corpus_df(spark, []), make_schedule(spark, {"a": weights}))


def test_mixed_sources_report_matches_brute_force(spark, medium):
    rows = read_test_columns(medium, "documents", "doc_id", "source", "text")
    sizes = get_source_sizes(rows)
    source_by_doc_id = {doc_id: source for doc_id, source, _ in rows}
    targets = brute_force.compute_mix_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    actual = collect_rows(mixed_sources(spark, medium))
    words_by_source = Counter()
    expected = [
        (doc_id, len(text.encode().split()), sizes[source], targets[source])
        for doc_id, source, text in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for doc_id, size, _, _, sampled_words, *_ in actual:
        assert 0 <= sampled_words <= 3 * size
        words_by_source[source_by_doc_id[doc_id]] += sampled_words
    assert all(
        abs(words_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_shards_contain_sampled_text_in_training_order(spark, tmp_path, either_size):
    rows = [(n // 2, "web", f" {random_text(n, 9)}\n") for n in range(60)] + [
        (None, "web", "same é")
    ] * 30
    rows += [(70, "books", random_text(70, 40_000)), (71, "web", None), (72, None, "")]
    docs_df = add_colliding_columns(make_corpus_df(spark, rows), "step", "words")
    mix = mix_sources(
        docs_df, make_schedule(spark, {"web": [3.0, 1.0], "books": [1.0, 3.0]})
    )
    mix.texts(docs_df, shards=4).write.parquet(str(tmp_path / "shards"))
    shards = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("shards/*.parquet"))
    ]
    assert len(shards) == 4 and max(map(len, shards)) - min(map(len, shards)) <= 1
    written_rows = [row for shard in shards for row in shard]
    actual = [
        (row["step"], row["doc_id"], len(row["text"].split())) for row in written_rows
    ]
    assert actual == sorted(collect_rows(mix.draws.select("step", "doc_id", "words")))
    web_counts = Counter(
        (row["doc_id"], "web", row["text"])
        for row in written_rows
        if row["source"] == "web"
    )
    assert web_counts == Counter(rows[:90] * 3)
    (book_text,) = (row["text"] for row in written_rows if row["source"] == "books")
    assert len(book_text.split()) == 38_800 and random_text(70, 40_000).startswith(
        f"{book_text} "
    )


def test_empty_mix_returns_no_texts(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        collect_rows(
            mix_sources(docs_df, make_schedule(spark, {"web": [1.0, 1.0]})).texts(
                docs_df
            )
        )
        == []
    )
