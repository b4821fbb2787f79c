"""Tests for sampling and the sorted export."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinmart.operators import sampling
from kinmart.operators.rows import literal_table
from kinmart.operators.sampling import sample_by_hash, thresholds, uniform_sample
from kinmart.plans import extracts, steps, steps_sql
from tests.support import (
    assert_same_rows,
    collect_plan_metric,
    run_duckdb_query,
    collect_rows,
)


def test_exported_files_are_globally_sorted(spark, medium, tmp_path):
    total = extracts.export_recent_records(spark, medium, tmp_path / "out").count()
    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 1
    row_numbers = [
        number for file in files for number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, total + 1))


def test_records_are_sorted_newest_first(spark, messy):
    assert (
        collect_rows(steps.records_by_recency(spark, messy))
        == run_duckdb_query(messy, steps_sql.RECORDS_BY_RECENCY).fetchall()
    )


def test_transaction_sample_is_representative_subset(spark, medium):
    eligible = run_duckdb_query(
        medium, "SELECT * FROM stg_transacoes WHERE data >= '2017-01-01'"
    ).fetchall()
    sample = collect_rows(extracts.sample_transactions(spark, medium))
    assert len(sample) == 2_000
    assert not Counter(map(repr, sample)) - Counter(map(repr, eligible))
    sample_counts, eligible_counts = (
        Counter(row[3].year for row in rows) for rows in (sample, eligible)
    )
    assert all(
        abs(sample_counts[year] / len(sample) - count / len(eligible)) < 0.03
        for year, count in eligible_counts.items()
    )


def test_sample_depends_only_on_seed_and_values(spark):
    df = spark.range(5_000).select(F.col("id") % 3_000)
    sample = sorted(collect_rows(uniform_sample(df, 100, seed=1)))
    assert (
        sorted(
            collect_rows(
                uniform_sample(df.orderBy(F.rand(5)).repartition(3), 100, seed=1)
            )
        )
        == sample
    )
    assert sorted(collect_rows(uniform_sample(df, 100, seed=2))) != sample


def test_duplicate_rows_are_sampled_independently(spark):
    value = (
        F.when(F.col("id") < 30_000, -1)
        .when(F.col("id") < 60_000, -2 - F.col("id") % 3_000)
        .otherwise(F.col("id"))
    )
    df = spark.range(90_000).select(value.alias("value"))
    sample = [value for (value,) in collect_rows(uniform_sample(df, 3_000, seed=3))]
    group_counts = Counter(
        "heap" if value == -1 else "tens" if value < 0 else "single" for value in sample
    )
    assert all(
        900 < group_counts[group] < 1_100 for group in ("heap", "tens", "single")
    )


def test_sample_returns_all_rows_of_small_input(spark, tiny):
    rows = [("a", None), (None, "a"), (None, "a"), (None, None)]
    assert_same_rows(
        uniform_sample(literal_table(spark, "x string, y string", rows), 10, seed=1),
        rows,
    )
    assert_same_rows(
        steps.sample_rows(spark, tiny),
        run_duckdb_query(tiny, steps_sql.CUSTOMER_RECORDS).fetchall(),
    )


@pytest.mark.parametrize(
    "total, size", [(10**12, 2_000), (10**12, 10**8), (5_000, 4_990), (10**6, 1)]
)
def test_thresholds_bound_sample_size_with_small_waitlist(total, size):
    accept, reject = thresholds(total, size)
    accepted, candidates = (
        np.random.default_rng(0).binomial(total, min(t, 1), 2_000)
        for t in (accept, reject)
    )
    assert accepted.max() <= size <= candidates.min()
    assert (reject - accept) * total < 10 * size**0.5 + 20


@pytest.mark.parametrize("partitions", [2, 40])
def test_shuffle_size_is_bounded_regardless_of_partition_count(spark, partitions):
    df = spark.range(400_000, numPartitions=partitions)
    sort_key = F.pmod(F.xxhash64("id"), F.lit(2**50)) / 2**50
    sample_df = sample_by_hash(df, sort_key, 5_000)
    assert 0 < sum(collect_plan_metric(sample_df, "shuffleRecordsWritten")) < 750
    assert_same_rows(sample_df, collect_rows(df.orderBy(sort_key).limit(5_000)))


def test_retry_returns_same_sample_when_thresholds_miss_cutoff(spark, monkeypatch):
    df = spark.range(3_000).select(F.col("id") % 1_000)
    calls = []
    expected = collect_rows(uniform_sample(df, 500, seed=1))
    monkeypatch.setattr(sampling, "_CAUTION", 1e-3)
    monkeypatch.setattr(
        sampling, "thresholds", lambda *args: calls.append(args) or thresholds(*args)
    )
    assert_same_rows(uniform_sample(df, 500, seed=1), expected)
    assert len(calls) > 1 and len(expected) == 500


def make_skewed_df(spark):
    """Build a DataFrame in equal thirds: one hot value, values repeated about 900 to 1,900 times, and unique values."""
    row_id = F.col("id")
    repeated_value = F.floor(F.pow(row_id - 1_000_000 + 300_000, 0.5) * 1.2)
    value = (
        F.when(row_id < 1_000_000, -1)
        .when(row_id < 2_000_000, repeated_value)
        .otherwise(row_id)
    )
    return spark.range(3_000_000).select(value.alias("value"))


def test_prefiltering_does_not_change_sample(spark, monkeypatch, either_size):
    sample = collect_rows(uniform_sample(make_skewed_df(spark), 100, seed=4))
    monkeypatch.setattr(sampling, "_MAX_COUNTED_SHARE", 0.0)
    assert_same_rows(uniform_sample(make_skewed_df(spark), 100, seed=4), sample)
    assert len(sample) == 100 and 15 < sample.count((-1,)) < 52


def test_shuffle_size_scales_with_square_root_of_row_count(spark, monkeypatch):
    shuffle_counts = Counter()
    original_materialize = sampling.materialize

    def measure_and_materialize(df):
        shuffle_counts[total] += sum(collect_plan_metric(df, "shuffleRecordsWritten"))
        return original_materialize(df)

    monkeypatch.setattr(sampling, "materialize", measure_and_materialize)
    for total in (2_000_000, 8_000_000):
        assert (
            len(set(collect_rows(uniform_sample(spark.range(total), 50, seed=1)))) == 50
        )
    assert shuffle_counts[8_000_000] < 2.1 * shuffle_counts[2_000_000] < 600_000
