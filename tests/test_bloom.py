"""Tests that Bloom filtering avoids shuffling rows that cannot match, without changing results."""

import pytest
from pyspark.sql import functions as F

from kinmart.operators.bloom import MAX_KEYS_CONF, BloomFilter, screened_lookup
from kinmart.operators.identity import (
    erasure_tombstone,
    apply_redirects,
    with_userid,
    drop_erased,
)
from kinmart.operators.skew import MIN_HOT_ROWS_CONF, lookup
from kinmart.operators.spellings import with_unified_names
from tests.support import (
    assert_same_rows,
    collect_plan_metric,
    get_physical_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark, as_if_large):
    with session_settings(spark, {MIN_HOT_ROWS_CONF: 1_000}):
        yield


@pytest.fixture
def registry(spark):
    return spark.range(0, 20_000, 10).selectExpr(
        "concat('APP-', id) AS id", "string(id div 30) AS userid"
    )


def make_activity_df(spark, step):
    """Build activity rows where one in ``10 / step`` has a registered id and a few have a null id."""
    source_id_expr = f"if(id % 499 = 1, null, concat('APP-', id * {step} % 20000))"
    return spark.range(30_000).selectExpr(f"{source_id_expr} AS id", "id AS n")


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), ["id"])
    assert bloom_filter.split(spark.range(50_000))[0].count() == 50_000
    false_positives, true_negatives = (
        df.count() for df in bloom_filter.split(spark.range(50_000, 150_000))
    )
    assert false_positives + true_negatives == 100_000 and false_positives < 2_500
    assert BloomFilter.of(spark.range(0), ["id"]).split(spark.range(9))[1].count() == 9


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_reduces_shuffle_when_most_ids_are_unmatched(spark, registry, how):
    bloom_df, baseline_df = (
        join(make_activity_df(spark, 1), registry, ["id"], how)
        for join in (screened_lookup, lookup)
    )
    shuffle_counts = [
        sum(collect_plan_metric(df, "shuffleRecordsWritten"))
        for df in (bloom_df, baseline_df)
    ]
    assert shuffle_counts[0] < 6_000 and shuffle_counts[1] > 31_000
    assert bloom_df.columns == baseline_df.columns
    assert_same_rows(bloom_df, collect_rows(baseline_df))


def test_hot_key_still_bypasses_shuffle(spark, registry):
    df = make_activity_df(spark, 1).withColumn(
        "id", F.when(F.col("n") % 4 == 1, "APP-0").otherwise(F.col("id"))
    )
    resolved_df = with_userid(df, registry)
    assert sum(collect_plan_metric(resolved_df, "shuffleRecordsWritten")) < 6_000
    assert_same_rows(resolved_df, collect_rows(df.join(registry, "id")))


def test_skips_filter_when_most_ids_match_or_max_keys_is_exceeded(spark, registry):
    assert "_bits" in get_physical_plan(
        with_userid(make_activity_df(spark, 1), registry)
    )
    assert "_bits" not in get_physical_plan(
        with_userid(make_activity_df(spark, 10), registry)
    )
    with session_settings(spark, {MAX_KEYS_CONF: 1_999}):
        assert "_bits" not in get_physical_plan(
            with_userid(make_activity_df(spark, 1), registry)
        )


@pytest.mark.parametrize("own_id", ["concat('WIFI-', id % 20000)", "id % 20000"])
def test_drop_erased_shuffles_few_unaffected_rows(spark, own_id):
    df = spark.range(30_000).selectExpr(
        "id AS n", f"if(id % 499 = 1, null, {own_id}) AS id"
    )
    tombstones_df = (
        spark.range(0, 20_000, 50)
        .selectExpr("concat('WIFI-', id) AS id")
        .select(erasure_tombstone("id"))
    )
    retained_df = drop_erased(df, tombstones_df, "id")
    assert sum(collect_plan_metric(retained_df, "shuffleRecordsWritten")) < 2_500
    assert retained_df.columns == df.columns
    assert_same_rows(retained_df, collect_rows(df.where("n % 50 != 0 OR id IS NULL")))


def test_apply_redirects_shuffles_few_unaffected_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id AS n", "if(id % 499 = 1, null, string(id % 20000)) AS userid"
    )
    redirects_df = spark.range(0, 20_000, 50).selectExpr(
        "string(id) AS userid", "'merged' AS merged_userid"
    )
    merged_df = apply_redirects(df, redirects_df)
    assert sum(collect_plan_metric(merged_df, "shuffleRecordsWritten")) < 2_500
    assert merged_df.schema == df.schema
    assert_same_rows(
        merged_df,
        collect_rows(df.selectExpr("n", "if(int(userid) % 50 = 0, 'merged', userid)")),
    )


def test_rows_with_unchanged_spelling_are_not_shuffled(spark):
    name_expr = (
        "if(id % 20 = 0, 'Casa  Azul', concat('Loja ', repeat(char(65 + id % 26), 9)))"
    )
    df = spark.range(20_000).selectExpr(
        f"{name_expr} AS marca", "TIMESTAMP_NTZ '2020-01-01' AS criado", "id AS n"
    )
    with session_settings(spark, {MIN_HOT_ROWS_CONF: 10_000}):
        unified_df = with_unified_names(df, "marca", "criado")
    assert sum(collect_plan_metric(unified_df, "shuffleRecordsWritten")) < 2_000
    assert_same_rows(
        unified_df, collect_rows(df.replace("Casa  Azul", "Casa Azul", "marca"))
    )
