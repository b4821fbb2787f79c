"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from kinmart.operators.fill import fill_nulls_by_key
from kinmart.operators.ordered import (
    OrderedGroups,
    following,
    exclusive_running_max,
    number_rows,
    previous,
    exclusive_running_sum,
)
from kinmart.operators.overlap import (
    build_baskets,
    pairs_within_groups,
    count_shared_users,
)
from kinmart.operators.ranking import with_quantile_scores
from kinmart.operators.rows import keep_first_per_key, literal_table
from kinmart.operators.skew import hot_key_condition, lookup, salted_join
from kinmart.plans.steps import receipts_with_leases
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_rows,
    session_settings,
    make_staging,
)


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows, of which a third have the key -1 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 1_200_000, 2, numPartitions=4).select(
        key.alias("key"), F.col("id").alias("time")
    )


def test_detects_hot_keys_with_default_settings(skewed):
    assert {
        key
        for (key,) in collect_rows(
            skewed.where(hot_key_condition(skewed, ["key"])).select("key").distinct()
        )
    } == {-1, None}
    assert hot_key_condition(skewed, ["time"]) is None


def test_hot_groups_are_split_evenly_across_partitions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], [F.asc("time")])
    partition_sizes = [
        size
        for _, size in collect_rows(
            groups.sliced.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 80_000


def test_duplicate_rows_are_split_across_partitions(skewed):
    groups = OrderedGroups.of(
        skewed.where("key = -1").withColumn("time", F.lit(0)), ["key"], [F.asc("time")]
    )
    assert groups.sliced.select(F.spark_partition_id()).distinct().count() == 4


def test_skips_hot_key_detection_for_small_inputs(spark):
    assert (
        hot_key_condition(spark.range(50_000).withColumn("key", F.lit(1)), ["key"])
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_matches_regular_join(spark, as_if_large, how, null_safe):
    keys = ["hot"] * 30 + [None] * 30 + ["unknown"] * 30 + ["a", "b", "c"]
    value_by_key = {"hot": 1, None: 2, "a": 3, "unused": 4}
    df = literal_table(
        spark, "key string, n int", [(key, n) for n, key in enumerate(keys)]
    )
    joined_df = lookup(
        df,
        literal_table(spark, "key string, value int", value_by_key.items()),
        ["key"],
        how,
        null_safe,
    )
    left_join_rows = [
        (key, n, value_by_key.get(key) if key or null_safe else None)
        for n, key in enumerate(keys)
    ]
    expected = {
        "left": left_join_rows,
        "inner": [row for row in left_join_rows if row[2]],
        "left_semi": [row[:2] for row in left_join_rows if row[2]],
        "left_anti": [row[:2] for row in left_join_rows if not row[2]],
    }
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected[how])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_regular_join(spark, as_if_large, how, null_safe):
    left_rows = [
        (key, n % 7)
        for n, key in enumerate([1] * 30 + [None] * 30 + [9] * 30 + [2, 3, 4])
    ]
    right_rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "d"),
        (2, "e"),
        (2, "f"),
        (5, "g"),
    ]
    dfs = literal_table(spark, "key long, n int", left_rows), literal_table(
        spark, "key int, value string", right_rows
    )
    expected = []
    for key, n in left_rows:
        matched_values = [
            value
            for right_key, value in right_rows
            if right_key == key and (key or null_safe)
        ]
        expected += [
            (key, n, value) for value in matched_values or [None] * (how == "left")
        ]
    joined_df = salted_join(*dfs, ["key"], how, null_safe)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected)


def test_hot_lease_with_multiple_tenants_is_split_across_partitions(spark, as_if_large):
    leases = [
        {"ue": "V", "contrato": lease, "rede": f"{n}"}
        for n, lease in enumerate(["hot"] * 4 + ["1", "2"])
    ]
    receipts = [
        {
            "transacaoid": f"{n}",
            "data": at("2020-01-01"),
            "empreendimento": "V",
            "contrato": f"{n}" if n % 3 else "hot",
        }
        for n in range(6_000)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = receipts_with_leases(
            spark, make_staging(spark, stg_transacoes=receipts, d_contratos=leases)
        )
        rows = collect_rows(joined_df.select(F.spark_partition_id(), "contrato"))
    hot_counts = Counter(partition_id for partition_id, lease in rows if lease == "hot")
    assert (
        len(rows) == 12_000
        and hot_counts.total() == 8_000
        and len(hot_counts) >= 7
        and max(hot_counts.values()) < 2_400
    )


def test_keep_first_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_physical_plan(keep_first_per_key(skewed, ["key"], [F.asc("time")]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_ordered_scans_match_python_reference(spark, either_size):
    rng = random.Random(1)
    keys = ["dense"] * 150 + ["sparse"] * 150 + [None] * 80 + list("abcdefghij") * 3
    rows = [
        (
            key,
            time,
            (
                rng.randrange(100)
                if rng.random() < (0.02 if key == "sparse" else 0.5)
                else None
            ),
        )
        for time, key in enumerate(rng.sample(keys, len(keys)))
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for i, row in enumerate(group):
            before, after = (
                [v for _, _, v in frame if v is not None]
                for frame in (group[:i], group[i + 1 :])
            )
            nearest_values = (
                before[-1] if before else None,
                after[0] if after else None,
            )
            expected.append(
                (*row, *nearest_values, sum(before), max(before, default=None))
            )
    value_col = F.col("value")
    groups = OrderedGroups.of(
        literal_table(spark, "key string, time int, value int", rows),
        ["key"],
        [F.desc("time")],
    )
    scanned_groups = groups.scan(a=previous(value_col), b=following("value"))
    scanned_groups = scanned_groups.scan(
        c=exclusive_running_sum("value"), d=exclusive_running_max(value_col)
    )
    assert_same_rows(scanned_groups.rows(), expected)


def test_fill_nulls_prefers_backward_fill_and_skips_null_keys(spark, either_size):
    rows = [
        ("k", time, value)
        for time, value in enumerate([None, "A", None, "B", None, None])
    ]
    rows += [(None, 1, "Z"), (None, 2, None), ("", 1, ""), ("", 2, None)]
    df = literal_table(spark, "key string, time int, value string", rows)
    filled_df = fill_nulls_by_key(df, "key", [F.asc("time")], ["value"])
    assert_same_rows(
        filled_df,
        [(*row[:2], value) for row, value in zip(rows, [*"AABBBB", "Z", None, "", ""])],
    )


def test_number_rows_avoids_single_partition_shuffle(spark):
    numbered_df = number_rows(
        spark.range(5_000, numPartitions=3), [F.desc("id")], "number"
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert collect_rows(numbered_df) == [
        (number, 5_000 - number) for number in range(1, 5_001)
    ]


def test_quantile_scores_are_exact_and_equal_for_ties(spark, either_size):
    values = [1] * 45 + list(range(2, 50)) + [99] * 10
    df = literal_table(spark, "v int", [(v,) for v in values])
    scored_df = with_quantile_scores(df, {"score": F.col("v")}, grades=5)
    assert_same_rows(
        scored_df,
        [
            (v, 1 + 5 * sum(other < v for other in values) // len(values))
            for v in values
        ],
    )


def test_large_basket_is_split_without_changing_overlap_counts(spark, either_size):
    rng = random.Random(4)
    rows = [(0, chain) for chain in range(23)] + [
        (rng.randrange(1, 30), rng.randrange(25)) for _ in range(150)
    ]
    users = {
        chain: {user for user, user_chain in rows if user_chain == chain}
        for _, chain in rows
    }
    pairs = [
        (a, b, len(users[a] & users[b]), len(users[a]), len(users[b]))
        for a, b in combinations(sorted(users), 2)
    ]
    baskets = build_baskets(
        literal_table(spark, "userid int, chain int", [*rows, (99, None)]),
        "chain",
        part_size=5,
    )
    assert max(len(basket) for basket, _ in collect_rows(baskets.small)) == 5
    assert collect_rows(spark.range(1).select(baskets.users())) == [
        (len({user for user, _ in rows}),)
    ]
    overlap_df = count_shared_users(baskets, at_least=2, part_size=5).select(
        "a", "b", "shared", "users_a", "users_b"
    )
    assert_same_rows(overlap_df, [pair for pair in pairs if pair[2] >= 2])


def test_pairs_within_group_are_unique_and_distributed_across_partitions(spark):
    members_df = spark.range(300).selectExpr(
        "0 AS group", "id AS member", "300 AS size"
    )
    pairs = collect_rows(
        pairs_within_groups(members_df, part_size=20).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted(pair[:2] for pair in pairs) == list(combinations(range(300), 2))
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 4
    )
