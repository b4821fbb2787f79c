"""Tests that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kinmart.plans import estimates
from kinmart.plans.marketing_sql import PURCHASES
from kinmart.plans.wifi_sql import REGISTERED_SESSIONS
from kinmart.sources.schemas import REGISTRY, WIFI_SESSIONS
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    make_staging,
)

ACTIVITY = """
SELECT userid, empreendimento, data FROM (
    SELECT id, empreendimento, data FROM stg_transacoes
    UNION ALL SELECT 'WIFI-' || id, empreendimento, started FROM historico_acessos_individuais_wifi
) JOIN userid_registry USING (id)
"""


def test_approx_venue_reach_is_within_tolerance(spark, messy):
    query = f"""
        SELECT ['venue_month', 'venue', 'month', 'total'][1 + grouping(empreendimento, month)], empreendimento, month,
               count(DISTINCT userid)
        FROM (SELECT *, date_trunc('month', data)::DATE AS month FROM ({ACTIVITY}))
        WHERE empreendimento IS NOT NULL AND data IS NOT NULL GROUP BY CUBE (empreendimento, month)"""
    exact = {row[:3]: row[3] for row in run_duckdb_query(messy, query).fetchall()}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_venue_reach(spark, messy))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_venue_overlap_is_exact_at_low_cardinality(spark, messy):
    query = f"SELECT empreendimento, list(DISTINCT userid) FROM ({REGISTERED_SESSIONS}) GROUP BY 1 ORDER BY 1"
    venue_pairs = combinations(run_duckdb_query(messy, query).fetchall(), 2)
    expected = [
        (a, b, len(users_a), len(users_b), len(set(users_a) & set(users_b)))
        for (a, users_a), (b, users_b) in venue_pairs
    ]
    assert_same_rows(estimates.approx_venue_overlap(spark, messy), expected)


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    id_ranges = {"A": (0, 200_000), "B": (150_000, 300_000), "C": (300_000, 300_010)}
    timestamp = F.lit("2024-01-01").cast("timestamp_ntz")
    venue_cols = [
        F.when(F.col("id").between(low, high - 1), name)
        for name, (low, high) in id_ranges.items()
    ]
    venue = F.explode(F.array_compact(F.array(*venue_cols))).alias("empreendimento")
    users_df = spark.range(300_010)
    tables = {
        WIFI_SESSIONS: users_df.select(
            "id", venue, timestamp.alias("started"), timestamp.alias("closed")
        ),
        REGISTRY: users_df.selectExpr(
            "concat('WIFI-', id) AS id", "string(id) AS userid"
        ),
    }
    source = make_staging(spark).replacing(tables)
    overlaps = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_venue_overlap(spark, source))
    }
    assert overlaps["A", "B"] == pytest.approx((200_000, 150_000, 50_000), rel=0.04)
    assert overlaps["A", "C"][1:] == (10, 0)
    (total,) = (
        estimates.approx_venue_reach(spark, source)
        .where("level = 'total'")
        .select("users")
        .first()
    )
    assert total == pytest.approx(300_010, rel=0.04)


def test_approx_quantiles_are_within_rank_tolerance(spark, medium):
    query = f"""SELECT empreendimento, year(data), list(valor)
        FROM ({PURCHASES}) WHERE valor IS NOT NULL GROUP BY ALL"""
    groups = {
        (venue, year): sorted(amounts)
        for venue, year, amounts in run_duckdb_query(medium, query).fetchall()
    }
    result = collect_rows(estimates.approx_amount_quantiles(spark, medium))
    assert {row[:2]: row[2] for row in result} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for venue, year, count, *values in result:
        amounts, tolerance = groups[venue, year], 0.005 * count + 1
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            assert value in amounts
            assert (
                bisect_left(amounts, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(amounts, value) + tolerance
            )


def test_estimates_handle_edge_case_receipts(spark):
    amounts = {"A": -1.0, "B": 0.0, "C": float("nan"), "D": None, None: 7.0}
    receipts = [
        {"transacaoid": n, "id": "X", "data": at("2020-02-02"), "valor": v}
        for n, v in amounts.items()
    ] * 2
    receipts += [
        {"id": "X"},
        {
            "id": "unknown",
            "data": at("2020-02-02"),
            "valor": 5.0,
            "empreendimento": "V",
        },
    ]
    source = make_staging(
        spark, stg_transacoes=receipts, userid_registry=[{"id": "X", "userid": "u"}]
    )
    assert collect_rows(estimates.approx_amount_quantiles(spark, source)) == [
        (None, 2020, 3, -1.0, 0.0, 7.0, 7.0, 7.0)
    ]
    assert collect_rows(estimates.approx_heavy_users(spark, source)) == [("u", 11, 11)]
    assert collect_rows(estimates.approx_venue_reach(spark, source)) == []


def test_approx_heavy_users_matches_sql(spark, messy):
    query = f"""SELECT userid, count(*) AS own, (sum(count(*)) OVER ())::BIGINT AS total FROM ({ACTIVITY})
        GROUP BY userid QUALIFY 100 * own >= total"""
    assert_same_rows(
        estimates.approx_heavy_users(spark, messy),
        run_duckdb_query(messy, query).fetchall(),
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_venue_reach,
        estimates.approx_venue_overlap,
        estimates.approx_heavy_users,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []
