"""Approximate reports that shuffle sketches instead of rows, at the cost of a small, known error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.times import month_start
from kinmart.operators.identity import with_userid, with_wifi_source_id
from kinmart.operators.overlap import pairs_within_groups
from kinmart.operators.sessions import resolve_sessions
from kinmart.plans.builders import deduplicate_purchases
from kinmart.sources.schemas import RECEIPTS, REGISTRY, WIFI_SESSIONS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_tables

# Log2 of the sketch sizes. Standard errors are about 1.1% (HLL) and 0.6% (theta).
HLL_BITS = 13
THETA_BITS = 15
# A full theta sketch takes up to 0.5 MB, and each task holds two chunks of sketches at a time.
_SKETCHES_PER_PART = 16
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_venue_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users with a purchase or Wi-Fi session per venue and month, with subtotals and a grand total.

    Rows are aggregated into one HyperLogLog sketch per venue and month; the totals are unions of those sketches.
    """
    receipts, wifi_log, registry = read_tables(
        spark, source, RECEIPTS, WIFI_SESSIONS, REGISTRY
    )
    sessions = with_wifi_source_id(wifi_log).select("id", "empreendimento", "started")
    events = with_userid(
        receipts.select("id", "empreendimento", "data").union(sessions).dropna(),
        registry,
    )
    sketches = events.groupBy(
        "empreendimento", month_start(F.col("data")).alias("month")
    ).agg(F.hll_sketch_agg("userid", HLL_BITS).alias("people"))
    level = F.get(
        F.lit(["venue_month", "venue", "month", "total"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("empreendimento", "month").agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("users"),
    )
    return estimates.select("level", "empreendimento", "month", "users")


def approx_venue_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of Wi-Fi visitors shared by each pair of venues, using one theta sketch per venue."""
    sessions = resolve_sessions(*read_tables(spark, source, WIFI_SESSIONS, REGISTRY))
    user_sketch = F.theta_sketch_agg("userid", THETA_BITS).alias("people")
    sketches = materialize(sessions.groupBy("empreendimento").agg(user_sketch))
    venue = F.struct(
        "empreendimento", F.theta_sketch_estimate("people").alias("users"), "people"
    )
    venues = sketches.select(
        F.lit(0).alias("group"),
        venue.alias("member"),
        F.lit(sketches.count()).alias("size"),
    )
    shared_users = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a.people", "b.people")),
        "a.users",
        "b.users",
    )
    pairs = pairs_within_groups(venues, _SKETCHES_PER_PART)
    estimates = pairs.select(
        "a.empreendimento", "b.empreendimento", "a.users", "b.users", shared_users
    )
    return estimates.toDF("venue_a", "venue_b", "users_a", "users_b", "shared_users")


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate purchase amount quantiles per venue and year, to check whether the amount bands still fit."""
    receipts, registry = read_tables(spark, source, RECEIPTS, REGISTRY)
    purchases = deduplicate_purchases(
        receipts, registry, ["valor", "empreendimento"]
    ).where(F.col("valor").isNotNull())
    yearly = purchases.groupBy("empreendimento", F.year("data").alias("year")).agg(
        F.count("*").alias("purchases"),
        F.percentile_approx("valor", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return yearly.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def approx_heavy_users(
    spark: SparkSession, source: Source, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters (walk-in, kiosk and placeholder users) with at least ``1 / one_in`` of all activity rows.

    Aggregating by source id before the join is cheaper than joining every row to build a sketch, so the
    counts are exact.
    """
    receipts, wifi_log, registry = read_tables(
        spark, source, RECEIPTS, WIFI_SESSIONS, REGISTRY
    )
    counts_by_id = (
        receipts.select("id")
        .union(with_wifi_source_id(wifi_log).select("id"))
        .groupBy("id")
        .count()
    )
    counts_by_user = (
        counts_by_id.join(registry, "id")
        .rollup("userid")
        .agg(F.sum("count").alias("row_count"))
    )
    # At most ``one_in`` users can qualify, so the top rows include them all plus the grand total (null userid).
    top_rows = counts_by_user.orderBy(F.desc("row_count"), "userid").limit(one_in + 1)
    summary = top_rows.agg(
        F.max("row_count").alias("total_rows"),
        F.collect_list(F.struct("*")).alias("users"),
    )
    users = summary.select(F.inline("users"), "total_rows")
    return users.where(
        F.col("userid").isNotNull()
        & (F.col("row_count") * one_in >= F.col("total_rows"))
    )
