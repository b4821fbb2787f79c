"""Reports on customers and their purchases, for marketing and leasing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmart.functions.bands import UNKNOWN, amount_band
from kinmart.functions.text import normalize_name
from kinmart.functions.times import (
    days_until,
    timestamp_ntz_literal,
    month_index,
    month_start,
    seconds_between,
)
from kinmart.operators.cleansing import UNKNOWN_GENDER
from kinmart.operators.identity import with_userid
from kinmart.operators.overlap import build_baskets, count_shared_users
from kinmart.operators.ranking import with_quantile_scores
from kinmart.operators.rows import union_all
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.operators.spellings import with_unified_names
from kinmart.plans.builders import (
    LEASE_KEY,
    rename_lease_columns,
    deduplicate_purchases,
    with_tenant,
)
from kinmart.plans.defaults import AS_OF, RECEIPTS_SINCE
from kinmart.plans.refresh import Refresh
from kinmart.sources.mart import (
    CUSTOMER_DIMENSION,
    INTEREST_TABLE,
    SIGNUP_FACT,
    TRANSACTION_FACT,
    WIFI_SESSION_FACT,
)
from kinmart.sources.schemas import INTERESTS, LEASES, RECEIPTS, REGISTRY, SIGNUPS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, open_staging, read_tables

ALL = "ALL"


def _total_spend() -> Column:
    return F.coalesce(F.sum("valor"), F.lit(0)).cast("double").alias("spend")


def _chain_by_lease(leases: DataFrame) -> DataFrame:
    """Return one chain per lease, taking the minimum name if the lease table lists several."""
    return (
        rename_lease_columns(leases)
        .groupBy(*LEASE_KEY)
        .agg(F.min("rede").alias("rede"))
    )


def buyer_metrics(
    receipts: DataFrame, registry: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and ``spend``."""
    return (
        deduplicate_purchases(receipts, registry, ["valor"])
        .groupBy("userid")
        .agg(
            days_until(F.max("data"), as_of).alias("recency_days"),
            F.count("*").alias("frequency"),
            _total_spend(),
        )
    )


def customer_360(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return one row per customer in the dimension, with sign-up, interest, spend and Wi-Fi metrics."""
    tables = [
        CUSTOMER_DIMENSION,
        TRANSACTION_FACT,
        INTEREST_TABLE,
        SIGNUP_FACT,
        WIFI_SESSION_FACT,
    ]
    refresh = Refresh(open_staging(spark, source), tables, as_of)
    purchases = deduplicate_purchases(
        refresh.staging[RECEIPTS], refresh.registry, ["valor"]
    )
    user_brands = (
        refresh.preview(INTEREST_TABLE).select("userid", "marca").dropna().distinct()
    )
    # One aggregation over all activity, instead of a join per table.
    activity = union_all(
        [
            refresh.preview(SIGNUP_FACT).select("userid", "cadastro"),
            user_brands.select("userid", F.lit(True).alias("brand")),
            purchases.select("userid", "data", "valor"),
            refresh.preview(WIFI_SESSION_FACT).select(
                "userid", "started", F.lit(True).alias("session")
            ),
        ]
    )
    metrics = activity.groupBy("userid").agg(
        F.min("cadastro").alias("first_signup"),
        F.count("brand").alias("brands"),
        F.count("data").alias("purchases"),
        _total_spend(),
        F.max("data").alias("last_purchase"),
        F.count("session").alias("wifi_sessions"),
        F.max("started").alias("last_wifi"),
    )
    customers = refresh.preview(CUSTOMER_DIMENSION).select(
        "userid", "genero", "faixa_etaria"
    )
    return customers.join(metrics, "userid", "left").fillna(0)


def brand_audience(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the customers interested in each brand, and those with a usable phone, by gender and age band."""
    refresh = Refresh(
        open_staging(spark, source), [CUSTOMER_DIMENSION, INTEREST_TABLE], as_of
    )
    unified = with_unified_names(
        refresh.staging[INTERESTS].select("id", "marca", "criado"), "marca", "criado"
    )
    valid_interests = materialize_if_large(
        unified.where(F.col("marca") != "").select("id", "marca")
    )
    user_brands = materialize_if_large(
        with_userid(valid_interests, refresh.registry)
        .select("userid", "marca")
        .distinct()
    )
    customers = refresh.preview(CUSTOMER_DIMENSION).select(
        "userid",
        "genero",
        "faixa_etaria",
        F.col("telefone").isNotNull().alias("has_phone"),
    )
    return (
        lookup(user_brands, materialize_if_large(customers), ["userid"])
        .groupBy("marca", "genero", "faixa_etaria")
        .agg(
            F.count("*").alias("users"),
            F.count_if("has_phone").alias("users_with_phone"),
        )
    )


def spend_by_segment(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate purchases, buyers and spend by gender, age band and amount band, labeling subtotals ``ALL``."""
    refresh = Refresh(
        open_staging(spark, source), [CUSTOMER_DIMENSION, TRANSACTION_FACT], as_of
    )
    purchases = deduplicate_purchases(
        refresh.staging[RECEIPTS], refresh.registry, ["valor"]
    )
    banded = purchases.withColumn(
        "faixa_valor", F.explode(F.array(amount_band(F.col("valor")), F.lit(ALL)))
    )
    # A buyer has one gender and one age band, so buyer counts are additive from here on.
    per_buyer = banded.groupBy("userid", "faixa_valor").agg(
        F.count("*").alias("purchases"), _total_spend()
    )
    customers = refresh.preview(CUSTOMER_DIMENSION).select(
        "userid", "genero", "faixa_etaria"
    )
    segmented = per_buyer.join(customers, "userid", "left").fillna(
        {"genero": UNKNOWN_GENDER, "faixa_etaria": UNKNOWN}
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("purchases", "buyers", "spend")]
    segment_cols = ("genero", "faixa_etaria", "faixa_valor")
    segment_totals = (
        segmented.withColumn("buyers", F.lit(1)).groupBy(*segment_cols).agg(*sum_aggs)
    )
    for name in ("genero", "faixa_etaria"):
        segment_totals = segment_totals.withColumn(
            name, F.explode(F.array(name, F.lit(ALL)))
        )
    return segment_totals.groupBy(*segment_cols).agg(*sum_aggs)


def chain_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each chain's sales by venue and month, with the spend for the same month a year earlier."""
    receipts, leases, registry = read_tables(spark, source, RECEIPTS, LEASES, REGISTRY)
    purchases = with_tenant(
        deduplicate_purchases(receipts, registry, ["valor", *LEASE_KEY]),
        _chain_by_lease(leases),
    )
    monthly = purchases.groupBy(
        "empreendimento", "rede", month_start(F.col("data")).alias("month")
    ).agg(
        F.count("*").alias("purchases"),
        F.count_distinct("userid").alias("buyers"),
        _total_spend(),
    )
    # A window partition holds one row per calendar month.
    month_window = Window.partitionBy("empreendimento", "rede").orderBy(
        month_index(F.col("month"))
    )
    return monthly.withColumn(
        "spend_year_before", F.max("spend").over(month_window.rangeBetween(-12, -12))
    )


def campaign_results(
    spark: SparkSession, source: Source, return_within: timedelta = timedelta(days=90)
) -> DataFrame:
    """Report each campaign's sales, first-time buyers, and buyers who purchased again afterwards.

    Purchases are bucketed into periods of length ``return_within``. A buyer counts as returned if they buy later in
    the same period, or early enough in the next, so only each period's first and last purchase are needed.
    """
    receipts, registry = read_tables(spark, source, RECEIPTS, REGISTRY)
    period = F.floor(
        seconds_between(timestamp_ntz_literal(RECEIPTS_SINCE), F.col("data"))
        / int(return_within.total_seconds())
    )
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    period_stats = materialize(
        deduplicate_purchases(receipts, registry, ["valor", "campanhaid"])
        .groupBy("userid", "campanhaid", period.cast("long").alias("period"))
        .agg(
            F.min("data").alias("first"),
            F.max("data").alias("last"),
            F.count("*").alias("purchases"),
            _total_spend(),
        )
    )
    purchase_history = (
        period_stats.groupBy("userid", "period")
        .agg(*time_range_aggs)
        .groupBy("userid")
        .agg(
            F.min("first").alias("first_ever"),
            F.map_from_entries(
                F.collect_list(F.struct("period", F.struct("first", "last")))
            ).alias("calendar"),
        )
    )
    sum_aggs = [F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend")]
    by_user_campaign = period_stats.where(F.col("campanhaid").isNotNull()).groupBy(
        "userid", "campanhaid"
    )
    buyers = materialize_if_large(
        by_user_campaign.agg(
            *time_range_aggs, *sum_aggs, F.max("period").alias("period")
        )
    )
    same_period, next_period = (
        F.col("calendar")[F.col("period") + offset] for offset in (0, 1)
    )
    has_returned = (same_period["last"] > F.col("last")) | (
        next_period["first"] <= F.col("last") + F.lit(return_within)
    )
    results = (
        lookup(buyers, purchase_history, ["userid"])
        .groupBy("campanhaid")
        .agg(
            *sum_aggs,
            F.count("*").alias("buyers"),
            F.count_if(F.col("first") == F.col("first_ever")).alias("new_buyers"),
            F.count_if(has_returned).alias("returned_buyers"),
        )
    )
    return results.select(
        "campanhaid", "purchases", "buyers", "spend", "new_buyers", "returned_buyers"
    )


def rfm_scores(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute each buyer's recency, frequency and spend, with an exact quintile score (1 to 5) for each."""
    metrics = buyer_metrics(*read_tables(spark, source, RECEIPTS, REGISTRY), as_of)
    # The inner round removes floating-point error, which would make half-cent rounding depend on summation order.
    buyers = materialize(metrics.withColumn("spend", F.round(F.round("spend", 6), 2)))
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    return with_quantile_scores(buyers, rank_exprs, grades=5)


def signup_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Group users into cohorts by first sign-up month, and compute the share who buy in each month from then on."""
    signups, receipts, registry = read_tables(
        spark, source, SIGNUPS, RECEIPTS, REGISTRY
    )
    dated_signups = with_userid(
        signups.select("id", "cadastro").where(F.col("cadastro").isNotNull()), registry
    )
    cohorts = materialize_if_large(
        dated_signups.groupBy("userid").agg(
            month_start(F.min("cadastro")).alias("cohort")
        )
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    # Deduplicate to one row per buyer and month, so that frequent buyers don't skew the join.
    active_months = (
        deduplicate_purchases(receipts, registry, [])
        .select("userid", month_index(F.col("data")).alias("month"))
        .distinct()
    )
    months_since = F.col("month") - month_index(F.col("cohort"))
    buyers = (
        active_months.join(cohorts, "userid")
        .where(months_since >= 0)
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(F.count("*").alias("buyers"))
    )
    return buyers.join(cohort_sizes, "cohort").withColumn(
        "share", F.col("buyers") / F.col("cohort_size")
    )


def interest_to_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """For each tenant chain, count the users who declared an interest in it, bought from it, and did both."""
    interests, receipts, leases, registry = read_tables(
        spark, source, INTERESTS, RECEIPTS, LEASES, REGISTRY
    )
    chain = normalize_name(F.col("rede")).alias("chain")
    purchases = with_tenant(
        deduplicate_purchases(receipts, registry, LEASE_KEY),
        _chain_by_lease(leases).select(*LEASE_KEY, chain),
    )
    user_interests = with_userid(
        interests.select("id", normalize_name(F.col("marca")).alias("chain")), registry
    )
    flagged = union_all(
        [
            user_interests.select("chain", "userid", F.lit(True).alias("likes")),
            purchases.select("chain", "userid", F.lit(True).alias("buys")),
            leases.select(chain, F.lit(True).alias("is_tenant")),
        ]
    )
    user_flags = flagged.groupBy("chain", "userid").agg(
        *(F.max(flag).alias(flag) for flag in ("likes", "buys", "is_tenant"))
    )
    chain_counts = user_flags.groupBy("chain").agg(
        F.count_if("likes").alias("interested"),
        F.count_if("buys").alias("buyers"),
        F.count_if(F.col("likes") & F.col("buys")).alias("interested_buyers"),
        F.max(F.col("is_tenant") & F.col("chain").isNotNull()).alias("is_tenant"),
    )
    return chain_counts.where("is_tenant").drop("is_tenant")


def chain_affinity(
    spark: SparkSession, source: Source, min_shared: int = 5
) -> DataFrame:
    """Return pairs of chains with shared buyers, and their ``lift``: the ratio of observed to expected overlap."""
    receipts, leases, registry = read_tables(spark, source, RECEIPTS, LEASES, REGISTRY)
    baskets = build_baskets(
        with_tenant(
            deduplicate_purchases(receipts, registry, LEASE_KEY),
            _chain_by_lease(leases),
        ),
        "rede",
    )
    total_buyers = baskets.users().cast("double")
    return count_shared_users(baskets, min_shared).select(
        F.col("a").alias("rede_a"),
        F.col("b").alias("rede_b"),
        F.col("shared").alias("shared_buyers"),
        F.col("users_a").alias("buyers_a"),
        F.col("users_b").alias("buyers_b"),
        (
            F.col("shared")
            * total_buyers
            / (F.col("users_a").cast("double") * F.col("users_b"))
        ).alias("lift"),
    )
