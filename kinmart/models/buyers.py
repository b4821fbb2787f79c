"""Customer segmentation and repeat-purchase prediction from purchase history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.times import days_until, timestamp_ntz_literal
from kinmart.models.training import (
    feature_vector,
    is_holdout,
    with_predicted_probability,
)
from kinmart.plans.builders import deduplicate_purchases
from kinmart.plans.defaults import AS_OF, SEED
from kinmart.plans.marketing import buyer_metrics
from kinmart.sources.schemas import RECEIPTS, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_tables

LOOKBACK_DAYS = (90, 180, 365, 730)


def customer_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM) with a k-means ``segment``; 0 has the lowest spend.

    Features are log-transformed and standardized so that a few large buyers don't dominate the clustering.
    """
    buyers = materialize(
        buyer_metrics(*read_tables(spark, source, RECEIPTS, REGISTRY), as_of)
    )
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in ("recency_days", "frequency", "spend")
    ]
    n_buyers, *stats = buyers.agg(
        F.count("*"),
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    if n_buyers == 0:
        return buyers.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = buyers.select("*", feature_vector(*scaled_features))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )


def predict_returning_buyers(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 7, 1),
    until: date = AS_OF,
) -> DataFrame:
    """Return the repeat-purchase label and predicted probability for each buyer with a purchase before ``cutoff``.

    The label is whether they bought again in ``[cutoff, until)``. To avoid leakage, features use only purchases
    before the cutoff, and ``held_out`` buyers are excluded from training.
    """
    receipts, registry = read_tables(spark, source, RECEIPTS, REGISTRY)
    before_cutoff = F.col("data") < timestamp_ntz_literal(cutoff)
    age_days = F.when(before_cutoff, days_until(F.col("data"), cutoff))
    history_features = [
        F.min(age_days),
        F.max(age_days),
        F.avg(age_days),
        F.count(age_days),
        *(F.count_if(age_days <= days) for days in LOOKBACK_DAYS),
    ]
    buyers = (
        deduplicate_purchases(receipts, registry, [])
        .groupBy("userid")
        .agg(
            F.bool_or(before_cutoff).alias("has_history"),
            F.bool_or(
                ~before_cutoff & (F.col("data") < timestamp_ntz_literal(until))
            ).alias("returned"),
            is_holdout(F.col("userid")).alias("held_out"),
            feature_vector(*map(F.log1p, history_features)),
        )
    )
    return with_predicted_probability(
        materialize(buyers.where("has_history").drop("has_history")),
        F.col("returned"),
        "p_return",
    )
