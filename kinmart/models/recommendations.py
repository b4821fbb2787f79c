"""Brand recommendations based on users' declared interests.

A user's *anchor* is the most popular brand they like. A candidate brand is scored by its co-occurrence with that
anchor: the number of users who like one of the two and have the other as their anchor. A popularity prior is added,
which also ranks the remaining brands. Every step is linear in the number of likes, even if a user likes every brand.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmart.functions.text import normalize_name
from kinmart.models.training import is_holdout
from kinmart.operators.identity import with_userid
from kinmart.operators.ordered import OrderedGroups, exclusive_running_sum
from kinmart.operators.rows import union_all
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.session import get_shuffle_partitions
from kinmart.sources.schemas import INTERESTS, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_tables

# Weight of the popularity prior, as a pseudo-count of likes.
PRIOR_LIKES = 50
# Sentinel anchor for the global popularity ranking. Brand names are never empty, so it cannot collide.
_GLOBAL_ANCHOR = ""
_PLACES_PER_ROW = 10_000


def recommend_brands(
    spark: SparkSession, source: Source, count: int = 5, hold_out: bool = True
) -> DataFrame:
    """Return the top ``count`` brands that each user has not already liked, with ``rank`` and ``score``.

    If ``hold_out`` is set, a fixed fraction of the likes is withheld so that recall can be measured.
    """
    interests, registry = read_tables(spark, source, INTERESTS, REGISTRY)
    declared_brands = interests.select(
        "id", normalize_name(F.col("marca")).alias("brand")
    )
    likes = materialize(
        with_userid(declared_brands, registry).select("userid", "brand").distinct()
    ).dropna()
    return recommend(
        likes.where(~is_holdout(F.concat("userid", "brand"))) if hold_out else likes,
        count,
    )


def recommend(likes: DataFrame, count: int) -> DataFrame:
    """Compute recommendations from distinct (``userid``, ``brand``) pairs. ``likes`` is scanned several times."""
    total_likes = max(likes.count(), 1)
    priors = materialize_if_large(
        likes.groupBy("brand").agg(
            (F.count("*") * PRIOR_LIKES / total_likes).alias("prior")
        )
    )
    anchor = F.min_by("brand", F.struct(-F.col("prior"), "brand")).alias("anchor")
    users = materialize(
        lookup(likes, priors, ["brand"])
        .groupBy("userid")
        .agg(anchor, F.count("*").alias("likes"))
    )
    candidates = lookup(
        _candidate_rank_ranges(users, count),
        _rank_brands_by_anchor(likes, users, priors),
        ["anchor", "place"],
    )
    candidates_and_likes = union_all(
        [
            candidates.select("userid", "brand", "score"),
            likes.withColumn("declared", F.lit(True)),
        ]
    )
    scored_df = candidates_and_likes.groupBy("userid", "brand").agg(
        F.max("score").alias("score"), F.count("declared").alias("declared")
    )
    rank = F.row_number().over(
        Window.partitionBy("userid").orderBy(F.desc("score"), "brand")
    )
    ranked_df = scored_df.where(F.col("declared") == 0).select(
        "userid", rank.alias("rank"), "brand", "score"
    )
    return ranked_df.where(F.col("rank") <= count)


def _rank_brands_by_anchor(
    likes: DataFrame, users: DataFrame, priors: DataFrame
) -> DataFrame:
    """Rank brands by ``score``, both per ``anchor`` and globally. ``place`` is the zero-based rank."""
    non_anchor_likes = lookup(likes, users.drop("likes"), ["userid"]).where(
        F.col("brand") != F.col("anchor")
    )
    cooccurrences = non_anchor_likes.select(
        F.stack(F.lit(2), "anchor", "brand", "brand", "anchor").alias("anchor", "brand")
    )
    pair_counts = lookup(
        materialize_if_large(cooccurrences.groupBy("anchor", "brand").count()),
        priors,
        ["brand"],
    )
    scores = pair_counts.select(
        "anchor", "brand", (F.col("count") + F.col("prior")).alias("score")
    ).union(priors.select(F.lit(_GLOBAL_ANCHOR), "brand", "prior"))
    ordered_groups = OrderedGroups.of(
        materialize_if_large(scores), ["anchor"], [F.desc("score"), F.asc("brand")]
    )
    return materialize_if_large(
        ordered_groups.scan(place=exclusive_running_sum(F.lit(1))).rows()
    )


def _candidate_rank_ranges(users: DataFrame, count: int) -> DataFrame:
    """Generate the first ``likes + count`` ranks for each user, in both their anchor's ranking and the global one.

    This leaves enough candidates once already-liked brands are removed. Ranks are generated in chunks so that
    a user with very many likes is spread across several tasks.
    """
    max_rank = F.col("likes") + count - 1
    chunks = users.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_PLACES_PER_ROW)))
    )
    repartitioned_df = chunks.repartition(
        get_shuffle_partitions(users.sparkSession), "userid", "start"
    )
    ranks = F.sequence("start", F.least(F.col("start") + _PLACES_PER_ROW - 1, max_rank))
    anchor_chunks = repartitioned_df.withColumn(
        "anchor", F.explode(F.array("anchor", F.lit(_GLOBAL_ANCHOR)))
    )
    # Spark underestimates the size of the exploded rows and might broadcast them without the merge hint.
    return anchor_chunks.select(
        "userid", "anchor", F.explode(ranks).alias("place")
    ).hint("merge")
