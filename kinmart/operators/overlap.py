"""Category co-occurrence: the number of users shared by each pair of categories."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import materialize

PART_SIZE = 128


class Baskets(NamedTuple):
    """Each user's set of categories, split by basket size.

    ``small`` has one row per distinct small ``basket``, with its user count in ``users``. A user with a larger basket,
    such as the walk-in account, is a ``group`` in ``large``, with one row per ``member`` and the basket's ``size``.
    """

    small: DataFrame
    large: DataFrame

    def users(self) -> Column:
        """Return the number of users with at least one category, as a scalar subquery."""
        large_basket_users = self.large.select("group").distinct().select(F.lit(1))
        return (
            self.small.select("users")
            .union(large_basket_users)
            .agg(F.sum("users"))
            .scalar()
        )


def build_baskets(df: DataFrame, category: str, part_size: int = PART_SIZE) -> Baskets:
    """Collect the distinct non-null ``category`` values per ``userid``, with at most ``part_size`` values per row."""
    members = df.select(
        F.struct("userid").alias("group"), F.col(category).alias("member")
    ).dropna()
    members = materialize_if_large(members.distinct())
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    joined_df = lookup(
        members, materialize(sizes.where(F.col("size") > part_size)), ["group"], "left"
    )
    basket = F.sort_array(F.collect_list("member")).alias("basket")
    user_baskets = joined_df.where(F.isnull("size")).groupBy("group").agg(basket)
    small_baskets = user_baskets.groupBy("basket").agg(F.count("*").alias("users"))
    return Baskets(
        materialize(small_baskets), materialize(joined_df.where(F.isnotnull("size")))
    )


def pairs_within_groups(members: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Generate all ``member`` pairs ``(a, b)`` with ``a < b`` within each ``group``, given the group's ``size``.

    Intended for reports that need every pair. Each group is hashed into buckets of about ``part_size`` members, and
    each pair of buckets (a tile) is a separate join key, so no row or task holds a whole group.
    """
    num_buckets = F.ceil(F.col("size") / part_size)
    # Make this non-nullable like the exploded indices, or the join would cast its keys and shuffle again.
    bucket = F.coalesce(F.pmod(F.xxhash64("member"), num_buckets), F.lit(0))
    tile = F.struct("group", "row", "column").alias("tile")

    def build_join_side(name: str, row: Column, column: Column) -> DataFrame:
        tiled_df = members.select(
            "group",
            F.col("member").alias(name),
            row.alias("row"),
            column.alias("column"),
        )
        # Repartition explicitly: tiles are small but expensive, so adaptive execution would use too few tasks.
        return tiled_df.select(tile, name).repartition(
            get_shuffle_partitions(members.sparkSession), "tile"
        )

    left_df = build_join_side(
        "one", bucket, F.explode(F.sequence(bucket, num_buckets - 1))
    )
    right_df = build_join_side("other", F.explode(F.sequence(F.lit(0), bucket)), bucket)
    is_canonical_pair = (F.col("tile.row") < F.col("tile.column")) | (
        F.col("one") < F.col("other")
    )
    pairs = left_df.join(right_df.hint("merge"), "tile").where(is_canonical_pair)
    return pairs.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )


def count_shared_users(
    baskets: Baskets, at_least: int = 1, part_size: int = PART_SIZE
) -> DataFrame:
    """Return category pairs ``(a, b)``, where ``a < b``, with the user counts ``shared``, ``users_a`` and ``users_b``.

    Each task partially aggregates its small baskets, or its tiles of large baskets, by category pair, so only
    the counts are shuffled.
    """
    exploded = baskets.small.withColumn("a", F.explode("basket"))
    category_users = exploded.select("a", "users").union(
        baskets.large.select("member", F.lit(1))
    )
    totals = category_users.groupBy("a").agg(F.sum("users").alias("users_a"))
    pairs = exploded.select("a", F.explode("basket").alias("b"), "users").where(
        F.col("a") < F.col("b")
    )
    pairs = pairs.union(
        pairs_within_groups(baskets.large, part_size).withColumn("users", F.lit(1))
    )
    pair_counts = pairs.groupBy("a", "b").agg(F.sum("users").alias("shared"))
    return (
        pair_counts.where(F.col("shared") >= at_least)
        .join(totals, "a")
        .join(totals.toDF("b", "users_b"), "b")
    )
