"""Skew-tolerant joins that generate candidate pairs from rows sharing a blocking key.

Sampling is only used to choose and balance the plan. It never causes a pair that shares a key to be missed.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.skew import lookup
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import materialize

# Target maximum number of rows per join key on each side.
TILE_ROWS = 1_024
# Inputs that fit in this many tiles need no skew handling, even if every row is in the same block.
_HOT_BLOCK_MIN_TILES = 8
# Expected number of sampled rows per full tile when estimating block sizes.
_MIN_SAMPLE_HITS = 32
_MEMBERS_PER_TASK = 2_000
# Generating and shuffling one key costs about as much as comparing this many candidate pairs in the join.
_MAX_CANDIDATES_PER_KEY = 40


class Members(NamedTuple):
    """One side of a blocked join and its row count. The first column must uniquely identify each row."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Members":
        """Count the rows of ``df`` and wrap it as a join input."""
        return cls(df, df.count())

    def spread(self) -> DataFrame:
        """Repartition by row count, since byte size underestimates the work of generating blocking keys."""
        n_partitions = min(
            get_shuffle_partitions(self.rows.sparkSession),
            self.size // _MEMBERS_PER_TASK,
        )
        return (
            self.rows.repartition(n_partitions, self.rows.columns[0])
            if n_partitions > 1
            else self.rows
        )


class BlockingScheme(NamedTuple):
    """Functions that expand each side of the join into rows with a ``block`` key."""

    left: Callable[[DataFrame], DataFrame]
    right: Callable[[DataFrame], DataFrame]


def choose_blocking_scheme(
    left: Members, right: Members, schemes: Iterable[BlockingScheme]
) -> BlockingScheme:
    """Return the first scheme with an acceptable ratio of candidate pairs to generated keys.

    ``schemes`` must be ordered from coarsest to finest. Falls back to the last one if none qualifies.
    """
    for scheme in schemes:
        if min(left.size, right.size) <= _HOT_BLOCK_MIN_TILES * TILE_ROWS:
            break
        block_sizes = _estimate_block_sizes(
            left, right, scheme, _MIN_SAMPLE_HITS / TILE_ROWS
        )
        excess_pairs = F.col("left") * F.col("right") - _MAX_CANDIDATES_PER_KEY * (
            F.col("left") + F.col("right")
        )
        if (block_sizes.agg(F.sum(excess_pairs)).first()[0] or 0) <= 0:
            break
    return scheme


def join_blocks(
    left: Members,
    right: Members,
    scheme: BlockingScheme,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all pairs of left and right rows that share a ``block`` and satisfy ``condition``.

    Blocks are expected to be small. Skewed blocks are salted rather than truncated or skipped: each is split
    into a grid of tiles with their own join keys, and every pair lands in exactly one tile.
    """
    grids = _plan_tile_grids(left, right, scheme, tile_rows)
    return _tiled_join(
        scheme.left(left.spread()), scheme.right(right.spread()), grids, condition
    )


def join_on_block_keys(
    left: DataFrame, right: DataFrame, condition: Column, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Like :func:`join_blocks`, for materialized inputs that already have a ``block`` column."""
    identity_scheme = BlockingScheme(lambda df: df, lambda df: df)
    return _tiled_join(
        left,
        right,
        _plan_tile_grids(
            Members.of(left), Members.of(right), identity_scheme, tile_rows
        ),
        condition,
    )


def _plan_tile_grids(
    left: Members, right: Members, scheme: BlockingScheme, tile_rows: int
) -> DataFrame | None:
    """Return the tile grid dimensions for each skewed ``block``, or None if no block is skewed."""
    if max(left.size, right.size) <= _HOT_BLOCK_MIN_TILES * tile_rows:
        return None
    block_sizes = _estimate_block_sizes(
        left, right, scheme, min(1.0, _MIN_SAMPLE_HITS / tile_rows)
    )
    grid_rows, grid_cols = (
        F.greatest(F.ceil(F.col(side) / tile_rows), F.lit(1))
        for side in ("left", "right")
    )
    grids = block_sizes.where(grid_rows * grid_cols > 1).select(
        "block", grid_rows.alias("_row"), grid_cols.alias("_column")
    )
    return None if grids.isEmpty() else materialize(grids)


def _tiled_join(
    left: DataFrame, right: DataFrame, grids: DataFrame | None, condition: Column
) -> DataFrame:
    join_keys = ["block"]
    if grids is not None:
        left = _assign_tiles(left, grids, own="_row", other="_column")
        right = _assign_tiles(right, grids, own="_column", other="_row")
        join_keys += ["_row", "_column"]
    # Force a sort-merge join: Spark underestimates the size of the expanded inputs and might broadcast one.
    return left.join(right.hint("merge"), join_keys).where(condition).drop(*join_keys)


def repartition_pairs(pairs: DataFrame, n_members: int, *keys: str) -> DataFrame:
    """Repartition candidate pairs by ``keys``, using a fixed partition count derived from ``n_members``.

    Pairs are small but expensive to verify, so AQE, which sizes partitions by bytes, would use too few.
    """
    spark = pairs.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_members // _MEMBERS_PER_TASK
    )
    return pairs.repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *keys
    )


def _estimate_block_sizes(
    left: Members, right: Members, scheme: BlockingScheme, fraction: float
) -> DataFrame:
    """Estimate the ``left`` and ``right`` row counts per ``block`` by sampling a ``fraction`` of each input."""
    left_sample = scheme.left(left.rows.sample(fraction, seed=1)).select(
        "block", F.lit("left").alias("side")
    )
    right_sample = scheme.right(right.rows.sample(fraction, seed=2**20)).select(
        "block", F.lit("right").alias("side")
    )
    estimates = [
        (F.count_if(F.col("side") == side) / fraction).alias(side)
        for side in ("left", "right")
    ]
    return left_sample.unionByName(right_sample).groupBy("block").agg(*estimates)


def _assign_tiles(df: DataFrame, grids: DataFrame, own: str, other: str) -> DataFrame:
    """Salt each row by hash on the ``own`` axis of the grid, and replicate it across the ``other`` axis."""
    with_grid_size = lookup(df, grids, ["block"], "left").fillna(1, [own, other])
    salted_df = with_grid_size.withColumn(
        own, F.pmod(F.xxhash64(*df.columns), F.col(own)) + 1
    )
    return salted_df.withColumn(other, F.explode(F.sequence(F.lit(1), F.col(other))))
