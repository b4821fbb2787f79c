"""Generic DataFrame helpers for sorting, deduplication, unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ascending(*columns: str) -> list[Column]:
    """Return sort keys in the project's standard order: ascending, nulls last (Spark defaults to nulls first)."""
    return [F.asc_nulls_last(column) for column in columns]


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``. Null keys form their own group.

    Spark optimises this pattern into a window group limit before and after the shuffle, so a hot key shuffles
    only one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join on shared column names. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` are not in ``right``. With ``null_safe``, null keys match each other.

    Implemented as a left join, because Spark would push an anti join down below the joins that filter ``left``.
    """
    flagged = right.select(*keys, F.lit(True).alias("_found"))
    return (
        join_on(left, flagged, keys, "left", null_safe)
        .where(F.isnull("_found"))
        .drop("_found")
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literal rows that has size statistics and needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
