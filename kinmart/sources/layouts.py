"""Partitioning and bucketing layouts for stored tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITION_COLUMN = "stored_partition"


@dataclass(frozen=True)
class Layout:
    """Partitioning or bucketing spec for a single ``column``. The default is neither.

    ``rule`` is a SQL expression for a row's partition number, with ``{0}`` as the column placeholder. ``buckets`` is
    the bucket count. ``gathers`` repartitions rows by partition before writing, to produce fewer files. A large write
    to few partitions can skip this shuffle, but small writes are always repartitioned.
    """

    column: str | None = None
    rule: str | None = None
    buckets: int | None = None
    gathers: bool = True

    def partition(self, value_sql: str | None = None) -> Column:
        """Return the partition number of each row, or of ``value_sql`` if given. A null result maps to partition 0."""
        return F.coalesce(
            F.expr(self.rule.format(value_sql or self.column)).cast("long"), F.lit(0)
        )


def partition_by_year(time_column: str, gathers: bool = True) -> Layout:
    """Return a layout with one partition per year, such as 2024."""
    return Layout(time_column, "year({0})", gathers=gathers)


def partition_by_month(time_column: str) -> Layout:
    """Return a layout with one partition per month, such as 202405."""
    return Layout(time_column, "year({0}) * 100 + month({0})")


def partition_by_key_range(key: str, num_partitions: int) -> Layout:
    """Return a layout that hashes a string key without its last four characters.

    Keys with the same prefix are co-located, so sequential ids touch few partitions.
    """
    return Layout(
        key, f"pmod(xxhash64(left({{0}}, length({{0}}) - 4)), {num_partitions})"
    )


def partition_by_hash(key: str, num_partitions: int) -> Layout:
    """Return a layout that matches Spark's hash partitioning for a shuffle by ``key`` into ``num_partitions``."""
    return Layout(key, f"pmod(hash({{0}}), {num_partitions})")


def bucket_by_key(key: str, num_buckets: int) -> Layout:
    """Return a bucketed layout for a table frequently joined on ``key``. The table stays unbucketed while small."""
    return Layout(key, buckets=num_buckets)
