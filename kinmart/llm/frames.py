"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.operators.skew import hot_key_condition
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage so that downstream steps can recover from executor loss.

    The upstream shuffle files are never read again and can be as large as the corpus. The first call therefore enables
    shuffle cleanup for the rest of the session, which removes a query's shuffle files as soon as it finishes.
    """
    rows.sparkSession.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    return materialize(rows)


def row_key() -> Column:
    """Return a non-null document join key that distinguishes rows with the same ``doc_id`` but different ``text``."""
    return F.struct(F.xxhash64("doc_id").alias("high"), F.xxhash64("text").alias("low"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as a struct column, and return the DataFrame and that column's name.

    ``results`` must have at most one row per :func:`row_key`, stored in ``key``. The struct is null for unmatched
    documents.
    """
    name = unique_column_name(docs, "findings")
    return (
        docs.join(
            results.select(F.struct("*").alias(name)),
            row_key() == F.col(name)["key"],
            "left",
        ),
        name,
    )


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to every row in a single shuffle. ``rows`` should be cheap to read.

    Rows with hot keys bypass the shuffle and are broadcast-joined to their aggregates instead. The broadcast holds at
    most two rows per partition.
    """
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    is_hot = hot_key_condition(rows, [key])
    if is_hot is None:
        return rows.withColumns(window_cols)
    hot_key_aggs = (
        rows.where(is_hot)
        .groupBy(key)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return (
        rows.where(~is_hot)
        .withColumns(window_cols)
        .unionByName(rows.join(F.broadcast(hot_key_aggs), key))
    )


def cluster_by_key(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, using all shuffle partitions even for small inputs."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key, *sort_cols)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1), so retried tasks draw the same sample."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )
