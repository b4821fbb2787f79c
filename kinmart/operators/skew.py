"""Hot key detection and skew-aware joins.

Customer data is full of placeholders: the walk-in account, the all-zero tax id, the kiosk's Wi-Fi login.
Any of them can account for a third of a table, and a plain shuffle would send all of those rows to one task.

The session config ``spark.kinmart.minHotRows`` sets the minimum row count for a key to be considered hot.
Raising it lowers the sampling fraction used to count keys; it does not affect results.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.rows import join_on
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_HOT_ROWS_CONF = "spark.kinmart.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000
# Spark reads a file of up to this size in a single task anyway, so skew detection isn't worthwhile.
SMALL_INPUT_BYTES = 4 * 1024 * 1024

# Expected sample count of the smallest hot key, which estimates its row count to within about 10%.
_MIN_SAMPLE_HITS = 100
# Salts hash to arbitrary partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether every source relation of ``rows`` is known to be small and within the broadcast threshold."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = min(SMALL_INPUT_BYTES, _broadcast_limit(rows))
    return all(
        _estimated_bytes(leaves.apply(i)) <= max_bytes for i in range(leaves.size())
    )


def needs_shuffle(rows: DataFrame, table: DataFrame) -> bool:
    """Return whether ``rows`` is large and ``table`` exceeds Spark's auto-broadcast join threshold."""
    if is_small(rows):
        return False
    return _estimated_bytes(
        table._jdf.queryExecution().optimizedPlan()
    ) > _broadcast_limit(table)


def align_key_types(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the ``keys`` of ``table`` to their types in ``rows``, so that equal keys have equal hashes."""
    source_types, target_types = (df.select(*keys).dtypes for df in (table, rows))
    casts = {
        key: F.col(key).cast(target_type)
        for (key, source_type), (_, target_type) in zip(source_types, target_types)
        if source_type != target_type
    }
    return table.withColumns(casts) if casts else table


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that repeated reads are cheap. Small inputs are returned unchanged.

    Hot key detection scans the input an extra time, so use this on inputs that require a shuffle to compute.
    """
    return rows if is_small(rows) else materialize(rows)


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition that matches rows with hot keys, or None if there are no hot keys.

    A key is hot if it alone would fill half of an average shuffle partition, so there are at most two per
    partition. Hot keys are detected in a sample of the key columns, and only their 64-bit hashes are collected.
    """
    if is_small(rows):
        return None
    min_rows = int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, _MIN_SAMPLE_HITS / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
    )
    frequent = sample_counts.where(F.col("count") >= min_rows * fraction)
    key_counts = dict(
        frequent.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect()
    )
    total = key_counts.pop(None, 0)
    hot_keys = [
        key for key, count in key_counts.items() if count * max_hot_keys >= total
    ]
    if not hot_keys:
        return None
    log.info(
        "%d hot values of %s hold %d%% of the rows",
        len(hot_keys),
        keys,
        100 * sum(map(key_counts.get, hot_keys)) / total,
    )
    return key_hash.isin(hot_keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. ``how`` must be inner or a left join type.

    If the table is too large to broadcast, rows with hot keys avoid the shuffle through a broadcast join
    against only their lookup rows, one per hot key. All other rows use a shuffle join.
    """
    is_hot = hot_key_condition(rows, keys) if needs_shuffle(rows, table) else None
    if is_hot is None:
        return join_on(rows, table, keys, how, null_safe)
    table = align_key_types(table, rows, keys)
    shuffle_joined = join_on(rows.where(~is_hot), table, keys, how, null_safe)
    broadcast_joined = join_on(
        rows.where(is_hot), F.broadcast(table.where(is_hot)), keys, how, null_safe
    )
    return shuffle_joined.unionByName(broadcast_joined)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``table`` with any number of rows per key, salting the hot keys.

    The number of table rows for a hot key is unbounded, so they can't be broadcast. Instead, its ``rows`` are spread
    over a few salts per shuffle partition and its table rows are replicated for each salt. Other keys are not salted.
    """
    is_hot = hot_key_condition(rows, keys) if needs_shuffle(rows, table) else None
    if is_hot is None:
        return join_on(rows, table, keys, how, null_safe)
    num_salts = F.when(
        is_hot, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Hashing the input partition ID spreads even exact duplicates, and keeps salts deterministic across task retries.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.struct("*"), F.spark_partition_id()), num_salts)
    )
    replicated = align_key_types(table, rows, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")
