"""Assign person ids to source records and re-key other tables by person id.

The registry maps ``id`` to ``userid``, with one row per source id. Entries are immutable, even if the record
later gains a stronger identifier, so the registry is persistent state and cannot be recomputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.ids import candidate_userid, wifi_source_id
from kinmart.operators.bloom import BloomFilter, screened_lookup
from kinmart.operators.fill import ATTRIBUTES
from kinmart.operators.rows import ascending, keep_first_per_key


def is_identifiable() -> Column:
    """Check whether a customer record has an e-mail address or a tax id."""
    return F.col("email").isNotNull() | F.col("cpf").isNotNull()


def latest_record_order() -> list[Column]:
    """Return the sort order for a person's records: latest first, null timestamps last, ties broken by value."""
    return [F.desc_nulls_last("atualizado"), *ascending("id", "cpf", *ATTRIBUTES)]


def build_candidate_entries(records: DataFrame) -> DataFrame:
    """Build registry entries as if no id were registered yet. ``records`` must include ``nomeemail``.

    Deduplicates by id, preferring records without a tax id, then those with a null timestamp, then the latest.
    """
    candidates = records.where(F.col("id").isNotNull() & is_identifiable()).select(
        "id",
        candidate_userid(F.col("cpf"), F.col("nomeemail"), F.col("id")).alias("userid"),
        F.col("cpf").isNotNull().alias("has_tax_id"),
        "atualizado",
    )
    order = [F.asc("has_tax_id"), F.desc_nulls_first("atualizado"), F.asc("userid")]
    return keep_first_per_key(candidates, ["id"], order).select("id", "userid")


def new_entries(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return entries for the ids in ``records`` that are not yet in ``registry``.

    Deduplicating by id first removes hot keys and lets the join reuse the same partitioning.
    """
    return build_candidate_entries(records).join(
        registry.select("id"), "id", "left_anti"
    )


def extend_registry(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``registry`` with the new entries from ``records`` appended."""
    return registry.select("id", "userid").unionByName(new_entries(records, registry))


def with_userid(
    df: DataFrame, registry: DataFrame, keep_unresolved: bool = False
) -> DataFrame:
    """Add the ``userid`` registered for ``id``. Unmatched rows are dropped unless ``keep_unresolved`` is set."""
    return screened_lookup(
        df,
        registry.select("id", "userid"),
        ["id"],
        "left" if keep_unresolved else "inner",
    )


def apply_redirects(
    df: DataFrame, redirects: DataFrame, column: str = "userid"
) -> DataFrame:
    """Replace each person id in ``column`` that matches a ``userid`` in ``redirects`` with its ``merged_userid``."""
    id_mapping = redirects.select(
        F.col("userid").alias(column), F.col("merged_userid").alias("_merged")
    )
    joined_df = screened_lookup(df, id_mapping, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_merged", column)).to(df.schema)


def erasure_tombstone(column: str, value: Column | None = None) -> Column:
    """Return the tombstone hash for an erased ``id`` or ``userid``, used to detect it if it is ingested again."""
    prefixed_value = F.concat(F.lit(f"{column}:"), column if value is None else value)
    return F.unhex(F.sha2(prefixed_value, 256)).alias("erasure_mark")


def _tombstone_for_column(df: DataFrame, column: str) -> Column:
    is_string = df.select(column).dtypes[0][1] == "string"
    return erasure_tombstone(
        column, None if is_string else wifi_source_id(F.col(column))
    )


def find_erased_values(
    df: DataFrame,
    tombstones: DataFrame,
    column: str,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return each value of ``column`` that has a tombstone, with its row ``count``.

    An optional ``bloom_filter`` built from ``tombstones`` drops nearly all other values before the shuffle.
    """
    values = df.select(column)
    tombstone = _tombstone_for_column(df, column)
    if bloom_filter is not None:
        # Use a generator so the hash is computed once. Spark would recompute a plain column at each use in the filter.
        values, _ = bloom_filter.split(
            values.select(
                column, F.explode(F.array(tombstone)).alias(*tombstones.columns)
            )
        )
    return (
        values.groupBy(column)
        .count()
        .select("*", tombstone)
        .join(tombstones.distinct(), tombstones.columns)
        .drop(*tombstones.columns)
    )


def drop_erased(df: DataFrame, tombstones: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` (``id`` or ``userid``) has a tombstone. Numeric ids are treated as Wi-Fi accounts."""
    hashed_df = df.select("*", _tombstone_for_column(df, column))
    return screened_lookup(hashed_df, tombstones, tombstones.columns, "left_anti").drop(
        *tombstones.columns
    )


def with_wifi_source_id(df: DataFrame) -> DataFrame:
    """Convert the Wi-Fi portal account number in ``id`` to a source id."""
    return df.withColumn("id", wifi_source_id(F.col("id")))


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each ``userid``, with all its columns."""
    return keep_first_per_key(records, ["userid"], latest_record_order())
