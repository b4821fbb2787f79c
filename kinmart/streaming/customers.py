"""Streaming jobs that register customers and track their latest records and sign-ups.

The ``maintain`` functions start a job on live streams. The ``stream`` functions backfill it from a source's
tables, or resume a backfill in the same destination, and return the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinmart.operators.fill import with_contact_key
from kinmart.operators.identity import is_identifiable, latest_record_order, with_userid
from kinmart.operators.rows import union_all
from kinmart.operators.skew import materialize_if_large
from kinmart.plans.builders import is_recent
from kinmart.plans.refresh import get_new_registry_entries, apply_placeholder_policy
from kinmart.session import run_concurrently, get_shuffle_partitions
from kinmart.sources.layouts import partition_by_key_range
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import CUSTOMERS, REGISTRY, SIGNUPS
from kinmart.sources.staging import Source, empty_registry, open_staging
from kinmart.streaming.feeds import (
    Trigger,
    start_foreach_batch,
    upsert_first_per_key,
    replay_as_stream,
)

LATEST_RECORDS = "live_clientes"
LIVE_REGISTRY = "live_userid"
SIGNUP_TABLES = {
    "released": "live_cadastros",
    "waiting": "live_cadastros_waiting",
    "rejected": "live_cadastros_rejected",
}


def maintain_registry(
    records: DataFrame, mart: Mart, trigger: Trigger = None
) -> StreamingQuery:
    """Append each new source id to the mart's registry in the first micro-batch that identifies it.

    Each record is identified from its own values only. Existing entries are never modified, so reprocessing
    a batch is idempotent.
    """
    registry = mart.table(
        REGISTRY, partition_by_key_range("id", get_shuffle_partitions(mart.spark))
    )
    registry.arrange()

    def register_new_ids(batch_df: DataFrame, label: str) -> None:
        existing_df = registry.read(default=empty_registry(mart.spark), near=batch_df)
        registry.append(
            get_new_registry_entries(
                with_contact_key(apply_placeholder_policy(batch_df, mart)),
                existing_df,
                mart,
            ),
            label,
        )

    return start_foreach_batch(
        records, mart, "registry", register_new_ids, [registry], trigger
    )


def stream_assign_user_ids(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Stream all customer records and return the registry. ``is_new`` flags ids missing from the source registry."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    mart.adopt(staging, [REGISTRY])
    maintain_registry(
        replay_as_stream(staging, CUSTOMERS, mart), mart
    ).awaitTermination()
    existing_ids_df = staging[REGISTRY].select("id", F.lit(False).alias("is_new"))
    return (
        mart.table(REGISTRY)
        .read()
        .join(existing_ids_df, "id", "left")
        .fillna({"is_new": True})
    )


def maintain_latest_records(
    records: DataFrame, registry: DataFrame, mart: Mart, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert the latest record for each registered user. A late-arriving older record never overwrites it."""
    table = mart.keyed_table(
        LATEST_RECORDS,
        "userid",
        layout=partition_by_key_range("userid", get_shuffle_partitions(mart.spark)),
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        eligible_df = with_userid(
            batch_df.where(is_identifiable() & is_recent()), registry
        )
        upsert_first_per_key(
            table,
            eligible_df.select("userid", *batch_df.columns),
            latest_record_order(),
            label,
        )

    return start_foreach_batch(
        records, mart, "latest_records", upsert_batch, [table], trigger
    )


def stream_latest_customers(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Stream all customer records and return each user's latest raw record that passes the recency filter."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    maintain_latest_records(
        replay_as_stream(staging, CUSTOMERS, mart), staging[REGISTRY], mart
    ).awaitTermination()
    return mart.keyed_table(LATEST_RECORDS, "userid").read()


def maintain_signups(
    signups: DataFrame, registry_entries: DataFrame, mart: Mart, trigger: Trigger = None
) -> StreamingQuery:
    """Append each sign-up to the fact table once its id has arrived on the ``registry_entries`` stream.

    Unmatched sign-ups are buffered in a separate table with no expiry. Those with a null id are rejected immediately.
    """
    layout = partition_by_key_range("id", get_shuffle_partitions(mart.spark))
    registry, waiting = (
        mart.table(name, layout) for name in (LIVE_REGISTRY, SIGNUP_TABLES["waiting"])
    )
    released, rejected = (
        mart.table(SIGNUP_TABLES[status]) for status in ("released", "rejected")
    )

    def route_signups(batch_df: DataFrame, label: str) -> None:
        has_userid = F.col("userid").isNotNull()
        has_id = F.col("id").isNotNull()
        new_ids_df = batch_df.where(has_userid).select("id", "userid")
        new_signups_df = batch_df.where(~has_userid).drop("userid")
        registry.append(new_ids_df, label)
        candidates_df = waiting.read(
            default=new_signups_df.limit(0), near=batch_df
        ).unionByName(new_signups_df.where(has_id))
        joined_df = materialize_if_large(
            with_userid(
                candidates_df, registry.read(near=candidates_df), keep_unresolved=True
            )
        )
        dfs_by_table = {
            released: joined_df.where(has_userid),
            rejected: new_signups_df.where(~has_id),
        }
        run_concurrently(
            mart.spark,
            lambda table: table.append(dfs_by_table[table], label),
            dfs_by_table,
        )
        # Update the waiting table last, so that a retried batch sees the same waiting rows as the first attempt.
        waiting.update(
            lambda _: joined_df.where(~has_userid).drop("userid"), batch_df, label
        )

    tables = [registry, released, waiting, rejected]
    return start_foreach_batch(
        union_all([signups, registry_entries]),
        mart,
        "signups",
        route_signups,
        tables,
        trigger,
    )


def read_signups_with_status(mart: Mart) -> DataFrame:
    """Return every ingested sign-up with its ``status`` and, if released, its ``userid``."""
    return union_all(
        mart.table(name).read().withColumn("status", F.lit(status))
        for status, name in SIGNUP_TABLES.items()
    )


def stream_waiting_signups(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Stream all sign-ups and registry entries, then return each sign-up with its resulting status."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    streams = run_concurrently(
        spark, lambda table: replay_as_stream(staging, table, mart), [SIGNUPS, REGISTRY]
    )
    maintain_signups(streams[SIGNUPS], streams[REGISTRY], mart).awaitTermination()
    return read_signups_with_status(mart)
