"""Hourly traffic and visit tables, updated incrementally from the Wi-Fi session stream.

Each job stores the distinct sessions it has seen for deduplication, since a duplicate may arrive arbitrarily late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinmart.functions.times import hour_start
from kinmart.operators.rows import join_on
from kinmart.operators.sessions import (
    PRESENCE_KEY,
    VISIT_GAP,
    sessions_to_visits,
    resolve_sessions,
    merge_visits,
)
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources import schemas
from kinmart.sources.layouts import partition_by_month, partition_by_year
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import REGISTRY, WIFI_SESSIONS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, open_staging
from kinmart.sources.tables import KeyedTable
from kinmart.streaming.feeds import Trigger, start_foreach_batch, replay_as_stream

HOUR_KEY = ("empreendimento", "hour_start")


def get_traffic_table(mart: Mart) -> KeyedTable:
    """Return the table of session and user counts per venue and hour."""
    return mart.keyed_table(
        "live_wifi_traffic", *HOUR_KEY, layout=partition_by_year("hour_start")
    )


def get_visit_table(mart: Mart) -> KeyedTable:
    """Return the table of visits per user and venue, partitioned by end month since old visits are not extended."""
    return mart.keyed_table(
        "live_wifi_visits",
        *PRESENCE_KEY,
        "visit_start",
        layout=partition_by_month("visit_end")
    )


def _filter_unseen_sessions(sessions_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    join_keys = schemas.columns(WIFI_SESSIONS)
    return join_on(
        sessions_df, seen_df.select(join_keys), join_keys, "left_anti", null_safe=True
    )


def maintain_traffic(
    log: DataFrame, registry: DataFrame, mart: Mart, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that recomputes traffic only for the hours in which each micro-batch's sessions started."""
    traffic_table = get_traffic_table(mart)
    seen_table = mart.table("live_wifi_traffic_sessions", partition_by_month("started"))

    def upsert_traffic(batch_df: DataFrame, batch_label: str) -> None:
        sessions_df = resolve_sessions(
            batch_df, registry, keep_unresolved=True
        ).distinct()
        incoming_df = materialize(
            sessions_df.withColumn("hour_start", hour_start(F.col("started")))
        )
        affected_hours_df = incoming_df.select(*HOUR_KEY).distinct()
        existing_df = materialize_if_large(
            lookup(
                seen_table.read(default=incoming_df.limit(0), near=incoming_df),
                affected_hours_df,
                HOUR_KEY,
                "left_semi",
            )
        )
        new_sessions_df = _filter_unseen_sessions(incoming_df, existing_df)
        hourly_counts_df = (
            existing_df.unionByName(new_sessions_df)
            .groupBy(*HOUR_KEY)
            .agg(
                F.count("*").alias("sessions"),
                F.count("userid").alias("known_sessions"),
                F.count_distinct("userid").alias("users"),
            )
        )
        traffic_table.upsert(materialize(hourly_counts_df), batch_label)
        seen_table.append(new_sessions_df, batch_label)

    return start_foreach_batch(
        log, mart, "wifi_traffic", upsert_traffic, [traffic_table, seen_table], trigger
    )


def stream_wifi_traffic(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Replay the source's full session log as a stream and return hourly Wi-Fi traffic per venue."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    maintain_traffic(
        replay_as_stream(staging, WIFI_SESSIONS, mart), staging[REGISTRY], mart
    ).awaitTermination()
    return get_traffic_table(mart).read()


def maintain_visits(
    log: DataFrame,
    registry: DataFrame,
    mart: Mart,
    trigger: Trigger = None,
    gap: timedelta = VISIT_GAP,
) -> StreamingQuery:
    """Start a query that merges new sessions into stored visits within ``gap``. A late session may merge two visits."""
    visit_table = get_visit_table(mart)
    seen_table = mart.table("live_wifi_visit_sessions", partition_by_month("started"))

    def upsert_visits(batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = materialize_if_large(
            resolve_sessions(batch_df, registry).distinct()
        )
        new_sessions_df = materialize(
            _filter_unseen_sessions(
                incoming_df,
                seen_table.read(default=incoming_df.limit(0), near=incoming_df),
            )
        )
        new_visits_df = sessions_to_visits(new_sessions_df)
        candidates_df = materialize(
            _read_candidate_visits(visit_table, new_visits_df, gap)
        )
        visit_table.upsert(
            materialize(merge_visits(candidates_df.unionByName(new_visits_df), gap)),
            batch_label,
            replacing=candidates_df,
        )
        # Append last, so that a retried batch treats the same sessions as new.
        seen_table.append(new_sessions_df, batch_label)

    return start_foreach_batch(
        log, mart, "wifi_visits", upsert_visits, [visit_table, seen_table], trigger
    )


def _read_candidate_visits(
    visit_table: KeyedTable, new_visits_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored visits that may merge with ``new_visits_df``, pruning partitions for earlier months."""
    start = F.col("visit_start")
    end = F.col("visit_end")
    bounds_df = new_visits_df.groupBy(*PRESENCE_KEY).agg(
        (F.min(start) - F.lit(gap)).alias("_after"),
        (F.max(end) + F.lit(gap)).alias("_before"),
    )
    lower_bound = new_visits_df.agg((F.min(start) - F.lit(gap)).cast("string")).first()[
        0
    ]
    if lower_bound is None or not visit_table.exists():
        return new_visits_df.limit(0)
    matched_df = lookup(
        visit_table.between("visit_end", since=lower_bound), bounds_df, PRESENCE_KEY
    )
    return matched_df.where(
        (end > F.col("_after")) & (start < F.col("_before"))
    ).select(new_visits_df.columns)


def stream_wifi_visits(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Replay the source's full session log as a stream and return each user's visits across all their accounts."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    maintain_visits(
        replay_as_stream(staging, WIFI_SESSIONS, mart), staging[REGISTRY], mart
    ).awaitTermination()
    return get_visit_table(mart).read()
