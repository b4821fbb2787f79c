"""Reports on Wi-Fi usage at the venues."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.bands import nan_to_null
from kinmart.functions.times import (
    WEEKDAYS,
    days_until,
    timestamp_ntz_literal,
    month_index,
    month_start,
    seconds_between,
    weekday_name,
)
from kinmart.operators.identity import with_userid, with_wifi_source_id
from kinmart.operators.ordered import OrderedGroups, following, exclusive_running_sum
from kinmart.operators.rows import ascending, union_all
from kinmart.operators.sessions import (
    PRESENCE_KEY,
    sessions_to_visits,
    resolve_sessions,
    session_end,
    merge_visits,
)
from kinmart.operators.skew import materialize_if_large
from kinmart.plans.builders import deduplicate_purchases
from kinmart.plans.defaults import AS_OF
from kinmart.sources import schemas
from kinmart.sources.schemas import RECEIPTS, REGISTRY, WIFI_COUNTERS, WIFI_SESSIONS
from kinmart.sources.staging import Source, read_tables


def wifi_behavior_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the portal's counters across each user's accounts into one row per user and venue."""
    counters, registry = read_tables(spark, source, WIFI_COUNTERS, REGISTRY)
    accounts = with_userid(
        with_wifi_source_id(counters.select(schemas.columns(WIFI_COUNTERS))), registry
    ).distinct()
    visits = F.col("visitas")
    minutes = nan_to_null(F.col("tempo_medio_conexao_minutos"))
    weight = F.when((visits > 0) & minutes.isNotNull(), visits)
    most_visits_first = F.when(
        F.col("dia_favorito").isNotNull(),
        F.struct(visits.isNull(), -visits, "dia_favorito"),
    )
    return accounts.groupBy(*PRESENCE_KEY).agg(
        F.count_distinct("id").alias("accounts"),
        F.min_by("dia_favorito", most_visits_first).alias("dia_favorito"),
        F.max("ultima_visita").alias("ultima_visita"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("visitas", "visitas_l30", "visitas_l365")
        ),
        (F.sum(weight * minutes) / F.sum(weight)).alias("tempo_medio_conexao_minutos"),
        (F.count_if("cliente_lojista") > 0).alias("cliente_lojista"),
    )


def wifi_behavior_from_sessions(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute visit counts, most frequent weekday and mean connection time per user and venue from the session log.

    A visit is a calendar day on which the user started a session at the venue.
    """
    session_log, registry = read_tables(spark, source, WIFI_SESSIONS, REGISTRY)
    started = F.col("started")
    closed = F.col("closed")
    sessions = resolve_sessions(
        session_log.where(started < timestamp_ntz_literal(as_of)), registry
    ).distinct()
    seconds = F.when(closed >= started, seconds_between(started, closed).cast("double"))
    daily_stats = sessions.groupBy(
        *PRESENCE_KEY, started.cast("date").alias("day")
    ).agg(
        F.max(started).alias("started"),
        F.sum(seconds).alias("seconds"),
        F.count(seconds).alias("timed"),
    )
    weekday_counts = F.array(
        *(F.count_if(F.weekday("day") == weekday) for weekday in range(len(WEEKDAYS)))
    )
    top_weekday = (
        F.array_position(weekday_counts, F.array_max(weekday_counts)).cast("int") - 1
    )
    return daily_stats.groupBy(*PRESENCE_KEY).agg(
        weekday_name(top_weekday).alias("dia_favorito"),
        F.max(started).alias("ultima_visita"),
        F.count("*").alias("visitas"),
        *(
            F.count_if(days_until(F.col("day"), as_of) <= days).alias(
                f"visitas_l{days}"
            )
            for days in (30, 365)
        ),
        F.try_divide(F.sum("seconds") / 60, F.sum("timed")).alias(
            "tempo_medio_conexao_minutos"
        ),
    )


def wifi_purchase_conversion(
    spark: SparkSession, source: Source, grace: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute the session-to-purchase conversion rate per venue and month.

    A session converts if the user buys at the venue during the session or within ``grace`` after it ends.
    Only the first purchase after the session starts matters, so sessions and purchases are unioned into one
    timeline per user and venue, which avoids a range join.
    """
    session_log, receipts, registry = read_tables(
        spark, source, WIFI_SESSIONS, RECEIPTS, REGISTRY
    )
    sessions = resolve_sessions(session_log, registry).distinct()
    purchases = deduplicate_purchases(receipts, registry, ["empreendimento"]).where(
        F.col("empreendimento").isNotNull()
    )
    time, deadline = F.col("time"), F.col("deadline")
    grace_end = session_end() + F.lit(grace)
    starts = sessions.select(
        *PRESENCE_KEY, F.col("started").alias("time"), grace_end.alias("deadline")
    )
    timeline = materialize_if_large(
        union_all(
            [starts, purchases.select(*PRESENCE_KEY, F.col("data").alias("time"))]
        )
    )
    # Purchases have a null deadline, so they sort after a session that starts at the same timestamp.
    with_next_purchase = OrderedGroups.of(
        timeline, PRESENCE_KEY, ascending("time", "deadline")
    ).scan(next_purchase=following(F.when(deadline.isNull(), time)))
    monthly_counts = (
        with_next_purchase.rows()
        .where(deadline.isNotNull())
        .groupBy("empreendimento", month_start(time).alias("month"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("next_purchase") <= deadline).alias("converted"),
        )
    )
    return monthly_counts.withColumn("rate", F.col("converted") / F.col("sessions"))


def wifi_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute visits started, peak concurrent registered users and the earliest peak time per venue and month.

    Sessions are merged into visits, so a user with several devices counts once. Visit intervals include both
    endpoints and count toward occupancy in every month they overlap.
    """
    visits = merge_visits(
        sessions_to_visits(
            resolve_sessions(*read_tables(spark, source, WIFI_SESSIONS, REGISTRY))
        )
    )
    start = F.col("visit_start")
    end = F.col("visit_end")
    change = F.col("change")

    def to_event(time: Column, delta: int) -> Column:
        return F.struct(
            time.cast("timestamp_ntz").alias("time"), F.lit(delta).alias("change")
        )

    # Occupancy can only peak at an arrival or at the start of a month.
    later_months = F.array_repeat(
        month_start(start), month_index(end) - month_index(start)
    )
    carryovers = F.transform(
        later_months,
        lambda start_month, i: to_event(F.add_months(start_month, i + 1), 0),
    )
    events = visits.select(
        "empreendimento",
        F.inline(F.concat(F.array(to_event(start, 1), to_event(end, -1)), carryovers)),
    )
    venue_events = OrderedGroups.of(
        materialize_if_large(events),
        ["empreendimento"],
        [F.asc("time"), F.desc("change")],
    )
    peak_candidates = (
        venue_events.scan(before=exclusive_running_sum("change"))
        .rows()
        .where(change >= 0)
    )
    occupancy = F.col("before") + change
    return peak_candidates.groupBy(
        "empreendimento", month_start(F.col("time")).alias("month")
    ).agg(
        F.sum(change).alias("visits"),
        F.max(occupancy).alias("peak_people"),
        F.min_by("time", F.struct(-occupancy, "time")).alias("peak_at"),
    )
