"""Resolve Wi-Fi sessions to users and merge them into visits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.identity import with_userid, with_wifi_source_id
from kinmart.operators.ordered import OrderedGroups, exclusive_running_max
from kinmart.operators.skew import materialize_if_large
from kinmart.sources import schemas

PRESENCE_KEY = ("userid", "empreendimento")
VISIT_GAP = timedelta(minutes=30)


def resolve_sessions(
    raw_sessions: DataFrame, registry: DataFrame, keep_unresolved: bool = False
) -> DataFrame:
    """Filter to sessions with a venue and a start time, and add their ``userid``. Does not deduplicate."""
    valid_sessions = raw_sessions.select(schemas.columns(schemas.WIFI_SESSIONS)).where(
        F.col("started").isNotNull() & F.col("empreendimento").isNotNull()
    )
    return with_userid(with_wifi_source_id(valid_sessions), registry, keep_unresolved)


def session_end() -> Column:
    """Return the session end time: ``closed``, or ``started`` if the session is open or closed before it started."""
    return F.greatest("started", "closed")


def sessions_to_visits(sessions: DataFrame) -> DataFrame:
    """Convert each session to a single-session visit."""
    return sessions.select(
        *PRESENCE_KEY,
        F.col("started").alias("visit_start"),
        session_end().alias("visit_end"),
        F.lit(1).cast("long").alias("sessions"),
    )


def merge_visits(visits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge a user's visits to a venue that overlap or are less than ``gap`` apart.

    The output has the same columns as the input, so stored visits can be merged incrementally with new sessions.
    """
    start = F.col("visit_start")
    new_visit_start = F.when(
        F.col("_reached").isNull() | (start >= F.col("_reached") + F.lit(gap)), start
    )
    with_boundaries = (
        OrderedGroups.of(materialize_if_large(visits), PRESENCE_KEY, [start])
        .scan(_reached=exclusive_running_max("visit_end"))
        .scan(_opened=exclusive_running_max(new_visit_start))
        .rows()
    )
    return with_boundaries.groupBy(
        *PRESENCE_KEY, F.coalesce(new_visit_start, "_opened").alias("visit_start")
    ).agg(F.max("visit_end").alias("visit_end"), F.sum("sessions").alias("sessions"))
