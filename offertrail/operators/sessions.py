"""Sessionize candidate-initiated events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from offertrail.functions.columns import all_not_null
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import time_bucket
from offertrail.lifecycle import ACCEPTED, SIGNED, VIEWED

SESSION_GAP = timedelta(minutes=30)


def candidate_actions(events: DataFrame) -> DataFrame:
    """Return view, sign and accept events with a non-null candidate id and timestamp."""
    is_action = is_stage_event(VIEWED, SIGNED, ACCEPTED) & all_not_null(
        "candidate_id", "event_timestamp"
    )
    return events.filter(is_action).drop("offer_id")


def candidate_sessions(
    actions: DataFrame,
    earlier: DataFrame | None = None,
    session_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Group distinct ``candidate_actions`` into sessions, extending or merging ``earlier`` ones.

    Actions in the same ``session_gap`` time bucket always share a session and are pre-aggregated.
    This leaves at most one row per candidate and bucket, so the time range bounds the window size.
    """
    bucket = time_bucket("event_timestamp", session_gap).alias("period")
    partial_sessions = (
        actions.groupBy("candidate_id", bucket)
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            count("*").alias("events"),
            count_if(is_stage_event(VIEWED)).alias("views"),
            bool_or(is_stage_event(SIGNED)).alias("signed"),
        )
        .drop("period")
    )
    if earlier is not None:
        partial_sessions = partial_sessions.unionByName(earlier)

    candidate_window = Window.partitionBy("candidate_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        candidate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        col("session_start") > previous_end + session_gap
    )
    return (
        partial_sessions.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(candidate_window))
        .groupBy("candidate_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
            bool_or("signed").alias("signed"),
        )
        .drop("session")
    )
