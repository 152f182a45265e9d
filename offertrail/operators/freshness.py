"""Freshness checks for the event log and for individual offers."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from offertrail.functions.columns import all_not_null
from offertrail.functions.rates import round_two_decimals
from offertrail.functions.stages import is_stage_event
from offertrail.functions.times import hours_between, moment, time_bucket
from offertrail.lifecycle import (
    FRESHNESS_SLA_HOURS,
    LOGGED_STAGES,
    OPEN_STATUSES,
    STAGE_COLUMNS,
)
from offertrail.scale.joins import join_lookup


def event_log_totals(events: DataFrame) -> DataFrame:
    """Return one row with the event count and latest event time. Supports streaming input."""
    return events.agg(
        count("*").alias("total_events"),
        F.max("event_timestamp").alias("last_event_time"),
    )


def last_event_per_offer(events: DataFrame) -> DataFrame:
    """Return the latest event time per offer id, including the null id. Supports streaming input."""
    return events.groupBy("offer_id").agg(
        F.max("event_timestamp").alias("last_event_time")
    )


def age_hours(as_of: Column) -> Column:
    """Return the hours since ``last_event_time`` to two decimals, negative if it is after ``as_of``."""
    return round_two_decimals(hours_between("last_event_time", as_of))


def freshness_status(as_of: Column, sla_hours: int) -> Column:
    """Return PASS if ``last_event_time`` is at most ``sla_hours`` old, STALE if older, FAIL if null."""
    return (
        when(isnull("last_event_time"), "FAIL")
        .when(col("last_event_time") >= as_of - timedelta(hours=sla_hours), "PASS")
        .otherwise("STALE")
    )


def evaluate_freshness(
    totals: DataFrame,
    as_of_times: Sequence[datetime],
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Evaluate an ``event_log_totals`` row against the freshness SLA at each of ``as_of_times``."""
    as_of = col("as_of")
    return totals.withColumn("as_of", explode(array(*map(moment, as_of_times)))).select(
        as_of,
        freshness_status(as_of, sla_hours).alias("status"),
        "last_event_time",
        age_hours(as_of).alias("age_hours"),
        lit(sla_hours).alias("sla_hours"),
        "total_events",
        when(isnull("last_event_time"), "The log holds no event with a time.").alias(
            "reason"
        ),
    )


def freshness_check(
    events: DataFrame,
    as_of_times: Sequence[datetime],
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Check the age of the latest event against the freshness SLA at each of ``as_of_times``."""
    return evaluate_freshness(event_log_totals(events), as_of_times, sla_hours)


def freshness_gaps(
    events: DataFrame, sla_hours: int = FRESHNESS_SLA_HOURS
) -> DataFrame:
    """Find gaps between events longer than ``sla_hours``, overall (``ALL``) and per event name.

    Such a gap cannot fit inside a time bucket of ``sla_hours``, so only the first and last event of
    each bucket are needed. The window size therefore depends on the time range, not the event count.
    """
    if sla_hours <= 0:
        raise ValueError(f"sla_hours must be positive, not {sla_hours}")
    max_gap = timedelta(hours=sla_hours)
    event_scope = when(is_stage_event(*LOGGED_STAGES), col("event_name"))
    buckets = (
        events.filter(all_not_null("event_timestamp"))
        .groupBy(event_scope.alias("scope"), time_bucket("event_timestamp", max_gap))
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
    )
    scopes = explode(array_compact(array(lit("ALL"), "scope")))
    scope_window = Window.partitionBy("scope").orderBy("first")
    previous_event_time = F.max("last").over(
        scope_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.select(scopes.alias("scope"), "first", "last")
        .select(
            "scope",
            previous_event_time.alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .filter(col("gap_end") > col("gap_start") + max_gap)
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    )


def stalled_offers(
    offers: DataFrame,
    events: DataFrame,
    as_of: datetime,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return open offers with no stage timestamp or event in the last ``sla_hours``."""
    now = moment(as_of)
    is_open = col("offer_status").isin(*OPEN_STATUSES) & isnull("accepted_timestamp")
    activity = join_lookup(
        offers.filter(is_open), last_event_per_offer(events), "offer_id"
    ).select(
        "offer_id",
        "candidate_id",
        "offer_status",
        greatest(*STAGE_COLUMNS, "last_event_time").alias("last_activity"),
    )
    last_activity = col("last_activity")
    stalled = activity.filter(
        last_activity.isNull() | (last_activity < now - timedelta(hours=sla_hours))
    )
    return stalled.withColumn("idle_hours", hours_between(last_activity, now))
