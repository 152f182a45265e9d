"""Interview scheduling metrics and checks. Interviews are linked to candidates, not to offers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from offertrail.functions.columns import explode_records, all_not_null
from offertrail.functions.rates import percent
from offertrail.functions.times import hours_between, moment, descending_time_key
from offertrail.lifecycle import FRESHNESS_SLA_HOURS, INTERVIEW_STATUSES
from offertrail.scale.copies import collapse_duplicates, expand_duplicates
from offertrail.scale.joins import top_n_matching, top_n, join_lookup, anti_join
from offertrail.scale.running import running_min, with_running_aggregates, total
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import checkpoint, materialize_with_stats

_SLOT_COLUMNS = ("schedule_time", "interview_id")
_UPCOMING_SORT_COLUMNS = (*_SLOT_COLUMNS, "full_name", "email")


def _has_status(*statuses: str) -> Column:
    return col("interview_status").isin(*statuses)


def _accepted_offers(offers: DataFrame) -> DataFrame:
    accepted = offers.filter(all_not_null("accepted_timestamp"))
    return accepted.select("candidate_id", "offer_id", "accepted_timestamp")


def interview_status_breakdown(interviews: DataFrame) -> DataFrame:
    """Count interviews by status, including misspelt and null statuses."""
    return interviews.groupBy("interview_status").count()


def interview_status_share(interviews: DataFrame) -> DataFrame:
    """Return ``interview_status_breakdown`` with each status's percentage of all interviews."""
    total_count = interviews.agg(count("*")).scalar()
    breakdown = interview_status_breakdown(interviews)
    return breakdown.withColumn("share_pct", percent("count", total_count))


def interview_status_counts(interviews: DataFrame) -> DataFrame:
    """Return one row with a count for each of the four documented statuses."""
    counts = [
        count_if(_has_status(status)).alias(
            f"interviews_{status.lower().replace('-', '_')}"
        )
        for status in INTERVIEW_STATUSES
    ]
    return interviews.agg(*counts)


def interview_completion_rate(interviews: DataFrame) -> DataFrame:
    """Return one row with total and completed counts and the completion rate (null if empty)."""
    counts = interviews.agg(
        count("*").alias("total_interviews"),
        count_if(_has_status("Completed")).alias("completed"),
    )
    return counts.withColumn(
        "completion_rate_pct", percent("completed", "total_interviews")
    )


def unscheduled_accepted(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Return accepted offers whose candidate has no interview of any status."""
    return anti_join(_accepted_offers(offers), interviews, "candidate_id")


def upcoming_interviews(
    interviews: DataFrame,
    candidates: DataFrame,
    limit: int = 100,
    after: datetime | None = None,
) -> DataFrame:
    """Return the earliest Scheduled interviews, with the candidate's contact details.

    Without ``after``, past interviews that are still marked Scheduled come first.
    """
    scheduled = interviews.filter(_has_status("Scheduled"))
    if after is not None:
        scheduled = scheduled.filter(col("schedule_time") >= moment(after))
    sort_key = struct(*_SLOT_COLUMNS)

    # Nearly every interview matches a candidate, so an oversized top-N usually suffices in one pass.
    # If it is truncated, drop its last sort key, since the limit may have split rows tied on it.
    top_rows = top_n(
        scheduled.filter(all_not_null("candidate_id")), _SLOT_COLUMNS, 2 * limit + 1
    )
    global_window = Window.partitionBy()
    flagged = top_rows.withColumns(
        {
            "is_cut": count("*").over(global_window) > 2 * limit,
            "is_last": sort_key == F.max(sort_key).over(global_window),
        }
    )
    complete_groups = broadcast(
        collapse_duplicates(flagged.filter("NOT (is_cut AND is_last)"))
    )
    upcoming = checkpoint(_with_contact_details(complete_groups, candidates, limit))
    row_count, is_truncated = upcoming.agg(count("*"), F.max("is_cut")).first()
    if row_count < limit and is_truncated is not False:
        # Find the cutoff sort key first to avoid join fan-out when an id is duplicated in both
        # tables.
        earliest = top_n_matching(
            scheduled, candidates, "candidate_id", [sort_key], limit
        )
        within_cutoff = scheduled.filter(
            sort_key <= earliest.agg(F.max(sort_key)).scalar()
        )
        upcoming = _with_contact_details(
            materialize_with_stats(collapse_duplicates(within_cutoff)),
            candidates,
            limit,
        )
    columns = (
        "interview_id",
        "full_name",
        "email",
        "schedule_time",
        "interview_status",
    )
    return upcoming.orderBy(*_UPCOMING_SORT_COLUMNS).limit(limit).select(*columns)


def _with_contact_details(
    collapsed_interviews: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    joined = (
        collapsed_interviews.join(candidates, "candidate_id")
        .orderBy(*_UPCOMING_SORT_COLUMNS)
        .limit(limit)
    )
    copy_index = explode(sequence(lit(1), least("copies", lit(limit))))
    return (
        joined.withColumn("copy", copy_index)
        .orderBy(*_UPCOMING_SORT_COLUMNS)
        .limit(limit)
    )


def interview_offer_attribution(interviews: DataFrame, offers: DataFrame) -> DataFrame:
    """As-of join each interview to the offer its candidate last accepted at or before its start.

    Ties on acceptance time are broken by the smallest offer id.
    """
    acceptances = _accepted_offers(offers).filter(all_not_null("candidate_id"))
    offer_sort_key = struct(
        descending_time_key("accepted_timestamp"), "offer_id", "accepted_timestamp"
    )
    timeline = union_by_name(
        acceptances.distinct().withColumn("time", col("accepted_timestamp")),
        collapse_duplicates(interviews).withColumnRenamed("schedule_time", "time"),
    )
    # Acceptances have a null ``copies`` and nulls sort first, so they precede interviews on ties.
    matched = with_running_aggregates(
        timeline,
        ["candidate_id"],
        ["time", "copies", "offer_id", "interview_id"],
        offer=running_min(when(isnull("copies"), offer_sort_key)),
    ).drop("offer_id", "accepted_timestamp")
    return expand_duplicates(matched).select(
        "interview_id",
        "candidate_id",
        col("time").alias("schedule_time"),
        "interview_status",
        "offer.offer_id",
        "offer.accepted_timestamp",
        hours_between("offer.accepted_timestamp", "time").alias("wait_hours"),
    )


def interview_follow_up_queue(
    offers: DataFrame, interviews: DataFrame, as_of: datetime
) -> DataFrame:
    """Return accepted candidates with a Cancelled or No-Show interview and none completed or upcoming.

    Automatic scheduling skips these candidates because they already have an interview record.
    """
    is_missed = _has_status("Cancelled", "No-Show")
    is_upcoming = _has_status("Scheduled") & (col("schedule_time") >= moment(as_of))
    latest_per_status = interviews.groupBy(
        "candidate_id", "interview_id", "interview_status"
    ).agg(F.max("schedule_time").alias("schedule_time"))
    histories = latest_per_status.groupBy("candidate_id").agg(
        count_if(_has_status("Cancelled")).alias("cancelled"),
        count_if(_has_status("No-Show")).alias("no_shows"),
        F.max(when(is_missed, col("schedule_time"))).alias("last_missed_time"),
        count_if(_has_status("Completed") | is_upcoming).alias("served"),
    )
    follow_ups = histories.filter("cancelled + no_shows > 0 AND served = 0").drop(
        "served"
    )
    accepted = (
        _accepted_offers(offers)
        .groupBy("candidate_id")
        .agg(F.max("accepted_timestamp").alias("last_accepted_time"))
    )
    return follow_ups.join(accepted, "candidate_id")


def overdue_interviews(
    interviews: DataFrame, as_of: datetime, sla_hours: int = FRESHNESS_SLA_HOURS
) -> DataFrame:
    """Return interviews that started over ``sla_hours`` ago and have no outcome on any row.

    These lower the completion rate and clutter the upcoming list. If an interview has several
    Scheduled rows, the latest schedule time is used.
    """
    now = moment(as_of)
    booking = when(_has_status("Scheduled"), struct("schedule_time", "candidate_id"))
    outcome_count = count_if(_has_status("Completed", "Cancelled", "No-Show"))
    return (
        interviews.groupBy("interview_id")
        .agg(F.max(booking).alias("latest"), outcome_count.alias("outcomes"))
        .filter("outcomes = 0")
        .select("interview_id", "latest.candidate_id", "latest.schedule_time")
        .filter(col("schedule_time") < now - timedelta(hours=sla_hours))
        .withColumn("hours_since_start", hours_between("schedule_time", now))
    )


def interview_double_bookings(
    interviews: DataFrame, duration: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find Scheduled interviews starting less than ``duration`` from another for the same candidate.

    A running count avoids a self-join: the number of overlapping bookings is the count before
    ``start + duration`` minus the count up to ``start - duration``, excluding the booking itself.
    """
    key_columns = ("interview_id", "candidate_id", "schedule_time")
    bookings = (
        interviews.filter(_has_status("Scheduled") & all_not_null(*key_columns))
        .select(*key_columns)
        .distinct()
    )
    start = col("schedule_time")
    sweep_points = explode_records(
        [
            {"time": start + duration, "sign": 1, "starting": 0},
            {"time": start, "sign": 0, "starting": col("count")},
            {"time": start - duration, "sign": -1, "starting": 0},
        ]
    )
    start_counts = bookings.groupBy("candidate_id", "schedule_time").count()
    timeline = start_counts.select("candidate_id", "schedule_time", sweep_points)
    running_counts = with_running_aggregates(
        timeline, ["candidate_id"], ["time", desc("sign")], earlier=total("starting")
    )
    overlaps = (
        running_counts.groupBy("candidate_id", "schedule_time")
        .agg((F.sum(col("sign") * col("earlier")) - 1).alias("clashes"))
        .filter("clashes > 0")
    )
    return join_lookup(bookings, overlaps, "candidate_id", "schedule_time", how="inner")
