"""Assign interview slots to accepted candidates who have no interview.

Slots and ids are derived by hashing the offer with a seed. They are pseudorandom but
deterministic, so a retried task produces the same bookings.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    concat_ws,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from offertrail.functions.columns import all_not_null, integer_divide
from offertrail.functions.times import (
    add_business_days,
    business_day_to_date,
    business_day_number,
)
from offertrail.lifecycle import DEFAULT_SEED
from offertrail.operators.interviews import unscheduled_accepted
from offertrail.scale.copies import collapse_duplicates, expand_duplicates
from offertrail.scale.joins import exclude_grouped_keys
from offertrail.scale.running import with_running_aggregates, total

# Interviews are scheduled two to five days, plus up to eight hours, after acceptance.
MIN_LEAD_DAYS = 2
MAX_LEAD_DAYS = 5
MAX_SLOT_OFFSET = timedelta(hours=8)

_BOOKING_COLUMNS = ("interview_id", "candidate_id", "offer_id", "accepted_timestamp")


def plan_interviews(
    offers: DataFrame,
    interviews: DataFrame,
    seed: int = DEFAULT_SEED,
    one_per_candidate: bool = False,
    id_digest: Column | None = None,
) -> DataFrame:
    """Propose an interview two to five calendar days after each unscheduled acceptance.

    Each such offer row with a non-null candidate id gets its own interview, unless
    ``one_per_candidate`` limits each candidate to their earliest acceptance. Callers that prefilter
    ``interviews`` must pass the ``interview_id_checksum`` of the full table as ``id_digest``.
    """
    delay = make_dt_interval(days="days", secs="offset_seconds")
    return _assign_random_slots(
        offers, interviews, seed, one_per_candidate, id_digest
    ).select(
        *_BOOKING_COLUMNS,
        (col("accepted_timestamp") + delay).alias("schedule_time"),
        lit("Scheduled").alias("interview_status"),
    )


def plan_interviews_business_days(
    offers: DataFrame,
    interviews: DataFrame,
    seed: int = DEFAULT_SEED,
    one_per_candidate: bool = False,
) -> DataFrame:
    """Like ``plan_interviews``, but count business days so that no slot falls on a weekend."""
    # Apply the seconds offset first, because it may cross midnight into a Saturday.
    offset_timestamp = col("accepted_timestamp") + make_dt_interval(
        secs="offset_seconds"
    )
    return _assign_random_slots(offers, interviews, seed, one_per_candidate).select(
        *_BOOKING_COLUMNS,
        "offset_seconds",
        col("days").alias("business_days"),
        add_business_days(offset_timestamp, "days").alias("schedule_time"),
        lit("Scheduled").alias("interview_status"),
    )


def interview_id_checksum() -> Column:
    """Aggregate interview ids into an additive checksum that can be updated incrementally."""
    return F.sum(xxhash64("interview_id").cast("decimal(38,0)"))


def _assign_random_slots(
    offers: DataFrame,
    interviews: DataFrame,
    seed: int,
    one_per_candidate: bool,
    id_digest: Column | None = None,
) -> DataFrame:
    """Return unscheduled acceptances with an ``interview_id``, ``days`` and ``offset_seconds``."""
    if one_per_candidate:
        pending = _earliest_unscheduled_acceptances(offers, interviews).withColumn(
            "copy", lit(1)
        )
    else:
        unscheduled = unscheduled_accepted(
            offers.filter(all_not_null("candidate_id")), interviews
        )
        pending = expand_duplicates(collapse_duplicates(unscheduled))

    hash_inputs = [col(name).cast("string") for name in pending.columns]
    # Salt new ids with a checksum of all existing ids. This avoids an id collision when an offer is
    # rebooked, e.g. after its first interview was moved to another account.
    id_checksum = (
        interviews.agg(interview_id_checksum()).scalar()
        if id_digest is None
        else id_digest
    )
    with_hash_key = pending.withColumn(
        "ticket", to_json(array(lit(str(seed)), *hash_inputs))
    )
    return with_hash_key.withColumns(
        {
            "interview_id": _format_as_uuid(
                sha2(concat_ws("|", "ticket", id_checksum), 256)
            ),
            "days": _seeded_random_int("days", MIN_LEAD_DAYS, MAX_LEAD_DAYS),
            "offset_seconds": _seeded_random_int(
                "seconds", 0, int(MAX_SLOT_OFFSET.total_seconds())
            ),
        }
    )


def _seeded_random_int(salt: str, min_value: int, max_value: int) -> Column:
    return (
        pmod(xxhash64("ticket", lit(salt)), max_value - min_value + 1) + min_value
    ).cast("int")


def _format_as_uuid(digest: Column) -> Column:
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def _earliest_unscheduled_acceptances(
    offers: DataFrame, interviews: DataFrame
) -> DataFrame:
    """Return the earliest acceptance for each candidate who has no interview."""
    first_acceptances = (
        offers.filter(all_not_null("candidate_id", "accepted_timestamp"))
        .groupBy("candidate_id")
        .agg(F.min(struct("accepted_timestamp", "offer_id")).alias("first"))
        .select("candidate_id", "first.offer_id", "first.accepted_timestamp")
    )
    return exclude_grouped_keys(
        first_acceptances, interviews.select("candidate_id").distinct(), "candidate_id"
    )


def level_interview_load(
    offers: DataFrame, interviews: DataFrame, daily_capacity: int | None = None
) -> DataFrame:
    """Assign unscheduled candidates to the first business day with spare capacity, in FIFO order.

    The earliest day is the second business day after acceptance, and any day after the fifth is
    late. The capacity defaults to the mean number of candidates per earliest day, rounded up.

    Slots are numbered consecutively across all days. Candidates with the same earliest day take
    consecutive slots, so a candidate's slot is the group's first slot plus their offset within it.
    """
    accepted_day = business_day_number("accepted_timestamp")
    unscheduled = _earliest_unscheduled_acceptances(offers, interviews).select(
        "candidate_id",
        "accepted_timestamp",
        (accepted_day + MIN_LEAD_DAYS).alias("earliest"),
    )
    queue = with_running_aggregates(
        unscheduled,
        ["earliest"],
        ["accepted_timestamp", "candidate_id"],
        ahead=total(lit(1)),
    )
    assigned_day = integer_divide(
        col("first_seat") + col("ahead"), col("daily_capacity")
    )
    # The lookup has at most one row per business day, so it is small enough to broadcast.
    return queue.join(
        broadcast(_first_available_slots(queue, daily_capacity)), "earliest"
    ).select(
        "candidate_id",
        "accepted_timestamp",
        business_day_to_date("earliest").alias("earliest_day"),
        business_day_to_date(assigned_day).alias("interview_day"),
        "daily_capacity",
        (assigned_day > accepted_day + MAX_LEAD_DAYS).alias("is_late"),
    )


def _first_available_slots(queue: DataFrame, daily_capacity: int | None) -> DataFrame:
    """For each earliest day, return the first slot on or after it not taken by earlier groups."""
    if daily_capacity is None:
        capacity = ceil(avg("count").over(Window.partitionBy()))
    elif daily_capacity > 0:
        capacity = lit(daily_capacity).cast("bigint")
    else:
        raise ValueError(f"daily_capacity must be positive, not {daily_capacity}")
    day_window = Window.orderBy("earliest")
    groups = (
        queue.groupBy("earliest")
        .count()
        .withColumns(
            {
                "daily_capacity": capacity,
                "served": F.sum("count").over(day_window) - col("count"),
            }
        )
    )
    unused_slots = F.max(col("earliest") * col("daily_capacity") - col("served")).over(
        day_window
    )
    first_slot = (col("served") + unused_slots).alias("first_seat")
    return groups.select("earliest", "daily_capacity", first_slot)
