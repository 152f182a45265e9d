"""Funnel stage expressions for the offers table and the event log."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from offertrail.functions.rates import percent_or_zero
from offertrail.functions.times import week_label
from offertrail.lifecycle import (
    CREATED,
    EVENT_NAMES,
    CONVERSION_RATES,
    HASH_REQUIRED_STATUSES,
    STAGES,
    Stage,
)


def stage_count_aggregates() -> list[Column]:
    """Return aggregates that count all offers, then the offers that reached each later stage.

    Each stage is counted by its own timestamp, regardless of the status and the other stages.
    """
    later_counts = [
        count(stage.column).alias(stage.count_column) for stage in STAGES[1:]
    ]
    return [count("*").alias(CREATED.count_column), *later_counts]


def conversion_rate_columns() -> list[Column]:
    """Return the five conversion rates, computed from the ``stage_count_aggregates`` columns."""
    return [
        percent_or_zero(rate.reached.count_column, rate.out_of.count_column).alias(
            rate.column
        )
        for rate in CONVERSION_RATES
    ]


def cohort_week() -> Column:
    """Return the week in which the offer was created."""
    return week_label(CREATED.column).alias("cohort_week")


def furthest_stage_position(stages: Sequence[Stage] = STAGES) -> Column:
    """Return the 1-based position of the last stage with a timestamp, defaulting to the first."""
    later_positions = [
        when(isnotnull(stage.column), position)
        for position, stage in enumerate(stages[1:], start=2)
    ]
    return coalesce(*reversed(later_positions), lit(1))


def is_missing_hash(statuses: Sequence[str] = HASH_REQUIRED_STATUSES) -> Column:
    """Return whether the offer's status requires a hash but the hash is null."""
    return col("offer_status").isin(*statuses) & isnull("offer_hash")


def is_accepted_unsigned() -> Column:
    """Return whether the offer was accepted but never signed."""
    return isnotnull("accepted_timestamp") & isnull("signed_timestamp")


def is_stage_event(*stages: Stage) -> Column:
    """Return whether the event name exactly matches that of one of the given stages."""
    return col("event_name").isin(*(stage.event for stage in stages))


def stage_event_time(stage: Stage) -> Column:
    """Return the event timestamp if the event belongs to ``stage``, else null."""
    return when(is_stage_event(stage), col("event_timestamp"))


def event_stage_position() -> Column:
    """Return the 1-based funnel position of the event's stage, or 0 for an unknown event name."""
    return array_position(lit(list(EVENT_NAMES)), col("event_name")).cast("int")
