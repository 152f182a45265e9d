"""Read-only named queries for interview metrics and scheduling proposals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import DEFAULT_SEED, FRESHNESS_SLA_HOURS
from offertrail.operators import interviews, scheduling
from offertrail.plans.defaults import AS_OF
from offertrail.sources.store import Store


def interview_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interviews for each status present in the data."""
    return interviews.interview_status_breakdown(Store(spark, data_dir).interviews)


def interview_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's share of all interviews."""
    return interviews.interview_status_share(Store(spark, data_dir).interviews)


def interview_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts for the four documented interview statuses."""
    return interviews.interview_status_counts(Store(spark, data_dir).interviews)


def interview_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all interviews that were completed."""
    return interviews.interview_completion_rate(Store(spark, data_dir).interviews)


def unscheduled_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted offers whose candidate has no interview."""
    store = Store(spark, data_dir)
    return interviews.unscheduled_accepted(store.offers, store.interviews)


def upcoming_interviews(
    spark: SparkSession, data_dir: str, limit: int = 100, after: datetime | None = None
) -> DataFrame:
    """Return the earliest ``limit`` interviews in Scheduled status, with contact details."""
    store = Store(spark, data_dir)
    return interviews.upcoming_interviews(
        store.interviews, store.candidates, limit=limit, after=after
    )


def interview_offer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each interview to the preceding accepted offer, with the time between them."""
    store = Store(spark, data_dir)
    return interviews.interview_offer_attribution(store.interviews, store.offers)


def interview_follow_up_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return accepted candidates who need follow-up after a cancellation or no-show."""
    store = Store(spark, data_dir)
    return interviews.interview_follow_up_queue(store.offers, store.interviews, as_of)


def overdue_interviews(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return interviews more than ``sla_hours`` past their start with no recorded outcome."""
    return interviews.overdue_interviews(
        Store(spark, data_dir).interviews, as_of, sla_hours=sla_hours
    )


def interview_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled interviews less than an hour apart for the same candidate."""
    return interviews.interview_double_bookings(Store(spark, data_dir).interviews)


def plan_interviews(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Propose a slot two to five days out for each unscheduled accepted offer."""
    store = Store(spark, data_dir)
    return scheduling.plan_interviews(store.offers, store.interviews, seed=seed)


def plan_interviews_business_days(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Propose a slot two to five business days out for each unscheduled accepted offer."""
    store = Store(spark, data_dir)
    return scheduling.plan_interviews_business_days(
        store.offers, store.interviews, seed=seed
    )


def level_interview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute unscheduled candidates across business days, subject to daily capacity."""
    store = Store(spark, data_dir)
    return scheduling.level_interview_load(store.offers, store.interviews)
