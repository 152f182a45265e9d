"""Named queries for data quality checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import FRESHNESS_SLA_HOURS
from offertrail.operators import audits, freshness, identity, quality
from offertrail.plans.defaults import AS_OF, FRESHNESS_MOMENTS
from offertrail.sources.store import Store


def duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates with more than one offer record."""
    return quality.duplicate_offers(Store(spark, data_dir).offers)


def missing_hash_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed or accepted offers that have no hash."""
    return quality.missing_hash_offers(Store(spark, data_dir).offers)


def stage_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers that were accepted without being signed."""
    return quality.stage_order_violations(Store(spark, data_dir).offers)


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with no matching candidate."""
    store = Store(spark, data_dir)
    return quality.orphan_events(store.candidates, store.events)


def event_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan events and stage order violations, with an overall check status."""
    store = Store(spark, data_dir)
    return quality.event_integrity(store.candidates, store.offers, store.events)


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data quality issues by day to show when each began."""
    store = Store(spark, data_dir)
    return quality.daily_quality_trend(store.candidates, store.offers, store.events)


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = FRESHNESS_MOMENTS,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Check whether the latest event is at most ``sla_hours`` old at each given timestamp."""
    return freshness.freshness_check(
        Store(spark, data_dir).events, moments, sla_hours=sla_hours
    )


def freshness_gaps(
    spark: SparkSession, data_dir: str, sla_hours: int = FRESHNESS_SLA_HOURS
) -> DataFrame:
    """Return historical gaps between events longer than ``sla_hours``, overall and by type."""
    return freshness.freshness_gaps(Store(spark, data_dir).events, sla_hours=sla_hours)


def last_event_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time for each offer."""
    return freshness.last_event_per_offer(Store(spark, data_dir).events)


def stalled_offers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return open offers that have been inactive for more than ``sla_hours``."""
    store = Store(spark, data_dir)
    return freshness.stalled_offers(
        store.offers, store.events, as_of, sla_hours=sla_hours
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the declared key, not-null and allowed-value constraints."""
    store = Store(spark, data_dir)
    return audits.constraint_audit(
        store.candidates, store.offers, store.interviews, store.events
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dangling references for each of the four foreign keys."""
    store = Store(spark, data_dir)
    return audits.foreign_key_audit(
        store.candidates, store.offers, store.interviews, store.events
    )


def stage_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with skipped or out-of-order stages."""
    return audits.stage_sequence_audit(Store(spark, data_dir).offers)


def offer_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose status does not match their furthest timestamped stage."""
    return audits.offer_status_mismatches(Store(spark, data_dir).offers)


def reconcile_offers_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage discrepancies between the offers table and the event log."""
    store = Store(spark, data_dir)
    return audits.reconcile_offers_with_events(store.offers, store.events)


def event_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that reference an existing offer but a different candidate ID."""
    store = Store(spark, data_dir)
    return audits.event_owner_mismatches(store.events, store.offers)


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of accounts linked by shared email addresses, with their offers."""
    store = Store(spark, data_dir)
    return identity.candidate_identity_clusters(store.candidates, store.offers)


def near_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts with the same name and a slightly different email."""
    return identity.near_duplicate_candidates(Store(spark, data_dir).candidates)
