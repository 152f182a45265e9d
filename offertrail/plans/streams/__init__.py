"""Named queries that run a streaming job over all available input and return the result.

When rerun with the same ``output_dir``, each query resumes and processes only new files.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import DEFAULT_SEED, FRESHNESS_SLA_HOURS, SEAL_TAG
from offertrail.plans.defaults import AS_OF, FRESHNESS_MOMENTS, get_output_store
from offertrail.sources.store import Store
from offertrail.streaming import candidates, ingest, monitors, offers


def stream_funnel_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running event count per event name."""
    job = monitors.FunnelCounts(spark, get_output_store(spark, output_dir).folder)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moments: Sequence[datetime] = FRESHNESS_MOMENTS,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Track the latest event and check its age against the SLA at each given timestamp."""
    job = monitors.FreshnessMonitor(spark, get_output_store(spark, output_dir).folder)
    job.catch_up(Store(spark, data_dir).stream("offer_events"))
    return job.verdicts(moments, sla_hours=sla_hours).drop("sla_hours", "reason")


def stream_rolling_acceptance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the rolling 24-hour acceptance rate, with an alert below 70 percent."""
    job = monitors.RollingAcceptance(spark, get_output_store(spark, output_dir).folder)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_last_event_per_offer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest activity for each offer."""
    job = offers.LastEventPerOffer(spark, get_output_store(spark, output_dir).folder)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_offer_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each offer's stage timestamps and furthest stage from the event stream alone."""
    job = offers.OfferState(spark, get_output_store(spark, output_dir).folder)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_sign_to_accept(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check whether each signed offer was accepted within four hours."""
    job = offers.SignToAccept(spark, get_output_store(spark, output_dir).folder, as_of)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_verify_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str = SEAL_TAG,
) -> DataFrame:
    """Verify each offer's latest change and report any earlier tampering."""
    job = offers.ChangeVerifier(
        spark, get_output_store(spark, output_dir).folder, tag=tag
    )
    return job.catch_up(Store(spark, data_dir).stream("offer_changes")).read()


def stream_ingest_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events and write each to the day-partitioned log or to quarantine."""
    job = ingest.EventIngest(spark, get_output_store(spark, output_dir).folder)
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()


def stream_orphan_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect incoming events that reference an unknown candidate or offer."""
    store = Store(spark, data_dir)
    folder = get_output_store(spark, output_dir).folder
    job = ingest.OrphanEventMonitor(spark, folder, store.candidates, store.offers)
    return job.catch_up(store.stream("offer_events")).read()


def stream_auto_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append one booking per newly accepted candidate to a copy of the interviews table."""
    store = Store(spark, data_dir)
    output = get_output_store(spark, output_dir)
    output.create("interviews", store.interviews)
    job = candidates.AutoSchedule(spark, output.folder, output, seed=seed)
    return job.catch_up(store.stream("offer_events")).read()


def stream_candidate_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each candidate's events as they arrive."""
    job = candidates.CandidateSessions(
        spark, get_output_store(spark, output_dir).folder
    )
    return job.catch_up(Store(spark, data_dir).stream("offer_events")).read()
