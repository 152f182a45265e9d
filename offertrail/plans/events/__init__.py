"""Named queries that read only the event log."""

from pyspark.sql import DataFrame, SparkSession

from offertrail.operators import activity, journeys
from offertrail.sources.store import Store


def ordered_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that passed through the six stages in the expected order."""
    return journeys.ordered_event_funnel(Store(spark, data_dir).events)


def offer_journey_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event sequences of offers, with the frequency and duration of each."""
    return journeys.offer_journey_variants(Store(spark, data_dir).events)


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive events of an offer and the time between them."""
    return journeys.event_transitions(Store(spark, data_dir).events)


def approx_active_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candidates per day and over the trailing 7 and 28 days."""
    return activity.approx_active_candidates(Store(spark, data_dir).events)


def approx_noisy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: candidates and offers that each account for at least 0.1% of events."""
    return activity.find_hot_keys(Store(spark, data_dir).events)
