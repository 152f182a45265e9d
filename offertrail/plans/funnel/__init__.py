"""Named queries for aggregate funnel metrics and offer-level detail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import FRESHNESS_SLA_HOURS
from offertrail.operators import candidates, funnel, overview
from offertrail.plans.defaults import AS_OF
from offertrail.sources.store import Store


def total_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer count and a flag for whether any offers exist."""
    return funnel.total_offers(Store(spark, data_dir).offers)


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that reached each stage."""
    return funnel.funnel_counts(Store(spark, data_dir).offers)


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five conversion rates as percentages."""
    return funnel.conversion_rates(Store(spark, data_dir).offers)


def acceptance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded ratio of accepted to signed offers."""
    return funnel.acceptance_ratio(Store(spark, data_dir).offers)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage labels and counts for the funnel chart."""
    return funnel.funnel_stages(Store(spark, data_dir).offers)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's drop-off from the previous stage."""
    return funnel.funnel_dropoff(Store(spark, data_dir).offers)


def funnel_percent_of_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's count as a percentage of all offers."""
    return funnel.funnel_percent_of_initial(Store(spark, data_dir).offers)


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the funnel by month and email domain, with subtotals and review flags."""
    store = Store(spark, data_dir)
    return funnel.funnel_rollup(store.offers, store.candidates)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with stage counts, conversion rates and interview status counts."""
    store = Store(spark, data_dir)
    return overview.headline_metrics(store.offers, store.interviews)


def metric_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline metric with its value, source and recommended action."""
    store = Store(spark, data_dir)
    return overview.metric_dictionary(store.offers, store.interviews)


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return a one-row dashboard summary of funnel metrics and data quality."""
    store = Store(spark, data_dir)
    return overview.dashboard_summary(
        store.candidates,
        store.offers,
        store.interviews,
        store.events,
        as_of,
        sla_hours=sla_hours,
    )


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every offer with its candidate's name and its signed and accepted timestamps."""
    store = Store(spark, data_dir)
    return candidates.candidate_funnel(store.candidates, store.offers)


def recent_candidate_funnel(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Return the ``limit`` most recent offers with their candidates and all stage timestamps."""
    store = Store(spark, data_dir)
    return candidates.recent_candidate_funnel(
        store.candidates, store.offers, limit=limit
    )


def candidate_furthest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate, for the offer that reached the furthest stage."""
    store = Store(spark, data_dir)
    return candidates.candidate_furthest_stage(store.candidates, store.offers)
