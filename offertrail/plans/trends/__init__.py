"""Named queries for funnel trends, cohorts and stage latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.operators import cohorts, latency, trends
from offertrail.plans.defaults import AS_OF
from offertrail.sources.store import Store


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created and accepted offers by creation date."""
    return trends.daily_conversion(Store(spark, data_dir).offers)


def acceptance_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multi-day drops in daily acceptance, which suggest a broken funnel step."""
    return trends.acceptance_drop_alerts(Store(spark, data_dir).offers)


def daily_stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers in each stage at the end of each day."""
    return trends.daily_stage_backlog(Store(spark, data_dir).offers)


def weekly_cohort_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance rate by offer creation week."""
    return cohorts.weekly_cohort_acceptance(Store(spark, data_dir).offers)


def six_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cohort's funnel, extended through the interview stage."""
    store = Store(spark, data_dir)
    return cohorts.six_stage_funnel(store.offers, store.interviews)


def weekly_worst_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cohort's drop-off by stage, with the largest flagged."""
    return cohorts.weekly_worst_stage(Store(spark, data_dir).offers)


def weekly_acceptance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a statistically significant change in acceptance between consecutive cohorts."""
    return cohorts.weekly_acceptance_shift(Store(spark, data_dir).offers)


def cohort_acceptance_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare acceptance across weekly cohorts at equal ages, from 1 to 14 days."""
    return cohorts.cohort_acceptance_curves(Store(spark, data_dir).offers, as_of)


def stage_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, percentiles and maximum of the latency between stages."""
    return latency.stage_latency_stats(Store(spark, data_dir).offers)


def approx_stage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate latency percentiles for each stage, by weekly cohort."""
    return latency.approx_stage_latency_percentiles(Store(spark, data_dir).offers)


def time_to_accept_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly survival curve for time to acceptance, treating open offers as censored."""
    return latency.time_to_accept_survival(Store(spark, data_dir).offers, as_of)
