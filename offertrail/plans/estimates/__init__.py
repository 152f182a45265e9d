"""Named queries that fit a model."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import DEFAULT_SEED, SEAL_TAG
from offertrail.models import dropoff, forecast, intervals, outcomes, pace, suspicion
from offertrail.plans.defaults import FORECAST_START, TRAINING_END
from offertrail.sources.store import Store


def conversion_rate_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the five conversion rates with 95% confidence intervals."""
    return intervals.conversion_rate_intervals(Store(spark, data_dir).offers, seed=seed)


def acceptance_propensity(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict the acceptance probability of each recently viewed offer."""
    store = Store(spark, data_dir)
    return outcomes.acceptance_propensity(store.offers, store.candidates, split)


def no_show_risk(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict the no-show probability of each recent or upcoming interview."""
    store = Store(spark, data_dir)
    return outcomes.no_show_risk(store.interviews, store.offers, split)


def dropoff_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of month, weekday and email domain on reaching each stage."""
    store = Store(spark, data_dir)
    return dropoff.dropoff_drivers(store.offers, store.candidates)


def daily_acceptance_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast daily acceptances over a two-week horizon."""
    return forecast.daily_acceptance_forecast(Store(spark, data_dir).offers, first_day)


def offer_pace_segments(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster signed offers into four segments by time to send, view and sign."""
    return pace.offer_pace_segments(Store(spark, data_dir).offers, seed=seed)


def suspicious_offer_scores(
    spark: SparkSession, data_dir: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Rank offers by an anomaly score based on their timing, events and edits."""
    store = Store(spark, data_dir)
    return suspicion.suspicious_offer_scores(
        store.offers, store.events, store.changes, tag=tag
    )


def suspicion_backtest(
    spark: SparkSession, data_dir: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Evaluate how well each anomaly score threshold detects the case offers flagged in review."""
    store = Store(spark, data_dir)
    case_tables = [
        store.read(name) for name in ("case_offers", "case_events", "case_changes")
    ]
    scores = suspicion.suspicious_offer_scores(*case_tables, tag=tag)
    return suspicion.evaluate_score_thresholds(scores, store.read("case_reviews"))
