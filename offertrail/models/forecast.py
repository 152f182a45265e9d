"""Forecast daily acceptances for interview capacity planning."""

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, get, lit

from offertrail.functions.times import day_of, moment
from offertrail.lifecycle import ACCEPTED

_RECENT_WEEKS = 4
# All past weeks contribute, with weights that decay exponentially at this half-life.
_HALF_LIFE_WEEKS = 8
# A trend estimated from a few noisy weeks is unreliable, so only this fraction is extrapolated.
_GROWTH_DAMPING = 0.5


def daily_acceptance_forecast(
    offers: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Forecast daily acceptances starting at ``first_day``, using all earlier acceptances.

    ``actual`` and ``baseline`` (the mean for the same weekday over the last four weeks) are
    included for evaluating the forecast.
    """
    # Safe to collect: there is at most one row per day.
    counts = _daily_counts(offers, first_day, days).collect()
    past_counts = [(offset, count) for offset, count in counts if offset < 0]
    history = np.zeros(
        (max(-(min(past_counts, default=[0])[0] // 7), _RECENT_WEEKS), 7)
    )
    for offset, count in past_counts:
        history.flat[offset] = count
    baseline = np.resize(history[-_RECENT_WEEKS:].mean(axis=0), days)

    actual = np.array([dict(counts).get(offset, 0) for offset in range(days)], np.int64)
    offset = col("id").cast("int")
    return offers.sparkSession.range(0, days, numPartitions=1).select(
        date_add(lit(first_day), offset).alias("day"),
        get(lit(actual), offset).alias("actual"),
        get(lit(baseline), offset).alias("baseline"),
        get(lit(_extrapolate(history, days)), offset).alias("forecast"),
    )


def _daily_counts(offers: DataFrame, first_day: date, days: int) -> DataFrame:
    """Count acceptances by day ``offset`` from ``first_day``, through the last forecast day."""
    accepted_at = col(ACCEPTED.column)
    end_date = first_day + timedelta(days=days)
    offset = datediff(day_of(accepted_at), lit(first_day)).alias("offset")
    return (
        offers.filter(accepted_at < moment(datetime.combine(end_date, time())))
        .groupBy(offset)
        .count()
    )


def _extrapolate(history: np.ndarray, days: int) -> np.ndarray:
    """Extrapolate a weeks-by-weekdays matrix as the expected weekly total times weekday share.

    The trend (a Theil-Sen slope) and the shares use weighted quantiles over the full history, and
    the level uses the median of recent weeks. This makes them robust to outliers such as an outage
    and the spike that follows it.
    """
    totals = history.sum(axis=1)
    week_offsets = np.arange(-len(history), 0)
    active_weeks = np.flatnonzero(totals)
    if not len(active_weeks):
        return np.zeros(days)
    weights = 0.5 ** ((active_weeks[-1] - active_weeks) / _HALF_LIFE_WEEKS)
    trend = 0.0
    if len(active_weeks) > 1:
        i, j = np.triu_indices(len(active_weeks), 1)
        slopes = (totals[active_weeks[j]] - totals[active_weeks[i]]) / (
            active_weeks[j] - active_weeks[i]
        )
        trend = _GROWTH_DAMPING * _weighted_quantile(
            slopes, weights[i] * weights[j], 0.5
        )
    level = np.median((totals - trend * week_offsets)[-_RECENT_WEEKS:])
    weekday_shares = (history[active_weeks] / totals[active_weeks, None]).T
    seasonality = np.array(
        [
            _weighted_quantile(shares, weights, [0.25, 0.5, 0.75]).sum()
            for shares in weekday_shares
        ]
    )
    horizon = np.arange(days)
    return (
        np.maximum(level + trend * (horizon // 7), 0)
        * seasonality[horizon % 7]
        / (seasonality.sum() or 1)
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float | list[float]
):
    order = np.argsort(values, kind="stable")
    percentile_ranks = (np.cumsum(weights[order]) - weights[order] / 2) / weights.sum()
    return np.interp(quantile, percentile_ranks, values[order])
