"""Tests for models and approximate aggregations against exact results or holdout data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from offertrail.functions.times import moment
from offertrail.lifecycle import (
    CONVERSION_RATES,
    STAGE_COLUMNS,
    STAGES,
    STAGE_TRANSITIONS,
)
from offertrail.models import dropoff, forecast, intervals, outcomes, pace, suspicion
from offertrail.operators import activity, latency
from offertrail.operators.candidates import with_email_domain
from offertrail.plans import estimates
from tests.support import (
    at,
    collect_records,
    compute_offer_hash,
    run_duckdb_query,
    values,
)

SPLIT_TIME = datetime(2026, 3, 1)
FIRST_DAY = date(2026, 3, 18)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_acceptance_propensity_beats_view_latency_baseline_on_holdout(large_sample):
    offers = large_sample.offers
    scores = outcomes.acceptance_propensity(
        offers, large_sample.candidates, SPLIT_TIME
    ).toPandas()
    holdout = offers.where(col("viewed_timestamp") >= moment(SPLIT_TIME)).toPandas()
    assert Counter(scores.offer_id) == Counter(holdout.offer_id)

    sent_at = (
        holdout.dropna(subset="sent_timestamp").groupby("offer_id").sent_timestamp.min()
    )
    matured = scores[scores.viewed_timestamp < "2026-03-22"].join(
        sent_at, on="offer_id", how="inner"
    )
    baseline_auc = area_under_curve(
        matured.sent_timestamp - matured.viewed_timestamp, matured.accepted
    )
    assert area_under_curve(matured.probability, matured.accepted) > baseline_auc > 0.6
    assert matured.probability.mean() == pytest.approx(
        matured.accepted.mean(), abs=0.07
    )


def test_acceptance_propensity_does_not_leak_post_view_columns(awkward):
    is_before_split = col("viewed_timestamp") < moment(SPLIT_TIME)
    post_view_cols = (
        "offer_status",
        "offer_hash",
        "signed_timestamp",
        "accepted_timestamp",
    )
    masked_df = awkward.offers.withColumns(
        {name: when(is_before_split, col(name)) for name in post_view_cols}
    )

    def score_offers(offers) -> list[tuple]:
        scored_df = outcomes.acceptance_propensity(
            offers, awkward.candidates, SPLIT_TIME
        )
        return sorted(values(scored_df, "offer_id", "probability"))

    scores = score_offers(awkward.offers)
    assert scores == score_offers(masked_df)
    assert all(0 < probability < 1 for _, probability in scores)


def test_no_show_risk_is_on_par_with_lead_time_baseline_on_holdout(large_sample):
    scores = outcomes.no_show_risk(
        large_sample.interviews, large_sample.offers, SPLIT_TIME
    ).toPandas()
    lead_time_sql = """
        SELECT interview_id, epoch(schedule_time - accepted_timestamp) AS lead
        FROM (FROM interviews WHERE schedule_time >= '2026-03-01') AS later
        ASOF LEFT JOIN offers
            ON later.candidate_id = offers.candidate_id AND schedule_time >= accepted_timestamp
    """
    holdout = pd.DataFrame(run_duckdb_query(large_sample.folder, lead_time_sql))
    assert Counter(scores.interview_id) == Counter(holdout.interview_id)
    assert scores.probability.between(0, 1).all()

    labeled = scores.join(
        holdout.groupby("interview_id").lead.min(), on="interview_id"
    ).dropna()
    is_no_show = labeled.no_show.astype(bool)
    baseline_auc = area_under_curve(labeled.lead, is_no_show)
    assert area_under_curve(labeled.probability, is_no_show) > baseline_auc - 0.01 > 0.6
    assert labeled.probability.mean() == pytest.approx(is_no_show.mean(), abs=0.03)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_dropoff_odds_ratios_match_dense_logistic_regression(request, data):
    store = request.getfixturevalue(data)
    offers = with_email_domain(store.offers, store.candidates).toPandas()
    offers = offers.dropna(subset="created_timestamp")
    created = offers.created_timestamp.dt
    offers = offers.assign(
        month=created.strftime("%Y-%m"), weekday=created.strftime("%u")
    )

    expected = {}
    for from_stage, to_stage in STAGE_TRANSITIONS:
        at_risk = offers.dropna(subset=from_stage.column)
        one_hot = pd.get_dummies(
            at_risk[["month", "weekday", "email_domain"]], prefix_sep="="
        )
        converted = at_risk[to_stage.column].notna().to_numpy()
        design = np.column_stack([np.ones(len(one_hot)), one_hot])
        penalty = np.diag([0] + [1] * one_hot.shape[1])
        coefs = np.zeros(design.shape[1])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ coefs))
            hessian = design.T * (probs * (1 - probs)) @ design + penalty
            coefs -= np.linalg.solve(
                hessian, design.T @ (probs - converted) + penalty @ coefs
            )
        for level, odds_ratio in zip(one_hot, np.exp(coefs[1:]), strict=True):
            counts = one_hot[level].sum(), one_hot[level][converted].sum()
            expected[to_stage.name, *level.split("=")] = (
                *counts,
                pytest.approx(odds_ratio, rel=1e-7),
            )

    actual = dropoff.dropoff_drivers(store.offers, store.candidates).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_confidence_intervals_match_candidate_level_bootstrap(awkward, awkward_rows):
    counts_by_unit = defaultdict(lambda: np.zeros(len(STAGES)))
    for index, offer in enumerate(awkward_rows["offers"]):
        unit_id = index if offer["candidate_id"] is None else offer["candidate_id"]
        counts_by_unit[unit_id] += [
            1,
            *(offer.get(name) is not None for name in STAGE_COLUMNS[1:]),
        ]
    counts = np.array(list(counts_by_unit.values()))
    totals = np.random.default_rng(0).choice(counts, (20_000, len(counts))).sum(axis=1)

    actual = intervals.conversion_rate_intervals(awkward.offers).collect()
    for rate, row in zip(CONVERSION_RATES, actual, strict=True):
        numerator_idx = STAGES.index(rate.reached)
        denominator_idx = STAGES.index(rate.out_of)
        bounds = np.quantile(
            totals[:, numerator_idx] / totals[:, denominator_idx],
            [0.015, 0.04, 0.96, 0.985],
        )
        assert (row.metric, row.rate) == (
            rate.name,
            counts[:, numerator_idx].sum() / counts[:, denominator_idx].sum(),
        )
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
    assert (
        intervals.conversion_rate_intervals(awkward.offers.repartition(3)).collect()
        == actual
    )


def test_forecast_beats_baseline_without_lookahead(large_sample):
    offers = large_sample.offers
    result = (
        forecast.daily_acceptance_forecast(offers, FIRST_DAY)
        .toPandas()
        .set_index("day")
    )
    daily_counts = Counter(
        ts.date() for (ts,) in values(offers, "accepted_timestamp") if ts
    )
    assert sorted(result.index) == [FIRST_DAY + timedelta(days=n) for n in range(14)]
    for day, row in result.iterrows():
        same_weekdays = [
            d
            for d in sorted(daily_counts)
            if d < FIRST_DAY and d.weekday() == day.weekday()
        ]
        assert row.actual == daily_counts[day]
        assert row.baseline == np.mean([daily_counts[d] for d in same_weekdays[-4:]])
    assert (result.forecast - result.actual).abs().sum() < (
        result.baseline - result.actual
    ).abs().sum()

    history_df = offers.where(col("accepted_timestamp").cast("date") < FIRST_DAY)
    history_forecast_df = forecast.daily_acceptance_forecast(history_df, FIRST_DAY)
    assert (
        dict(values(history_forecast_df, "day", "forecast"))
        == result.forecast.to_dict()
    )


@pytest.mark.parametrize("weeks_earlier", [1, 2, 3])
def test_forecast_beats_baseline_for_earlier_start_dates(large_sample, weeks_earlier):
    start = FIRST_DAY - timedelta(weeks=weeks_earlier)
    result = forecast.daily_acceptance_forecast(large_sample.offers, start).toPandas()
    assert (result.forecast - result.actual).abs().sum() < (
        result.baseline - result.actual
    ).abs().sum()


def acceptances(table, daily_counts: np.ndarray):
    """Build offers with the given daily acceptance counts; the last 14 days start on FIRST_DAY."""
    start = datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(
        days=14 - len(daily_counts)
    )
    day_offsets = np.repeat(np.arange(len(daily_counts)), daily_counts).tolist()
    return table(
        "offers",
        *({"accepted_timestamp": start + timedelta(days=day)} for day in day_offsets),
    )


def test_forecast_uses_long_term_history(table):
    def forecast_first_day(old_weekly_pattern: list[int]) -> float:
        offers = acceptances(table, np.array(old_weekly_pattern * 30 + [10] * 7 * 12))
        return forecast.daily_acceptance_forecast(offers, FIRST_DAY).first().forecast

    assert forecast_first_day([10] * 7) == pytest.approx(10)
    assert forecast_first_day([40] + [5] * 6) > 12


def test_forecast_beats_baseline_on_unseen_series(table):
    days = np.arange(7 * 32)
    mean_counts = (40 + 0.8 * days) * np.resize(
        [0.3, 1.6, 1.2, 1.1, 1.0, 1.4, 0.4], len(days)
    )
    mean_counts[-32:-27] = 0
    offers = acceptances(table, np.random.default_rng(5).poisson(mean_counts))
    result = forecast.daily_acceptance_forecast(offers, FIRST_DAY).toPandas()
    assert (result.forecast - result.actual).abs().sum() < (
        result.baseline - result.actual
    ).abs().sum()


def test_pace_segments_are_close_to_best_kmeans_restart(sample):
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    segments = pace.offer_pace_segments(sample.offers).toPandas()
    points = np.log1p(
        segments[["send_seconds", "view_seconds", "sign_seconds"]].to_numpy()
    )
    labels = segments.segment.to_numpy() - 1
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        best_inertia = min(best_inertia, squared_distances(centroids).min(axis=1).sum())

    assert (
        (points - compute_centroids(labels)[labels]) ** 2
    ).sum() < 1.03 * best_inertia
    assert (
        squared_distances(compute_centroids(labels)).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert len(set(labels)) == 4 and (np.diff(np.bincount(labels)) <= 0).all()


@pytest.mark.parametrize(
    "waits", [[5], [5, 9_000], [5, 900_000, 900_001, 900_002]], ids=str
)
def test_few_distinct_latencies_get_separate_segments(table, waits):
    rows = [
        dict(zip(STAGE_COLUMNS, [at(-2), at(-1), at(), at(seconds=wait)]))
        for index, wait in enumerate([*waits, 0])
        for _ in range(9 - index)
    ]
    actual = values(
        pace.offer_pace_segments(table("offers", *rows)), "sign_seconds", "segment"
    )
    assert set(actual) == {(wait, index + 1) for index, wait in enumerate(waits)}


def test_injected_anomalies_get_highest_anomaly_scores(table):
    offers = [
        {"offer_id": f"o{n}", "candidate_id": f"c{n}"}
        | {name: at(index * (5 + n % 3)) for index, name in enumerate(STAGE_COLUMNS)}
        for n in range(200)
    ]
    offers[0] |= {
        "viewed_timestamp": offers[0]["signed_timestamp"] - timedelta(seconds=1)
    }
    offers = [offer | {"offer_hash": compute_offer_hash(offer)} for offer in offers]
    event_specs = [(offer, "Offer Signed") for offer in offers] + [
        (offers[3], "Offer Viewed")
    ] * 50
    events = [
        o | {"event_id": str(n), "event_name": name}
        for n, (o, name) in enumerate(event_specs)
    ]
    change = offers[6] | {
        "change_id": 1,
        "changed_at": at(99),
        "accepted_timestamp": at(98),
    }

    scores_df = suspicion.suspicious_offer_scores(
        table("offers", *offers),
        table("offer_events", *events),
        table("offer_changes", change),
    )
    ranked = values(scores_df, "offer_id", "main_signal")
    assert len(ranked) == len(offers)
    assert dict(ranked[:3]) == {
        "o0": "seconds_to_sign",
        "o3": "views",
        "o6": "silent_edits",
    }


def test_offer_signals_detect_backdating_and_regular_timing(table):
    timestamps = {"viewed_timestamp": at(1, seconds=4), "signed_timestamp": at(2.25)}
    offers = [
        timestamps | {"offer_id": "odd"},
        timestamps | {"offer_id": "plain", "viewed_timestamp": at(1, seconds=5)},
    ]
    events = [
        {
            "offer_id": offer_id,
            "event_name": "Offer Signed",
            "event_timestamp": at(hour),
        }
        for offer_id, hour in [("odd", 30), ("odd", 50), ("plain", 2), ("plain", 50)]
    ]
    signals_df = suspicion.compute_offer_signals(
        table("offers", *offers), table("offer_events", *events), table("offer_changes")
    )
    assert sorted(values(signals_df, "offer_id", "backdated_hours", "clockwork")) == [
        ("odd", 27, 1),
        ("plain", 0, 0),
    ]


def test_high_anomaly_scores_agree_with_manual_reviews(large_sample):
    bands = estimates.suspicion_backtest(
        large_sample.spark, large_sample.folder
    ).collect()
    lowest_band = min(bands)
    assert lowest_band.recall_pct == 100 and lowest_band.precision_pct < 15
    assert any(
        band.precision_pct > 40 and band.recall_pct > 70
        for band in bands
        if band.reviewed
    )


def test_approx_active_candidates_are_within_three_percent(large_sample):
    ids_by_day = defaultdict(list)
    events = large_sample.events.select("candidate_id", "event_timestamp").dropna()
    for candidate_id, ts in events.toPandas().itertuples(index=False):
        ids_by_day[ts.date()].append(candidate_id)

    actual = collect_records(activity.approx_active_candidates(large_sample.events))
    assert {row["day"]: row["events"] for row in actual} == {
        d: len(ids) for d, ids in ids_by_day.items()
    }
    for row in actual:
        for window_days in (1, 7, 28):
            exact = len(
                set().union(
                    *(
                        ids_by_day[row["day"] - timedelta(days=n)]
                        for n in range(window_days)
                    )
                )
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact, rel=0.03, abs=1
            )


def test_approx_latency_percentiles_are_observed_values_within_rank_error(large_sample):
    latencies = defaultdict(list)
    for offer in run_duckdb_query(
        large_sample.folder, "FROM offers WHERE created_timestamp IS NOT NULL"
    ):
        for from_stage, to_stage in STAGE_TRANSITIONS:
            start = offer[from_stage.column]
            end = offer[to_stage.column]
            if start and end and start <= end:
                week = offer["created_timestamp"].strftime("%Y-W%W")
                latencies[week, to_stage.name].append(
                    (end - start) // timedelta(seconds=1)
                )

    actual = values(
        latency.approx_stage_latency_percentiles(large_sample.offers.repartition(8))
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in latencies.items()
    }
    for week, stage, count, *percentiles in actual:
        sorted_latencies = np.sort(latencies[week, stage])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = np.flatnonzero(sorted_latencies == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1
