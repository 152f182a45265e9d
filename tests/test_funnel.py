"""Tests for funnel metrics against hand-calculated values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, localtimestamp, when

from offertrail.lifecycle import STAGE_COLUMNS
from offertrail.operators import candidates, cohorts, funnel, overview, trends
from tests.support import at, values


@pytest.fixture(scope="module")
def offers(table):
    """Return four offers that reach one, two, four and five funnel stages, respectively."""
    start = datetime(2026, 1, 1)
    rows = [
        {
            "offer_id": f"o{n}",
            "candidate_id": f"c{n}",
            **dict.fromkeys(STAGE_COLUMNS[:n], start),
        }
        for n in (1, 2, 4, 5)
    ]
    return table("offers", *rows)


def test_funnel_counts_conversion_rates_and_dropoff(offers):
    assert values(funnel.funnel_counts(offers)) == [(4, 3, 2, 2, 1)]
    assert values(funnel.conversion_rates(offers)) == [(75.0, 66.67, 100.0, 50.0, 25.0)]
    assert values(funnel.funnel_dropoff(offers)) == [
        ("Created", 4, None, None),
        ("Sent", 3, 1, 25.0),
        ("Viewed", 2, 1, 33.33),
        ("Signed", 2, 0, 0.0),
        ("Accepted", 1, 1, 50.0),
    ]


def test_new_years_day_is_in_week_zero(offers):
    assert values(trends.daily_conversion(offers)) == [(date(2026, 1, 1), 4, 1, 25.0)]
    assert values(cohorts.weekly_cohort_acceptance(offers)) == [
        ("2026-W00", 4, 1, 25.0)
    ]


def test_conversion_rates_on_larger_dataset(spark):
    counts = dict(zip(STAGE_COLUMNS, (10008, 9697, 8222, 5150, 4777), strict=True))
    offers = spark.range(10008).withColumns(
        {
            name: when(col("id") < count, localtimestamp())
            for name, count in counts.items()
        }
    )
    assert values(funnel.conversion_rates(offers)) == [
        (96.89, 84.79, 62.64, 92.76, 47.73)
    ]


def test_metric_dictionary_contains_current_values(offers, table):
    statuses = ["Completed", "Scheduled", "completed"]
    interviews = table(
        "interviews", *({"interview_status": status} for status in statuses)
    )
    metrics = overview.metric_dictionary(offers, interviews).collect()
    assert [metric[:3] for metric in metrics] == [
        (1, "Total Offers", 4.0),
        (2, "Send Rate %", 75.0),
        (3, "View Rate %", 66.67),
        (4, "Sign Rate %", 100.0),
        (5, "Acceptance Rate %", 50.0),
        (6, "Overall Offer->Acceptance %", 25.0),
        (7, "Interview Scheduled Count", 3.0),
        (8, "Interview Completion Rate", 33.33),
    ]
    assert all(metric.source and metric.decision for metric in metrics)


def test_acceptance_rate_at_threshold_does_not_trigger_alert(table):
    def get_alerts(*daily_acceptances: int) -> list[tuple]:
        rows = [
            {
                "created_timestamp": at(days=day),
                "accepted_timestamp": at() if n < count else None,
            }
            for day, count in enumerate(daily_acceptances)
            for n in range(10)
        ]
        return values(trends.acceptance_drop_alerts(table("offers", *rows)))

    assert get_alerts(8, 6, 1, 9) == []
    assert get_alerts(8, 5, 1, 9) == [
        (date(2026, 1, 6), date(2026, 1, 7), 2, 20, 6, 0.8)
    ]


def test_recent_candidate_funnel_matches_first_rows_of_full_report(awkward):
    report = values(candidates.acceptance_report(awkward.candidates, awkward.offers))
    for limit in (1, 17):
        recent_df = candidates.recent_candidate_funnel(
            awkward.candidates, awkward.offers, limit
        )
        assert values(recent_df) == report[:limit]
