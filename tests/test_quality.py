"""Tests for data quality checks, focusing on boundary conditions."""

from datetime import timedelta

import pytest

from offertrail.operators import activity, freshness, quality
from tests.support import at, values

OFFER = {"offer_id": "o1", "candidate_id": "c1", "offer_status": "Sent"}
EVENT = {"event_id": "e1", "candidate_id": "c1", "event_timestamp": at()}


@pytest.mark.parametrize(
    ("offers", "event", "verdicts"),
    [
        ([OFFER], EVENT, ("PASS", "PASS", "PASS")),
        ([OFFER, OFFER], EVENT, ("PASS", "PASS", "ATTENTION_NEEDED")),
        (
            [OFFER | {"offer_status": "Signed"}],
            EVENT,
            ("PASS", "PASS", "ATTENTION_NEEDED"),
        ),
        (
            [OFFER | {"accepted_timestamp": at()}],
            EVENT,
            ("PASS", "FAIL", "ATTENTION_NEEDED"),
        ),
        ([OFFER], EVENT | {"candidate_id": None}, ("PASS", "FAIL", "ATTENTION_NEEDED")),
        (
            [OFFER],
            EVENT | {"event_timestamp": at(-25)},
            ("STALE", "PASS", "ATTENTION_NEEDED"),
        ),
    ],
    ids=["clean", "duplicate", "no hash", "accepted unsigned", "orphan", "stale"],
)
def test_any_failed_check_sets_overall_status_to_attention_needed(
    table, offers, event, verdicts
):
    candidates = table("candidates", {"candidate_id": "c1"})
    summary_df = quality.quality_summary(
        candidates, table("offers", *offers), table("offer_events", event), as_of=at()
    )
    assert values(
        summary_df, "freshness_status", "integrity_status", "overall_status"
    ) == [verdicts]


def test_freshness_check_uses_unrounded_age(table):
    events = table("offer_events", EVENT)
    result_df = freshness.freshness_check(events, [at(-3), at(24), at(24, seconds=1)])
    assert values(result_df, "status", "age_hours") == [
        ("PASS", -3.0),
        ("PASS", 24.0),
        ("STALE", 24.0),
    ]


def test_freshness_check_respects_zero_hour_sla(table):
    result_df = freshness.freshness_check(
        table("offer_events", EVENT), [at(), at(1)], sla_hours=0
    )
    assert values(result_df, "status") == [("PASS",), ("STALE",)]


def test_freshness_check_fails_when_all_timestamps_are_null(table):
    result = freshness.freshness_check(
        table("offer_events", {"event_id": "e1"}), [at()]
    ).first()
    assert (result.status, result.age_hours, result.total_events) == ("FAIL", None, 1)
    assert result.reason


def test_gap_equal_to_sla_is_not_reported(table):
    timestamps = [at(1), at(7), at(13) + timedelta(microseconds=1)]
    events = table("offer_events", *({"event_timestamp": ts} for ts in timestamps))
    gaps_df = freshness.freshness_gaps(events, sla_hours=6)
    assert values(gaps_df, "scope", "gap_start", "gap_end") == [
        ("ALL", timestamps[1], timestamps[2])
    ]


def test_missing_hash_check_excludes_declined_offers_unless_requested(table):
    offers = table(
        "offers", OFFER | {"offer_status": "Declined", "signed_timestamp": at()}
    )
    assert quality.missing_hash_offers(offers).count() == 0
    assert quality.missing_hash_offers(offers, statuses=["Declined"]).count() == 1


def test_hot_key_threshold_is_inclusive(table):
    keys = ["a", "a", "b", None, None, None]
    events = table("offer_events", *({"offer_id": key} for key in keys))
    assert values(activity.find_hot_keys(events, one_in=3)) == [("offer_id", "a", 2, 6)]


def test_duplicate_offers_are_sorted_by_count_descending(awkward):
    counts = [
        row.offer_count for row in quality.duplicate_offers(awkward.offers).collect()
    ]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 2
