"""Tests for event transitions, the ordered event funnel and sessionization."""

from offertrail import Store
from offertrail.lifecycle import EVENT_NAMES
from offertrail.operators import journeys, sessions
from offertrail.plans.catalog import QUERIES, sql_definition
from tests.support import (
    assert_same_records,
    at,
    collect_records,
    run_duckdb_query,
    values,
)


def test_event_transitions_match_reference_sql_with_hot_keys(awkward, cluster):
    result_df = journeys.event_transitions(
        Store(cluster, awkward.folder).events, busy_above=4
    )
    expected = run_duckdb_query(
        awkward.folder, sql_definition(QUERIES["event_transitions"])
    )
    assert_same_records(collect_records(result_df), expected)


def test_later_event_can_restore_stage_order(table):
    # Map each offer ID to its events as (stage index, event hour) pairs.
    event_logs = {
        "straight": [(0, 1), (1, 1), (2, 2)],
        "viewed again": [(0, 1), (2, 2), (1, 3), (2, 4)],
        "viewed too early": [(0, 1), (2, 2), (1, 3)],
        "never created": [(1, 1), (2, 2)],
    }
    events = [
        {
            "offer_id": offer_id,
            "event_name": EVENT_NAMES[stage],
            "event_timestamp": at(hour),
        }
        for offer_id, log in event_logs.items()
        for stage, hour in log
    ]
    funnel_df = journeys.ordered_event_funnel(table("offer_events", *events))
    counts = values(funnel_df, "offers_logged", "offers_in_order")
    assert counts == [(3, 3), (4, 3), (4, 2), (0, 0), (0, 0), (0, 0)]


def test_late_arriving_event_merges_two_sessions(table):
    def make_view_events(*minutes: int):
        view = {"candidate_id": "c1", "event_name": "Offer Viewed"}
        return table(
            "offer_events",
            *(view | {"event_timestamp": at(minutes=m)} for m in minutes)
        )

    initial_df = sessions.candidate_sessions(make_view_events(0, 60))
    assert initial_df.count() == 2
    merged_df = sessions.candidate_sessions(make_view_events(30), earlier=initial_df)
    assert values(merged_df) == [("c1", at(), at(1), 3, 3, False)]
