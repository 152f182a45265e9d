"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest

from offertrail.operators import verification
from offertrail.plans.catalog import QUERIES
from tests.support import get_executed_plan


@pytest.fixture
def plan(sample):
    return lambda query: get_executed_plan(QUERIES[query](sample.spark, sample.folder))


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        ("verify_offers", 1, 0),
        ("seal_offers", 1, 0),
        ("stage_sequence_audit", 1, 0),
        ("sample_sealed_offer", 1, 0),
        ("funnel_dropoff", 1, 1),
        ("weekly_worst_stage", 1, 1),
        ("reconcile_offers_with_events", 2, 1),
        ("candidate_furthest_stage", 2, 2),
        ("orphan_events", 2, 2),
        ("constraint_audit", 4, 8),
        ("offer_pace_segments", 0, 0),
    ],
)
def test_scan_and_shuffle_counts(plan, query, scans, shuffles):
    plan_text = plan(query)
    assert (
        plan_text.count("FileScan"),
        len(re.findall(r"\bExchange ", plan_text)),
    ) == (scans, shuffles)


def test_scan_prunes_unused_columns(plan):
    assert "ReadSchema: struct<candidate_id:string>" in plan("duplicate_offers")


def test_filters_are_pushed_down_to_scan(plan, sample):
    assert "PushedFilters: [In(offer_status" in plan("missing_hash_offers")
    lookup_df = verification.verify_offer_ids(sample.offers, "o1", "o2")
    assert "In(offer_id, [o1,o2])" in get_executed_plan(lookup_df)


def test_top_n_queries_avoid_full_sort(plan):
    for query in ("recent_candidate_funnel", "upcoming_interviews"):
        assert "TakeOrderedAndProject" in plan(
            query
        ) and "rangepartitioning" not in plan(query)
    assert re.search(r"WindowGroupLimit .*Partial", plan("audit_sample_by_week"))


@pytest.fixture(scope="module")
def empty_results(empty, start_all):
    return start_all(lambda name: QUERIES[name](empty.spark, empty.folder).collect())
