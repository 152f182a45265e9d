"""Tests for interview planning and booking."""

import math
import shutil
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from offertrail import Store
from offertrail.jobs import booking
from offertrail.operators import interviews, scheduling
from offertrail.plans import stored
from tests.support import assert_valid_slot, at, collect_records, values, write_tables


@pytest.fixture(scope="module")
def pending(awkward_rows) -> Counter:
    """Count accepted offers with a non-null candidate ID and no interview, including duplicates."""
    excluded_ids = {row["candidate_id"] for row in awkward_rows["interviews"]} | {None}
    return Counter(
        answered(row)
        for row in awkward_rows["offers"]
        if row.get("accepted_timestamp") and row["candidate_id"] not in excluded_ids
    )


def answered(row) -> tuple:
    return row["candidate_id"], row["offer_id"], row["accepted_timestamp"]


def add_business_days(day: date, num_days: int) -> date:
    return np.busday_offset(day, num_days, roll="backward").item()


def test_each_pending_row_gets_own_slot_regardless_of_row_order(awkward, pending):
    plan = scheduling.plan_interviews(awkward.offers, awkward.interviews).collect()
    assert Counter(map(answered, plan)) == pending and max(pending.values()) > 1
    assert len({row.interview_id for row in plan}) == len(plan)
    for row in plan:
        assert_valid_slot(row)
    repartitioned_dfs = awkward.offers.repartition(3), awkward.interviews.repartition(2)
    assert set(scheduling.plan_interviews(*repartitioned_dfs).collect()) == set(plan)


def test_business_day_slots_are_evenly_distributed_and_skip_weekends(table):
    rows = [
        {"candidate_id": "c", "accepted_timestamp": at(n % 170)} for n in range(2_000)
    ]
    offers_df = table("offers", *rows)
    plan = scheduling.plan_interviews_business_days(
        offers_df, table("interviews")
    ).collect()
    assert len({row.interview_id for row in plan}) == len(rows)
    for row in plan:
        start = row.accepted_timestamp + timedelta(seconds=row.offset_seconds)
        assert row.schedule_time.time() == start.time()
        assert row.schedule_time.date() == add_business_days(
            start.date(), row.business_days
        )
    bucket_counts = Counter(
        (row.business_days, row.offset_seconds // 14_401) for row in plan
    )
    assert bucket_counts.keys() == {
        (days, half) for days in (2, 3, 4, 5) for half in (0, 1)
    }
    assert all(200 < count < 300 for count in bucket_counts.values())


def test_rebooked_offer_does_not_reuse_reassigned_interview_id(table):
    offers_df = table(
        "offers", {"offer_id": "o1", "candidate_id": "c1", "accepted_timestamp": at()}
    )
    (original,) = collect_records(
        scheduling.plan_interviews(offers_df, table("interviews"))
    )
    reassigned_df = table("interviews", original | {"candidate_id": "c2"})
    (rebooked,) = collect_records(scheduling.plan_interviews(offers_df, reassigned_df))
    assert rebooked["interview_id"] != original["interview_id"]


@pytest.mark.parametrize("given_capacity", [None, 1])
def test_load_levelling_matches_sequential_fifo_scheduling(sample, given_capacity):
    unscheduled_df = interviews.unscheduled_accepted(
        sample.offers, sample.interviews
    ).dropna()
    queue = unscheduled_df.groupBy("candidate_id").agg(
        F.min("accepted_timestamp").alias("accepted")
    )
    queue = sorted(values(queue, "accepted", "candidate_id"))
    earliest_days = {
        add_business_days(accepted_at.date(), 2) for accepted_at, _ in queue
    }
    capacity = given_capacity or math.ceil(len(queue) / len(earliest_days))
    daily_load, expected = Counter(), []
    for accepted_at, candidate_id in queue:
        day = earliest_day = add_business_days(accepted_at.date(), 2)
        while daily_load[day] == capacity:
            day = add_business_days(day, 1)
        daily_load[day] += 1
        is_late = day > add_business_days(accepted_at.date(), 5)
        expected.append(
            (candidate_id, accepted_at, earliest_day, day, capacity, is_late)
        )

    levelled_df = scheduling.level_interview_load(
        sample.offers, sample.interviews, given_capacity
    )
    assert sorted(values(levelled_df)) == sorted(expected)


def test_upcoming_interviews_limit_returns_prefix_of_full_result(awkward):
    def collect_upcoming(**options) -> list:
        upcoming_df = interviews.upcoming_interviews(
            awkward.interviews, awkward.candidates, **options
        )
        return upcoming_df.collect()

    all_rows = collect_upcoming(limit=10_000)
    future_rows = [
        row for row in all_rows if row.schedule_time and row.schedule_time >= at()
    ]
    assert collect_upcoming(limit=9) == all_rows[:9]
    assert collect_upcoming(limit=13, after=at()) == future_rows[:13] != all_rows[:13]


def test_booking_is_idempotent_and_preserves_existing_interviews(
    awkward, awkward_rows, pending, output
):
    bookings = stored.auto_schedule_interviews(
        awkward.spark, awkward.folder, output.folder
    ).collect()
    assert Counter(map(answered, bookings)) == pending

    rerun_result = booking.book_interviews(awkward.offers, output)
    accepted_offers = [
        row for row in awkward_rows["offers"] if row.get("accepted_timestamp")
    ]
    assert rerun_result.created == 0
    assert (
        rerun_result.without_candidate
        == sum(row["candidate_id"] is None for row in accepted_offers)
        > 0
    )
    appended_rows = [
        tuple(row[column] for column in awkward.interviews.columns) for row in bookings
    ]
    assert Counter(values(output.interviews)) == Counter(
        values(awkward.interviews) + appended_rows
    )


def test_booking_recovers_from_partial_append(spark, tmp_path, monkeypatch):
    offer = {"offer_id": "o1", "candidate_id": "c1", "accepted_timestamp": at()}
    store = Store(spark, write_tables(tmp_path, {"offers": [offer] * 3}))
    original_append = Store.append

    def fail_after_one_row(self, name, df):
        original_append(self, name, df.limit(1))
        # A killed write also leaves the output of its completed tasks in the staging directory.
        staging_dir = Path(
            self.path(name), "_temporary/0/task_20260101000000_0001_m_000000"
        )
        shutil.copytree(booking.booking_journal(self).path(1), staging_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append", fail_after_one_row)
        booking.book_interviews(store.offers, store)

    assert booking.book_interviews(store.offers, store).created == 2
    interview_ids = values(store.interviews, "interview_id")
    assert len(interview_ids) == len(set(interview_ids)) == 3


def test_old_bookings_are_not_replayed_after_table_reload(table, output):
    def reload_and_book(candidate_id: str) -> None:
        output.replace("interviews", table("interviews"))
        offers_df = table(
            "offers", {"candidate_id": candidate_id, "accepted_timestamp": at()}
        )
        booking.book_interviews(offers_df, output)

    reload_and_book("first")
    reload_and_book("second")
    assert values(output.interviews, "candidate_id") == [("second",)]
