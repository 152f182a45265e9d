"""Tests that streaming jobs match batch results across micro-batches, a crash and a restart."""

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offertrail import Store
from offertrail.plans.catalog import QUERIES, sql_definition
from offertrail.plans.defaults import AS_OF
from offertrail.streaming import candidates, ingest, monitors, offers
from tests.support import (
    assert_same_records,
    assert_valid_slot,
    at,
    collect_records,
    run_duckdb_query,
    values,
    write_table,
)

JOBS = {
    "stream_funnel_counts": lambda _, out: monitors.FunnelCounts(out.spark, out.folder),
    "stream_freshness": lambda _, out: monitors.FreshnessMonitor(out.spark, out.folder),
    "stream_rolling_acceptance": lambda _, out: monitors.RollingAcceptance(
        out.spark, out.folder
    ),
    "stream_last_event_per_offer": lambda _, out: offers.LastEventPerOffer(
        out.spark, out.folder
    ),
    "stream_offer_state": lambda _, out: offers.OfferState(out.spark, out.folder),
    "stream_sign_to_accept": lambda _, out: offers.SignToAccept(
        out.spark, out.folder, AS_OF
    ),
    "stream_verify_changes": lambda _, out: offers.ChangeVerifier(
        out.spark, out.folder
    ),
    "stream_ingest_events": lambda _, out: ingest.EventIngest(out.spark, out.folder),
    "stream_candidate_sessions": lambda _, out: candidates.CandidateSessions(
        out.spark, out.folder
    ),
    "stream_auto_schedule": lambda _, out: candidates.AutoSchedule(
        out.spark, out.folder, out
    ),
    "stream_orphan_events": lambda source, out: ingest.OrphanEventMonitor(
        out.spark, out.folder, source.candidates, source.offers
    ),
}


def run_with_crash_and_restart(
    spark, job_name: str, tables: dict, base_dir: Path
) -> tuple[list[dict], Store]:
    """Run a job on three input files, crashing after batch two is written but before it commits."""
    source = Store(spark, str(base_dir / "in"))
    output = Store(spark, str(base_dir / "out"))
    stream_table = (
        "offer_changes" if job_name == "stream_verify_changes" else "offer_events"
    )
    for static_table in ("candidates", "offers", "interviews"):
        write_table(base_dir / "in", static_table, tables[static_table])
    write_table(base_dir / "out", "interviews", tables["interviews"])
    for part in (0, 1):
        write_table(
            base_dir / "in", stream_table, tables[stream_table][part::3], part=str(part)
        )

    job = JOBS[job_name](source, output)
    original_publish = job.publish

    def crash_after_second_batch(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped on purpose")

    job.publish = crash_after_second_batch
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(source.stream(stream_table, files_per_batch=1))

    if isinstance(job, ingest.EventIngest):
        assert job.log.compact(AS_OF.date())

    write_table(base_dir / "in", stream_table, tables[stream_table][2::3], part="2")
    # Simulate a late-arriving file whose modification time is years in the past.
    os.utime(Path(source.path(stream_table), "part-2.parquet"), (10**9, 10**9))
    return (
        collect_records(QUERIES[job_name](spark, source.folder, output.folder)),
        output,
    )


@pytest.fixture(scope="module")
def runs(spark, awkward_rows, tmp_path_factory, start_all):
    root_dir = tmp_path_factory.mktemp("streams")
    return start_all(
        lambda name: run_with_crash_and_restart(
            spark.newSession(), name, awkward_rows, root_dir / name
        )
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if sql_definition(QUERIES[name])]
)
def test_stream_matches_batch_sql_definition(runs, awkward, name):
    actual, _ = runs[name].result()
    assert_same_records(
        actual, run_duckdb_query(awkward.folder, sql_definition(QUERIES[name]))
    )


@pytest.mark.parametrize("name", ["stream_auto_schedule"])
def test_each_accepted_candidate_is_booked_exactly_once(runs, awkward_rows, name):
    acceptance_times = defaultdict(set)
    for event in awkward_rows["offer_events"]:
        if event["event_name"] == "Offer Accepted" and event["event_timestamp"]:
            acceptance_times[event["candidate_id"]].add(event["event_timestamp"])
    existing_rows = awkward_rows["interviews"]
    unscheduled_ids = (
        acceptance_times.keys()
        - {row["candidate_id"] for row in existing_rows}
        - {None}
    )

    bookings, output = runs[name].result()
    assert sorted(row["candidate_id"] for row in bookings) == sorted(unscheduled_ids)
    assert len({row["interview_id"] for row in bookings}) == len(unscheduled_ids) > 10
    for row in bookings:
        assert row["accepted_timestamp"] in acceptance_times[row["candidate_id"]]
        assert_valid_slot(row)
    appended_rows = [
        {column: row[column] for column in existing_rows[0]} for row in bookings
    ]
    assert_same_records(
        collect_records(output.interviews), existing_rows + appended_rows
    )


@pytest.mark.parametrize("name", ["stream_ingest_events"])
def test_ingested_event_log_is_partitioned_by_day(runs, name):
    events, output = runs[name].result()
    expected_partitions = {
        f"event_day={row['event_day']}" for row in events if row["outcome"] == "STORED"
    }
    assert {
        path.name for path in Path(output.folder, "log").glob("event_day=*")
    } == expected_partitions


def test_running_freshness_monitor_reports_stale_without_new_batches(spark, tmp_path):
    write_table(tmp_path, "offer_events", [{"event_id": "e1", "event_timestamp": at()}])
    monitor = monitors.FreshnessMonitor(spark, str(tmp_path / "monitor"))
    assert values(monitor.verdicts([at()]), "status", "total_events") == [("FAIL", 0)]

    query = monitor.start(
        Store(spark, str(tmp_path)).stream("offer_events"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(monitor.verdicts([at(24), at(25)]), "status") == [
            ("PASS",),
            ("STALE",),
        ]
    finally:
        query.stop()
