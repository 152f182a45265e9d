"""Check how many rows jobs read: a small incremental batch must not scan the full history."""

from pathlib import Path

import pytest

from offertrail.functions.times import day_of
from offertrail.jobs.merging import DailyConversion
from offertrail.plans.catalog import QUERIES
from offertrail.sources.day_log import DayPartitionedLog
from tests.support import at, sha256, write_table, write_tables

HISTORY_SIZE = 20_000


def make_activity_tables(id_range: range) -> dict[str, list[dict]]:
    """Build tables with one candidate and one signed, accepted and changed offer per ID."""
    key_records = [
        {"candidate_id": sha256(f"c{n}"), "offer_id": sha256(f"o{n}")} for n in id_range
    ]
    event_id_prefix = f"{id_range.start}-{id_range.step}"
    return {
        "candidates": key_records,
        "offers": key_records,
        "interviews": [
            keys | {"interview_id": keys["offer_id"]} for keys in key_records[::2]
        ],
        "offer_events": [
            keys
            | {
                "event_id": f"{event_id_prefix}{name}{n}",
                "event_name": name,
                "event_timestamp": at(hour),
            }
            for n, keys in zip(id_range, key_records)
            for hour, name in enumerate(["Offer Signed", "Offer Accepted"])
        ],
        "offer_changes": [
            keys
            | {
                "change_id": n * id_range.step,
                "changed_at": at(id_range.start),
                "offer_hash": "x",
            }
            for n, keys in zip(id_range, key_records)
        ],
    }


@pytest.mark.parametrize(
    "query",
    [
        "stream_candidate_sessions",
        "stream_orphan_events",
        "stream_sign_to_accept",
        "stream_auto_schedule",
        "stream_verify_changes",
        "stream_ingest_events",
    ],
)
def test_small_batch_avoids_full_history_scan(spark, rows_read, tmp_path, query):
    def process_batch(start: int) -> int:
        tables = make_activity_tables(range(start, HISTORY_SIZE + 5000, 5000))
        for table_name in ("offer_events", "offer_changes"):
            write_table(
                Path(source_dir), table_name, tables[table_name], part=str(start)
            )
        return rows_read(
            lambda: QUERIES[query](spark, source_dir, str(tmp_path / "out"))
        )

    source_dir = write_tables(
        tmp_path / "in", make_activity_tables(range(HISTORY_SIZE))
    )
    existing_temp_dirs = set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("offertrail-*")
    )
    assert process_batch(1) >= HISTORY_SIZE
    assert process_batch(2) < HISTORY_SIZE / 10
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("offertrail-*"))
        == existing_temp_dirs
    )


def test_incremental_merge_avoids_full_offers_scan(table, rows_read, output):
    daily_conversion = DailyConversion(output.spark, output.folder)
    daily_conversion.start_from(
        table("offers", *make_activity_tables(range(HISTORY_SIZE))["offers"])
    )
    changes_df = table(
        "offer_changes",
        *make_activity_tables(range(1, HISTORY_SIZE + 5000, 5000))["offer_changes"],
    )
    assert rows_read(lambda: daily_conversion.apply(changes_df)) < HISTORY_SIZE / 10
    assert daily_conversion.read().first().offers_created == HISTORY_SIZE + 1


def test_compacting_one_partition_lists_other_partitions_once(table, rows_read, output):
    events_df = table(
        "offer_events", *({"event_timestamp": at(days=day)} for day in range(20))
    )
    events_df = events_df.withColumn("event_day", day_of("event_timestamp"))
    log = DayPartitionedLog(output.spark, output.folder)
    log.append(0, events_df)
    log.append(1, events_df.limit(1))
    # The listing of 21 files is read once, and the fragmented partition's two rows twice.
    assert rows_read(lambda: log.compact(at(days=20).date())) <= 21 + 2 * 2
    assert [partition.files for partition in log.sizes().collect()] == [1] * 20


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        # The second pass reads the staging copy written by the first.
        ("load_csv_tables", {"csv_lines": 2}),
        # Two of these passes read only one key column each.
        ("quarantine_bad_offers", {"offers": 5, "candidates": 1}),
        ("upcoming_interviews", {"interviews": 1, "candidates": 1}),
        # Only two passes read full rows, to validate and to write them. The rest read only keys.
        (
            "enforce_declared_constraints",
            {"candidates": 7, "offers": 6, "interviews": 6, "offer_events": 5.5},
        ),
    ],
)
def test_input_scans_stay_within_budget(sample, rows_read, query, passes):
    row_budget = sum(
        count * sample.read(name).count() for name, count in passes.items()
    )
    assert (
        rows_read(lambda: QUERIES[query](sample.spark, sample.folder))
        <= 1.05 * row_budget
    )
