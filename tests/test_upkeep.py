"""Tests for the ledger, tag rotation, reminders, constraints, compaction and crash recovery."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, translate

from offertrail import Store
from offertrail.functions.times import day_of
from offertrail.jobs import enforcing, sealing
from offertrail.jobs.reminders import Outbox
from offertrail.operators import ledger
from offertrail.plans import upkeep
from offertrail.sources import files
from offertrail.sources.day_log import DayPartitionedLog
from offertrail.sources.schemas import FUNNEL_TABLES
from tests.support import at, compute_offer_hash, sha256, values, write_tables


def make_signed_offer(
    offer_id: str, day_offset: int, offer_hash: str | None = None
) -> dict:
    return {
        "offer_id": offer_id,
        "signed_timestamp": at(days=day_offset),
        "offer_hash": offer_hash,
    }


def make_store(spark, base_dir: Path, **tables: list[tuple]) -> Store:
    """Build a store from tuples in schema order. Omitted trailing columns are null."""
    records_by_table = {
        name: [dict(zip(FUNNEL_TABLES[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
    return Store(spark, write_tables(base_dir, records_by_table))


def test_published_ledger_day_is_immutable_and_audit_detects_later_edits(
    table, output, monkeypatch
):
    offers = [
        make_signed_offer("resealed", 0),
        make_signed_offer("removed", 0, ""),
        make_signed_offer("same", 2, "x"),
        make_signed_offer("next", 3),
    ]
    output.create("offers", table("offers", *offers))
    offer_ledger = sealing.Ledger(output.spark, f"{output.folder}/ledger")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ledger, "entry_roots", None)
        sealing.publish_ledger(output, offer_ledger, date(2026, 1, 8))
    assert offer_ledger.entries().isEmpty()
    assert sealing.publish_ledger(output, offer_ledger, date(2026, 1, 8)) == 0

    tampered_offer = offers[0] | {"candidate_id": "someone else"}
    edited_offers = [
        tampered_offer | {"offer_hash": compute_offer_hash(tampered_offer)},
        make_signed_offer("slipped in", 0, "y"),
        *offers[2:],
    ]
    output.replace("offers", table("offers", *edited_offers))
    assert sealing.publish_ledger(output, offer_ledger, date(2026, 1, 9)) == 1
    assert sorted(
        values(offer_ledger.entries(), "offer_id", "offer_hash", "newly_sealed")
    ) == [
        ("next", compute_offer_hash(offers[3]), True),
        ("removed", "", False),
        ("resealed", compute_offer_hash(offers[0]), True),
        ("same", "x", False),
    ]
    findings_df, daily_status_df = sealing.audit_ledger(
        offer_ledger, output.offers, output
    )
    assert sorted(values(findings_df.drop("signing_day"))) == [
        ("removed", "REMOVED", "", None),
        (
            "resealed",
            "CHANGED",
            compute_offer_hash(offers[0]),
            compute_offer_hash(tampered_offer),
        ),
        ("slipped in", "ADDED", None, "y"),
    ]
    assert values(daily_status_df.orderBy("signing_day"), "holds") == [
        (False,),
        (True,),
        (True,),
    ]


def test_receipts_contain_expected_merkle_proofs_for_three_offers(table):
    a, b, c = sorted(sha256(f"{offer_id}|h") for offer_id in "xyz")
    receipts_df = ledger.seal_receipts(
        table("offers", *(make_signed_offer(offer_id, 0, "h") for offer_id in "xyzz"))
    )
    root = sha256(sha256(a + b) + c)
    expected = [
        (a, f"R{b},R{c}", root),
        (b, f"L{a},R{c}", root),
        (c, f"L{sha256(a + b)}", root),
    ]
    assert sorted(values(receipts_df, "leaf", "proof", "root")) == expected


def test_only_unaltered_receipts_pass_verification(table):
    offers_df = table(
        "offers",
        make_signed_offer("alone", 1, "h"),
        *(make_signed_offer(str(n), 0, "h") for n in range(37)),
    )
    receipts_df = ledger.seal_receipts(offers_df, levels_per_pass=2).cache()
    roots_df = ledger.seal_ledger_roots(offers_df).cache()

    def count_valid(**overrides) -> int:
        return (
            ledger.verify_receipts(receipts_df.withColumns(overrides), roots_df)
            .filter("is_valid")
            .count()
        )

    assert count_valid() == 38
    assert (
        count_valid(proof=translate("proof", "LR", "RL"))
        == count_valid(proof=lit(""))
        == 1
    )
    assert (
        count_valid(offer_id=lit("other"))
        == count_valid(offer_hash=lit(None).cast("string"))
        == 0
    )
    assert count_valid(proof=concat("proof", lit(","))) == 0
    assert count_valid(proof=lit(""), root=col("leaf")) == 1


def test_tag_rotation_records_replaced_hashes_and_is_idempotent(table, output):
    valid_offer = make_signed_offer("honest", 0)
    rows = [
        valid_offer | {"offer_hash": compute_offer_hash(valid_offer)},
        make_signed_offer("tampered", 0, "x"),
        make_signed_offer("bare", 0),
    ]
    output.create("offers", table("offers", *rows))
    for expected_count in (1, 0):
        assert (
            sealing.rotate_tag(output, "OFFER_V1", "NEW").filter("resealed").count()
            == expected_count
        )
        hashes = dict(values(output.offers, "offer_id", "offer_hash"))
        assert hashes == {
            "honest": compute_offer_hash(valid_offer, "NEW"),
            "tampered": "x",
            "bare": None,
        }
        audit_rows = values(output.read(sealing.REPLACED_SEALS_TABLE))
        assert audit_rows == [
            (
                "honest",
                compute_offer_hash(valid_offer),
                compute_offer_hash(valid_offer, "NEW"),
            )
        ]


def test_reminder_is_queued_once_per_upcoming_interview(table, output):
    slots = [
        ("now", "c1", 0),
        ("edge", "c1", 48),
        ("later", "c1", 49),
        ("mute", "c2", 1),
        ("lost", None, 30),
    ]
    columns = ("interview_id", "candidate_id", "schedule_time", "interview_status")
    rows = [
        dict(zip(columns, (interview_id, candidate_id, at(hours), "Scheduled")))
        for interview_id, candidate_id, hours in slots * 2
    ]
    emails = [("c1", "b@x.test"), ("c1", " Z@x.test "), ("c1", "@"), ("c2", "a@b@c")]
    candidates_df = table(
        "candidates",
        *(
            {"candidate_id": candidate_id, "email": email}
            for candidate_id, email in emails
        ),
    )
    outbox = Outbox(output.spark, output.folder)
    interviews_df = table("interviews", *rows)
    assert outbox.queue(interviews_df, candidates_df, at()) == {
        "READY": 1,
        "NO_ADDRESS": 1,
        "NO_CANDIDATE": 1,
    }
    assert outbox.queue(interviews_df, candidates_df, at()) == {}
    assert outbox.queue(interviews_df, candidates_df, at(24)) == {"READY": 1}
    assert sorted(values(outbox.read(), "interview_id", "queued_at", "email")) == [
        ("edge", at(), "Z@x.test"),
        ("later", at(24), "Z@x.test"),
        ("lost", at(), None),
        ("mute", at(), None),
    ]


def test_enforce_constraints_is_lossless_and_idempotent(awkward, output, tmp_path):
    rerun_output = Store(output.spark, str(tmp_path / "again"))
    enforcing.enforce_constraints(awkward, output)
    enforcing.enforce_constraints(output, rerun_output)
    for name, schema in FUNNEL_TABLES.items():
        valid_rows = values(output.read(name))
        rejected_rows = values(output.read(f"rejected_{name}", schema))
        assert Counter(valid_rows + rejected_rows) == Counter(
            values(awkward.read(name))
        )
        assert valid_rows and Counter(values(rerun_output.read(name))) == Counter(
            valid_rows
        )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_enforce_constraints_rejects_nulls_duplicates_and_orphans(
    output, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda key: isnull(key).cast("bigint"))
    # The candidate details are synthetic test data.
    candidate_fields = ("Ann", "ann@x.test", "Active", at())
    event_fields = ("Offer Sent", at())
    source = make_store(
        output.spark,
        tmp_path / "source",
        candidates=[
            ("a", *candidate_fields),
            ("a", *candidate_fields),
            ("a",),
            ("", *candidate_fields),
            (None, *candidate_fields),
            ("b",),
        ],
        offers=[
            ("a", "a", "Sent"),
            ("a", "a", "Signed", "h"),
            ("o", "b", "Sent"),
            ("p", "", ""),
        ],
        interviews=[
            ("i", "b", at(), "Scheduled"),
            ("i", "a", None, "Z"),
            ("i", "a", None, "Y"),
        ],
        offer_events=[
            *[("copied", "a", "a", *event_fields)] * 3,
            *[("orphan", "b", "o", *event_fields)] * 2,
            *[(None, "a", "a", *event_fields)] * 2,
            ("bare", None, None, *event_fields),
            ("lost", None, "o", *event_fields),
            ("swapped", "p", "", *event_fields),
            ("untimed", "b", "o", "Offer Sent"),
        ],
    )
    enforcing.enforce_constraints(source, output)
    assert Counter(values(enforcing.read_row_outcomes(output))) == {
        ("candidates", "a", 0, "KEPT"): 1,
        ("candidates", "a", 0, "REPEATED_KEY"): 1,
        ("candidates", "a", 4, "NULL_FIELD"): 1,
        ("candidates", "", 0, "KEPT"): 1,
        ("candidates", None, 1, "NULL_FIELD"): 1,
        ("candidates", "b", 4, "NULL_FIELD"): 1,
        ("offers", "a", 5, "KEPT"): 1,
        ("offers", "a", 6, "REPEATED_KEY"): 1,
        ("offers", "o", 6, "NO_CANDIDATE"): 1,
        ("offers", "p", 6, "KEPT"): 1,
        ("interviews", "i", 0, "NO_CANDIDATE"): 1,
        ("interviews", "i", 1, "KEPT"): 1,
        ("interviews", "i", 1, "REPEATED_KEY"): 1,
        ("offer_events", "copied", 0, "KEPT"): 1,
        ("offer_events", "copied", 0, "REPEATED_KEY"): 2,
        ("offer_events", "orphan", 0, "NO_CANDIDATE"): 2,
        ("offer_events", None, 1, "NULL_FIELD"): 2,
        ("offer_events", "bare", 2, "KEPT"): 1,
        ("offer_events", "lost", 1, "NO_OFFER"): 1,
        ("offer_events", "swapped", 0, "NO_CANDIDATE"): 1,
        ("offer_events", "untimed", 1, "NULL_FIELD"): 1,
    }
    assert values(output.interviews) == [("i", "a", None, "Y")]


@pytest.mark.parametrize(
    ("broken", "row"),
    [
        ("candidates", ("c",)),
        ("offers", ("o", "c")),
        ("offers", ("new", "o")),
        ("interviews", ("c", "c")),
        ("interviews", ("new", "o")),
        ("offer_events", ("o", "c", "o")),
        ("offer_events", ("new", "o", "o")),
        ("offer_events", ("new", "c", "c")),
    ],
)
def test_key_violation_is_detected_when_value_appears_in_other_columns(
    spark, tmp_path, broken, row
):
    tables = {
        "candidates": [("c",)],
        "offers": [("o", "c")],
        "interviews": [("c", "c")],
        "offer_events": [("o", "c", "o"), ("c", None, None)],
    }
    tables[broken].append(row)
    with pytest.raises(RuntimeError, match=rf"\['{broken}'\]"):
        enforcing._validate_keys(make_store(spark, tmp_path, **tables))


def test_log_compaction_preserves_all_events(awkward, awkward_rows, output):
    daily_stats = upkeep.compact_event_log(
        awkward.spark, awkward.folder, output.folder
    ).collect()
    events = awkward_rows["offer_events"]
    timestamps = [event["event_timestamp"] for event in events]
    assert {day.event_day: day.event_rows for day in daily_stats} == Counter(
        ts and ts.date() for ts in timestamps
    )
    assert all(day.files == 1 for day in daily_stats if day.closed)
    stored_df = (
        DayPartitionedLog(output.spark, f"{output.folder}/log").read().drop("event_day")
    )
    assert Counter(values(stored_df)) == Counter(values(awkward.events))


def test_log_recovers_from_crashes_and_skips_unnecessary_rewrites(
    table, tmp_path, monkeypatch
):
    timestamps = [None, at(), at(), at(24)]
    events_df = table("offer_events", *({"event_timestamp": ts} for ts in timestamps))
    events_df = events_df.withColumn("event_day", day_of("event_timestamp"))
    log = DayPartitionedLog(events_df.sparkSession, str(tmp_path))
    today = at(24).date()
    original_move = files.move

    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("event_day=*/*.parquet"))

    def fail_on_open_partition(spark, path: str, target: str) -> None:
        if str(today) in path:
            raise InterruptedError
        original_move(spark, path, target)

    def fail_after_one_row(self, df, plan) -> None:
        original_rewrite(self, df.limit(1), plan)
        raise InterruptedError

    log.append(0, events_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_open_partition)
        log.append(1, events_df)
    assert Counter(values(log.read())) == Counter(values(events_df) * 2)
    log.append(1, events_df)
    open_partition_files = {
        path for path in list_data_files() if str(today) in path.parent.name
    }

    original_rewrite = DayPartitionedLog._rewrite
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedLog, "_rewrite", fail_after_one_row)
        log.compact(today)
    assert Counter(values(log.read())) == Counter(values(events_df) * 2)
    log.compact(today)
    files_after_compaction = list_data_files()
    assert (
        len(open_partition_files) == 2
        and open_partition_files < files_after_compaction
        and len(files_after_compaction) == 4
    )
    assert log.compact(today) == [] and list_data_files() == files_after_compaction
    assert Counter(values(log.read())) == Counter(values(events_df) * 2)


@pytest.mark.parametrize("time", [None, at(), datetime(1, 1, 1)])
def test_partition_is_recompacted_when_its_files_shrink(
    table, tmp_path, monkeypatch, time
):
    rows = [
        {"event_id": event_id, "event_timestamp": time}
        for event_id in [None, "", *"aabcdefg"]
    ]
    events_df = table("offer_events", *rows).withColumn(
        "event_day", day_of("event_timestamp")
    )
    log = DayPartitionedLog(events_df.sparkSession, f"{tmp_path}/a log/")
    for batch_id in range(4):
        log.append(batch_id, events_df)
    initial_stats = log.sizes().first()
    # The first compaction pass targets two files, and the second targets one.
    monkeypatch.setattr(
        "offertrail.sources.day_log._TARGET_FILE", initial_stats.bytes // 2
    )
    assert log.compact(at(24).date()) == [initial_stats.event_day]
    assert values(log.sizes(), "event_day", "files") == [(time and time.date(), 1)]
    stored_df, input_df = (df.drop("event_timestamp") for df in (log.read(), events_df))
    assert Counter(values(stored_df)) == Counter(values(input_df) * 4)
