"""Tests for CSV ingestion and the end-to-end pipeline from load to export."""

import csv
import re
from collections import Counter
from datetime import datetime

import pytest

from offertrail import Store
from offertrail.jobs import booking, exports, handover, loading
from offertrail.plans import stored
from offertrail.sources.csv_lines import read_lines
from offertrail.sources.schemas import FUNNEL_TABLES, TIMESTAMP
from tests.support import at, collect_records, values

# Synthetic CSV lines, most of them intentionally malformed.
CSV_LINES = [
    ("interviews", "interview_id,candidate_id,schedule_time,interview_status"),
    ("interviews", '"interview_id",candidate_id,schedule_time,interview_status'),
    ("interviews", 'i1,"c,""1""","2026-03-08 02:30:00", padded\\ '),
    ("interviews", ',"",2026-02-30T00:00:00,""""'),
    ("interviews", ",,,"),
    ("interviews", 'i2,"' + 'long "" ' * 20_000 + '",,🌱'),
    ("interviews", ""),
    ("interviews", "i3,c3,"),
    ("interviews", "i3,c3,,Scheduled,"),
    ("interviews", "i3;c3;;Scheduled"),
    ("interviews", 'i3,"c3,,Scheduled'),
    ("interviews", 'i3,c"3,,Scheduled'),
    ("interviews", 'i3, "c3",,Scheduled'),
    ("interviews", 'i3,"c"3,,Scheduled'),
    ("Interviews", "i3,c3,,Scheduled"),
]


def make_csv_lines_df(table, lines):
    return table(
        "csv_lines",
        *(
            {
                "line_id": n,
                "table_name": name,
                "file_name": "made-up.csv",
                "line_text": text,
            }
            for n, (name, text) in enumerate(lines)
        ),
    )


def parse_csv_line_strict(text: str) -> list[str]:
    """Return a CSV line's fields, or an empty list if they do not round-trip to the same line."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return []
    remaining = text + ","
    for field in fields:
        needs_quotes = remaining.startswith('"') or '"' in field
        serialized = (
            '"' + field.replace('"', '""') + '",' if needs_quotes else field + ","
        )
        if not remaining.startswith(serialized):
            return []
        remaining = remaining[len(serialized) :]
    return fields


def parse_timestamp(text: str) -> datetime | None:
    try:
        is_iso = re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d", text)
        return datetime(*map(int, re.findall(r"\d+", text))) if is_iso else None
    except ValueError:
        return None


def expected_outcomes(lines: list[dict]) -> dict[int, dict]:
    """Return the expected load outcome of each non-header line by ID, omitting null columns."""
    csv.field_size_limit(10**6)
    outcomes = {}
    for line in lines:
        schema, fields = FUNNEL_TABLES.get(line["table_name"]), parse_csv_line_strict(
            line["line_text"]
        )
        row = {
            "line_id": line["line_id"],
            "table_name": line["table_name"],
            "outcome": "REJECTED",
        }
        if schema and line["line_text"] == ",".join(schema.names):
            continue
        if schema and len(fields) == len(schema):
            non_empty = [
                (column, text)
                for column, text in zip(schema, fields, strict=True)
                if text
            ]
            parsed = {
                c.name: parse_timestamp(text) if c.dataType == TIMESTAMP else text
                for c, text in non_empty
            }
            row |= parsed | {
                "outcome": "LOADED",
                "bad_times": list(parsed.values()).count(None),
            }
        outcomes[line["line_id"]] = without_nulls(row)
    return outcomes


def without_nulls(row: dict) -> dict:
    return {name: value for name, value in row.items() if value is not None}


def assert_outcomes(actual_df, lines_df) -> None:
    rows = sorted(
        map(without_nulls, collect_records(actual_df)), key=lambda row: row["line_id"]
    )
    assert rows == [
        row for _, row in sorted(expected_outcomes(collect_records(lines_df)).items())
    ]


def test_csv_load_rejects_malformed_lines_and_overwrites_previous_load(
    sample, table, output
):
    outcomes_df = stored.load_csv_tables(sample.spark, sample.folder, output.folder)
    assert_outcomes(outcomes_df, sample.read("csv_lines"))

    loading.load_csv_lines(make_csv_lines_df(table, CSV_LINES), output)
    assert_outcomes(
        loading.read_line_outcomes(output), make_csv_lines_df(table, CSV_LINES)
    )
    rejected_df = output.read(loading.REJECTED_LINES_TABLE).orderBy("line_id")
    assert values(rejected_df, "table_name", "line_text") == CSV_LINES[6:]


def test_csv_load_handles_nonstandard_headers_timestamps_and_quoting(output, tmp_path):
    # Synthetic CSV file with intentionally malformed records.
    (tmp_path / "events.csv").write_text(
        "event_id,candidate_id,offer_id,event_name,timestamp\n"
        "e1,,,twice,2026-01-05 09:30:00\n"
        "e1,,,twice,2026-01-05 09:30:00\n"
        "\n"
        'e2,,,"two\nlines",n/a\n'
        'e3,,,"one\ntoo many",,extra\n'
        'e4,,,"unclosed\n'
        "e5,,, after ,\n"
    )
    loading.load_csv_files({"offer_events": str(tmp_path / "events.csv")}, output)
    outcomes_df = loading.read_line_outcomes(output)
    loaded_df = outcomes_df.filter("outcome = 'LOADED'")
    assert sorted(
        values(loaded_df, "event_id", "event_name", "event_timestamp", "bad_times")
    ) == [
        ("e1", "twice", at(9.5), 0),
        ("e1", "twice", at(9.5), 0),
        ("e2", "two\nlines", None, 1),
        ("e5", " after ", None, 0),
    ]
    assert len(set(values(outcomes_df, "line_id"))) == 6
    assert sorted(
        values(output.read(loading.REJECTED_LINES_TABLE), "file_name", "line_text")
    ) == [
        ("events.csv", 'e3,,,"one\ntoo many",,extra'),
        ("events.csv", 'e4,,,"unclosed'),
    ]


def test_exported_tables_round_trip_through_pipeline_without_row_loss(
    sample, output, tmp_path
):
    exported = exports.export_tables(sample, str(tmp_path / "csv"))
    lines_df = read_lines(
        sample.spark, {name: export.path for name, export in exported.items()}
    )
    counts = handover.run_handover(lines_df, output.folder, at()).first()
    assert counts[:4] == (*(export.row_count for export in exported.values()), 0)


def test_pipeline_resumes_after_interruption_without_duplicates(
    sample, output, monkeypatch
):
    outcomes = expected_outcomes(collect_records(sample.read("csv_lines"))).values()
    candidates, offers, interviews, events = (
        [
            row
            for row in outcomes
            if (row["table_name"], row["outcome"]) == (name, "LOADED")
        ]
        for name in FUNNEL_TABLES
    )
    candidate_counts = Counter(
        row["candidate_id"] for row in candidates if "candidate_id" in row
    )
    booked_ids = {row.get("candidate_id") for row in interviews} | {None}
    num_created = sum(
        "accepted_timestamp" in o and o.get("candidate_id") not in booked_ids
        for o in offers
    )
    num_scheduled = sum(
        row.get("interview_status") == "Scheduled" for row in interviews
    )
    signed_offers = [
        row for row in offers if row.get("offer_status") in ("Signed", "Accepted")
    ]
    original_book_interviews = booking.book_interviews

    def fail_after_booking(*args):
        original_book_interviews(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(booking, "book_interviews", fail_after_booking)
        stored.end_to_end_run(sample.spark, sample.folder, output.folder)

    monkeypatch.setattr(
        loading, "load_csv_lines", lambda *_: pytest.fail("loaded twice")
    )
    assert collect_records(
        stored.end_to_end_run(sample.spark, sample.folder, output.folder)
    ) == [
        {
            "candidate_rows": len(candidates),
            "offer_rows": len(offers),
            "event_rows": len(events),
            "rejected_lines": sum(row["outcome"] == "REJECTED" for row in outcomes),
            "missing_hashes": sum("offer_hash" not in row for row in signed_offers),
            "orphan_events": sum(
                row.get("candidate_id") not in candidate_counts for row in events
            ),
            "interviews_created": num_created,
            "interview_rows": len(interviews) + num_created,
            "interviews_scheduled": num_scheduled + num_created,
            "report_rows": sum(
                candidate_counts[row.get("candidate_id")] for row in offers
            ),
        }
    ]


def test_changed_input_starts_new_run_in_same_output_directory(table, output):
    def run_pipeline(*lines: tuple):
        return handover.run_handover(
            make_csv_lines_df(table, lines), output.folder, at()
        ).first()

    assert (
        run_pipeline(
            ("offers", "o1,c1,Accepted,,,,,,2026-01-01T00:00:00")
        ).interviews_created
        == 1
    )
    assert set(run_pipeline()) == {0}
    assert Store(output.spark, f"{output.folder}/tables").interviews.isEmpty()
