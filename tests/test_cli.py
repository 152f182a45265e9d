"""Test the command-line interface. All people and offers in the test files are fictitious."""

from pathlib import Path

import pytest

from offertrail.cli import main
from offertrail.plans.catalog import QUERIES
from offertrail.sources.schemas import OFFERS
from tests.support import at, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def offers_csv(tmp_path) -> Path:
    path = tmp_path / "offers.csv"
    path.write_text(
        ",".join(OFFERS.names) + "\r\no1,c1,Accepted,,,,,,2026-01-05T09:30:00\r\n"
    )
    return path


def test_list_prints_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_docs_describe_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}` | {query.__doc__}" not in query_docs
    ] == []


def test_load_schedule_and_report(run, offers_csv, output):
    run("load", "--csv", f"offers={offers_csv}", "--output", output.folder)
    run("schedule", "--data", output.folder)
    assert values(output.interviews, "candidate_id", "interview_status") == [
        ("c1", "Scheduled")
    ]
    assert "interviews_scheduled            | 1" in run(
        "metrics", "--data", output.folder
    )
    assert "UNSIGNED" in run("verify", "--data", output.folder, "o1")


def test_handover_rejects_only_malformed_lines(run, offers_csv, output):
    offers_csv.write_text(offers_csv.read_text() + 'o2,"cut short\n')
    stdout = run("handover", "--csv", f"offers={offers_csv}", "--output", output.folder)
    assert "rejected_lines       | 1" in stdout and "interviews_created   | 1" in stdout


def test_check_respects_as_of_and_sla_hours(run, sample, output):
    args = ("check", "--data", sample.folder, "--output", output.folder)
    assert "STALE" in run(*args, "--as-of", "2026-05-01")
    assert "STALE" not in run(*args, "--as-of", "2026-05-01", "--sla-hours", 2_000)


def test_query_writes_result_to_output(run, sample, output):
    stdout = run(
        "query", "funnel_dropoff", "--data", sample.folder, "--output", output.folder
    )
    assert "Accepted" in stdout and output.read("funnel_dropoff").count() == 5


def test_forecast_respects_start_date(run, sample):
    args = (
        "daily_acceptance_forecast",
        "--data",
        sample.folder,
        "--start",
        "2026-02-20",
    )
    assert "2026-02-20" in run("query", *args)


def test_publish_verify_and_audit_with_tag_rotation(run, table, output):
    output.create(
        "offers", table("offers", {"offer_id": "o1", "signed_timestamp": at()})
    )
    data_args = ("--data", output.folder)
    ledger_args = ("--ledger", f"{output.folder}/ledger")
    run("publish-ledger", *data_args, *ledger_args, "--tag", "FIRST")
    assert "VERIFIED" in run("query", "verify_offers", *data_args, "--tag", "FIRST")
    assert "TAMPERED" in run("query", "verify_offers", *data_args)
    assert "o1" not in run(
        "audit-ledger", *data_args, *ledger_args, "--output", output.folder
    )
    run("rotate-tag", *data_args, "--tag", "FIRST", "--new-tag", "SECOND")
    assert "VERIFIED" in run("query", "verify_offers", *data_args, "--tag", "SECOND")
    assert "CHANGED" in run(
        "audit-ledger", *data_args, *ledger_args, "--output", output.folder
    )


def test_query_accepts_only_supported_options(run, sample, output):
    args = (
        "query",
        "upcoming_interviews",
        "--data",
        sample.folder,
        "--output",
        output.folder,
    )
    run(*args, "--limit", 3, "--after", "2026-04-02")
    schedule_times = values(output.read("upcoming_interviews"), "schedule_time")
    assert [str(timestamp.date()) for (timestamp,) in schedule_times] == [
        "2026-04-02"
    ] * 3
    with pytest.raises(SystemExit, match="takes no seed"):
        run(*args, "--seed", 1)


def test_load_rejects_unknown_table(run, capsys):
    with pytest.raises(SystemExit):
        run("load", "--csv", "people=people.csv", "--output", "unused")
    assert "TABLE=PATH" in capsys.readouterr().err
