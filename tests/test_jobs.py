"""Tests for batch job outputs, including idempotency and failure recovery."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from offertrail import Store
from offertrail.jobs import exports, loading, mending, merging, pages
from offertrail.plans.catalog import QUERIES, sql_definition
from offertrail.plans.defaults import AS_OF
from offertrail.sources.schemas import FUNNEL_TABLES, OFFERS
from tests.support import (
    assert_same_records,
    at,
    collect_records,
    run_duckdb_query,
    values,
    write_tables,
)


def run_reference_sql(store: Store, query_name: str) -> list[dict]:
    return run_duckdb_query(store.folder, sql_definition(QUERIES[query_name]))


def read_csv_records(directory: str) -> list[dict]:
    rows = []
    for part_file in sorted(Path(directory).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_load_fully_overwrites_previous_load(sample, awkward, output):
    loading.replace_tables(sample, output)
    loading.replace_tables(awkward, output)
    for name in FUNNEL_TABLES:
        assert Counter(values(output.read(name))) == Counter(values(awkward.read(name)))


@pytest.mark.parametrize("damaged", ["candidates", "offer_events"])
def test_corrupt_source_table_leaves_all_target_tables_unchanged(
    awkward, output, tmp_path, damaged
):
    loading.replace_tables(awkward, output)
    source = Store(output.spark, write_tables(tmp_path / "source", {}))
    Path(source.path(damaged), "part-1.parquet").write_text("damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loading.replace_tables(source, output)
    for name in FUNNEL_TABLES:
        assert Counter(values(output.read(name))) == Counter(values(awkward.read(name)))


def test_load_rejects_same_source_and_target(awkward):
    with pytest.raises(ValueError, match="itself"):
        loading.replace_tables(
            awkward, Store(awkward.spark, f"file://{awkward.folder}/")
        )


def test_report_is_sorted_newest_first_across_part_files(awkward, cluster, output):
    report = exports.export_acceptance_report(
        Store(cluster, awkward.folder), output.folder
    )
    rows = read_csv_records(report.path)
    timestamps = [row["created_timestamp"] for row in rows]
    assert len(list(Path(report.path).glob("*.csv"))) > 1
    assert len(timestamps) == report.row_count and timestamps == sorted(
        timestamps, reverse=True
    )

    limited_report = exports.export_acceptance_report(awkward, output.folder, limit=3)
    assert (limited_report.path, read_csv_records(limited_report.path)) == (
        report.path,
        rows[:3],
    )


def test_export_spreads_duplicate_offers_across_partitions(cluster, tmp_path, output):
    offer = {"offer_id": "o1", "candidate_id": "c1"}
    store = Store(
        cluster,
        write_tables(tmp_path, {"candidates": [offer], "offers": [offer] * 900}),
    )
    report = exports.export_acceptance_report(store, output.folder)
    row_counts = [
        len(part.read_text().splitlines()) - 1
        for part in Path(report.path).glob("*.csv")
    ]
    assert sum(row_counts) == 900 and max(row_counts) < 300


def test_summary_export_writes_single_file_with_one_row(awkward, output):
    summary = exports.export_dashboard_summary(awkward, output.folder, at(9.5))
    (row,) = read_csv_records(summary.path)
    assert len(list(Path(summary.path).glob("*.csv"))) == 1
    assert len(row) == 17 and row["generated_at"] == "2026-01-05T09:30:00"


def test_overview_logs_message_when_offers_table_is_empty(empty, output, caplog):
    metrics_df = pages.refresh_overview(empty, output, AS_OF)["metric_dictionary"]
    assert "no offers yet" in caplog.text
    assert [row.value for row in metrics_df.collect()] == [0.0] * 7 + [None]


def test_upsert_handles_out_of_order_and_replayed_batches(awkward, output):
    first_batch, second_batch = merging.split_backlog(awkward.changes, 2)
    for batch_df in (second_batch, first_batch, second_batch):
        daily = merging.DailyConversion(awkward.spark, output.folder)
        daily.offers.table.layers_per_merge = 2
        daily.start_from(awkward.offers)
        daily.apply(batch_df)
    assert_same_records(
        collect_records(daily.offers.read()),
        run_reference_sql(awkward, "upsert_offer_changes"),
    )
    assert_same_records(
        collect_records(daily.read()),
        run_reference_sql(awkward, "incremental_daily_conversion"),
    )
    assert daily.offers.table.last_batch().isEmpty()


def test_daily_conversion_recovers_from_interruption_and_drops_empty_days(
    table, output
):
    offer = {"offer_id": "o1", "created_timestamp": at(), "accepted_timestamp": at(1)}
    change = {
        "offer_id": "o1",
        "change_id": 1,
        "changed_at": at(2),
        "created_timestamp": at(24),
    }
    daily = merging.DailyConversion(output.spark, output.folder)
    daily.start_from(table("offers", offer, offer))
    daily.offers.apply(table("offer_changes", change))
    assert values(daily.read()) == [(date(2026, 1, 5), 2, 2, 100.0)]

    daily.apply(table("offer_changes", change))
    assert values(daily.read()) == [(date(2026, 1, 6), 1, 0, 0.0)]


def test_backfill_failure_during_overwrite_loses_no_offers(
    spark, tmp_path, monkeypatch
):
    sent_event = {"event_name": "Offer Sent", "event_timestamp": at(1)}
    tables = {
        "offers": [{"offer_id": "gap"}, {"offer_id": "whole", "sent_timestamp": at(2)}],
        "offer_events": [
            sent_event | {"offer_id": offer_id} for offer_id in ("gap", "whole", "new")
        ],
    }
    store = Store(spark, write_tables(tmp_path, tables))
    original_replace = Store.replace

    def fail_while_writing(self, name, df):
        original_replace(self, name, df.filter(raise_error("disk full").isNull()))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Store, "replace", fail_while_writing)
        mending.backfill_offers(store, store.events)

    assert sorted(values(store.offers, "offer_id", "sent_timestamp")) == [
        ("gap", None),
        ("whole", at(2)),
    ]
    actions = values(mending.backfill_offers(store, store.events), "action")
    assert sorted(actions) == [("FILLED",), ("INSERTED",), ("KEPT",)]
    assert set(values(mending.backfill_offers(store, store.events), "action")) == {
        ("KEPT",)
    }
    assert sorted(
        values(store.offers, "offer_id", "offer_status", "sent_timestamp")
    ) == [
        ("gap", None, at(1)),
        ("new", "Sent", at(1)),
        ("whole", None, at(2)),
    ]


@pytest.mark.parametrize(
    "job", [mending.remove_retry_offers, mending.quarantine_offers]
)
def test_splitting_offers_keeps_every_row_exactly_once(awkward, output, job):
    first_rows, second_rows = (
        values(df, *OFFERS.names) for df in job(awkward, output).values()
    )
    assert first_rows and second_rows
    assert Counter(first_rows + second_rows) == Counter(values(awkward.offers))
