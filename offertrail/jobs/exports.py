"""CSV exports for consumers outside the data team. Each overwrites its previous output."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from offertrail.lifecycle import FRESHNESS_SLA_HOURS, SEAL_TAG
from offertrail.operators import candidates, overview
from offertrail.scale.concurrent import run_concurrently
from offertrail.sources.csv_files import CsvExport, write_csv
from offertrail.sources.store import Store

EXPORTED_TABLES = ("candidates", "offers", "offer_events")

log = logging.getLogger(__name__)


def export_tables(store: Store, folder: str) -> dict[str, CsvExport]:
    """Export the candidates, the offers and the event log, each to its own folder."""
    tasks = {
        name: partial(_export_csv, store.read(name), folder, name)
        for name in EXPORTED_TABLES
    }
    return run_concurrently(store.spark, tasks)


def export_acceptance_report(
    store: Store, folder: str, limit: int | None = None
) -> CsvExport:
    """Export all offers joined with their candidates, or only the ``limit`` most recent.

    Rows are sorted newest first when the files are read in filename order.
    """
    if limit is None:
        report = candidates.acceptance_report(
            store.read_with_origin("candidates", "candidate_origin"),
            store.read_with_origin("offers", "offer_origin"),
            tie_breaks=["candidate_origin", "offer_origin"],
        )
    else:
        report = candidates.recent_candidate_funnel(
            store.candidates, store.offers, limit
        )
    return _export_csv(report, folder, "acceptance_report")


def export_verified_report(store: Store, folder: str, tag: str = SEAL_TAG) -> CsvExport:
    """Export one row per candidate with their furthest stage, verification and interviews.

    The report is also written as Parquet, which backs the returned ``rows``, because CSV cannot
    distinguish an empty name from a null one.
    """
    name = "verified_report"
    report = candidates.verified_candidate_report(
        store.candidates, store.offers, store.interviews, tag
    )
    stored_report = Store(store.spark, folder).replace(name, report)
    return _export_csv(stored_report, folder, name)._replace(rows=stored_report)


def export_dashboard_summary(
    store: Store, folder: str, as_of: datetime, sla_hours: int = FRESHNESS_SLA_HOURS
) -> CsvExport:
    """Run the quality checks and export the one-row dashboard summary, even if checks fail."""
    summary = overview.dashboard_summary(
        store.candidates, store.offers, store.interviews, store.events, as_of, sla_hours
    )
    return export_summary_row(summary, folder)


def export_summary_row(summary: DataFrame, folder: str) -> CsvExport:
    """Export the dashboard summary row. It is a global aggregate, so it produces a single file."""
    return _export_csv(summary, folder, "dashboard_summary")


def _export_csv(rows: DataFrame, folder: str, name: str) -> CsvExport:
    export = write_csv(rows, folder, name)
    log.info("Exported %d rows to %s", export.row_count, export.path)
    return export
