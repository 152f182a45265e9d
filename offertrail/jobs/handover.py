"""Resumable end-to-end handover pipeline, from raw CSV lines to the report and summary exports."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from offertrail.jobs import booking, exports, loading, pages
from offertrail.operators import overview
from offertrail.scale.concurrent import run_concurrently
from offertrail.sources import files
from offertrail.sources.schemas import CSV_LINES
from offertrail.sources.store import Store

COUNT_COLUMNS = (
    "candidate_rows",
    "offer_rows",
    "event_rows",
    "rejected_lines",
    "missing_hashes",
    "orphan_events",
    "interviews_created",
    "interview_rows",
    "interviews_scheduled",
    "report_rows",
)

log = logging.getLogger(__name__)


def run_handover(lines: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Load the lines, run quality checks, book interviews and export, all under ``folder``.

    Writes and returns one row of ``COUNT_COLUMNS``, computed from each step's stored output.
    Completed steps are checkpointed in ``progress.json``. A rerun with the same ``lines`` and
    ``as_of`` skips them; different inputs restart from the load step. Every step is idempotent.
    """
    run = _HandoverRun(lines, folder, as_of)
    for step in (run.load, run.check, run.book, run.export_report, run.export_summary):
        if step.__name__ not in run.finished:
            run.finished[step.__name__] = step()
            run.save_progress()
        log.info("Hand-over step %s: %s", step.__name__, run.finished[step.__name__])

    counts = {
        name: value
        for step_counts in run.finished.values()
        for name, value in step_counts.items()
    }
    counts_df = lines.sparkSession.range(0, 1, numPartitions=1).select(
        *(lit(counts[name]).cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )
    return run.results.replace("handover_counts", counts_df)


class _HandoverRun:
    """The steps of a single handover run. Each step returns a mapping of metric names to counts."""

    def __init__(self, lines: DataFrame, folder: str, as_of: datetime):
        self.spark = lines.sparkSession
        self.lines = lines
        self.as_of = as_of
        self.tables = Store(self.spark, f"{folder}/tables")
        self.results = Store(self.spark, f"{folder}/results")
        self.reports = f"{folder}/reports"
        self.progress_path = f"{folder}/progress.json"

        checksum = F.sum(xxhash64(*CSV_LINES.names).cast("decimal(38,0)"))
        self.identity = f"{as_of.isoformat()} {lines.agg(checksum).first()[0]}"
        self.finished = self._read_progress().get(self.identity, {})
        # Invalidate any other run's checkpoint now, since its output is about to be overwritten.
        self.save_progress()

    def save_progress(self) -> None:
        text = json.dumps({self.identity: self.finished}, indent=2)
        files.write_text(self.spark, self.progress_path, text)

    def _read_progress(self) -> dict:
        try:
            return json.loads(files.read_text(self.spark, self.progress_path) or "{}")
        except json.JSONDecodeError:
            log.warning(
                "%s was cut short, so the hand-over starts again", self.progress_path
            )
            return {}

    def load(self) -> Mapping[str, int]:
        loading.load_csv_lines(self.lines, self.tables)
        loaded_tables = {
            "candidate_rows": self.tables.candidates,
            "offer_rows": self.tables.offers,
            "loaded_interviews": self.tables.interviews,
            "event_rows": self.tables.events,
            "rejected_lines": self.tables.read(loading.REJECTED_LINES_TABLE, CSV_LINES),
        }
        return run_concurrently(
            self.spark, {name: df.count for name, df in loaded_tables.items()}
        )

    def check(self) -> Mapping[str, int]:
        monitoring_tables = pages.refresh_monitoring(
            self.tables, self.results, self.as_of
        )
        summary = monitoring_tables["quality_summary"].first()
        return {
            "missing_hashes": summary.null_hash_signed_offers_flagged,
            "orphan_events": summary.orphan_events,
        }

    def book(self) -> Mapping[str, int]:
        booking.book_interviews(self.tables.offers, self.tables)
        # A retry of this step creates no rows, so count the rows added since the load step.
        row_count = self.tables.interviews.count()
        created_count = row_count - self.finished["load"]["loaded_interviews"]
        return {"interviews_created": created_count, "interview_rows": row_count}

    def export_report(self) -> Mapping[str, int]:
        report = exports.export_acceptance_report(self.tables, self.reports)
        return {"report_rows": report.row_count}

    def export_summary(self) -> Mapping[str, int]:
        metrics = overview.headline_metrics(self.tables.offers, self.tables.interviews)
        summary = overview.build_dashboard_row(
            metrics, self.results.read("quality_summary"), self.as_of
        )
        exported_row = exports.export_summary_row(summary, self.reports).rows.first()
        return {"interviews_scheduled": exported_row.interviews_scheduled}
