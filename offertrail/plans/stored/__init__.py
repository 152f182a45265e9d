"""Named queries that run a batch job and return its persisted output."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offertrail.jobs import booking, exports, handover, loading, mending, merging, pages
from offertrail.lifecycle import DEFAULT_SEED, FRESHNESS_SLA_HOURS, SEAL_TAG
from offertrail.operators import changes, repairs
from offertrail.plans.defaults import AS_OF, get_output_store
from offertrail.scale.unions import union_by_name
from offertrail.sources.schemas import FUNNEL_TABLES
from offertrail.sources.store import Store


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.select(lit(name).alias("table_name"), "*") for name, df in tables.items())
    )


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four funnel tables with their declared schemas and union the rows."""
    return _union_with_table_name(
        {name: Store(spark, data_dir).read(name) for name in FUNNEL_TABLES}
    )


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into the four tables and return the load outcome of each line."""
    output = get_output_store(spark, output_dir)
    loading.load_csv_lines(Store(spark, data_dir).read("csv_lines"), output)
    return loading.read_line_outcomes(output)


def overwrite_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the four tables in the output store and return a profile of every column."""
    output = get_output_store(spark, output_dir)
    loading.replace_tables(Store(spark, data_dir), output)
    return loading.profile_tables(output)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline: CSV ingestion, quality checks, scheduling and both exports."""
    lines = Store(spark, data_dir).read("csv_lines")
    return handover.run_handover(
        lines, get_output_store(spark, output_dir).folder, as_of
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the candidates, offers and event log as CSV."""
    folder = get_output_store(spark, output_dir).folder
    exported = exports.export_tables(Store(spark, data_dir), folder)
    return _union_with_table_name(
        {name: export.rows for name, export in exported.items()}
    )


def export_acceptance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Export every offer with its candidate and stage timestamps as CSV."""
    folder = get_output_store(spark, output_dir).folder
    return exports.export_acceptance_report(
        Store(spark, data_dir), folder, limit=limit
    ).rows


def acceptance_report_verified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str = SEAL_TAG,
) -> DataFrame:
    """Export one CSV row per candidate, with furthest stage, verification and interviews."""
    folder = get_output_store(spark, output_dir).folder
    return exports.export_verified_report(Store(spark, data_dir), folder, tag=tag).rows


def export_dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Export the single-row dashboard summary as CSV."""
    folder = get_output_store(spark, output_dir).folder
    return exports.export_dashboard_summary(
        Store(spark, data_dir), folder, as_of, sla_hours=sla_hours
    ).rows


def quality_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Run all data quality checks, refresh the monitoring tables and return the summary."""
    output = get_output_store(spark, output_dir)
    tables = pages.refresh_monitoring(Store(spark, data_dir), output, as_of, sla_hours)
    return tables["quality_summary"]


def executive_overview_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Refresh the executive overview tables and return the metric dictionary."""
    output = get_output_store(spark, output_dir)
    tables = pages.refresh_overview(Store(spark, data_dir), output, as_of, sla_hours)
    return tables["metric_dictionary"]


def funnel_analytics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the funnel dashboard tables and return the five-stage funnel."""
    output = get_output_store(spark, output_dir)
    return pages.refresh_funnel(Store(spark, data_dir), output)["funnel"]


def interview_scheduling_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the scheduling dashboard tables and return the interview status breakdown."""
    output = get_output_store(spark, output_dir)
    return pages.refresh_scheduling(Store(spark, data_dir), output)[
        "interview_statuses"
    ]


def auto_schedule_interviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Book unscheduled accepted offers into a copy of the interviews and return the bookings."""
    store = Store(spark, data_dir)
    output = get_output_store(spark, output_dir)
    output.create("interviews", store.interviews)
    booking.book_interviews(store.offers, output, seed=seed)
    return booking.read_committed_bookings(output)


def upsert_offer_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert the change feed into a copy of the offers and return the current snapshot."""
    store = Store(spark, data_dir)
    current_offers = merging.CurrentOffers(
        spark, get_output_store(spark, output_dir).folder
    )
    current_offers.start_from(store.offers)
    for batch_df in merging.split_backlog(store.changes, deliveries):
        current_offers.apply(batch_df)
    return current_offers.read()


def incremental_daily_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Write the daily conversion table and update it incrementally for each batch of changes."""
    store = Store(spark, data_dir)
    conversion_table = merging.DailyConversion(
        spark, get_output_store(spark, output_dir).folder
    )
    conversion_table.start_from(store.offers)
    for batch_df in merging.split_backlog(store.changes, deliveries):
        conversion_table.apply(batch_df)
    return conversion_table.read()


def offer_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each offer's status history from the change feed and persist it."""
    history_df = changes.offer_status_history(Store(spark, data_dir).changes)
    return get_output_store(spark, output_dir).replace(
        "offer_status_history", history_df
    )


def backfill_offers_from_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the offers from the event log and return the action taken per row."""
    store = Store(spark, data_dir)
    output = get_output_store(spark, output_dir)
    output.create("offers", store.offers)
    return mending.backfill_offers(output, store.events)


def remove_retry_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the offers with retry duplicates removed and return one row per duplicate group."""
    tables = mending.remove_retry_offers(
        Store(spark, data_dir), get_output_store(spark, output_dir)
    )
    return repairs.summarize_retries(tables["retry_copies"])


def quarantine_bad_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str = SEAL_TAG,
) -> DataFrame:
    """Split offers into trusted and quarantine tables and return each row's routing and reasons."""
    tables = mending.quarantine_offers(
        Store(spark, data_dir), get_output_store(spark, output_dir), tag=tag
    )
    return union_by_name(
        tables["trusted_offers"].withColumn("destination", lit("TRUSTED")),
        tables["quarantined_offers"].withColumn("destination", lit("QUARANTINE")),
    ).select("offer_id", "candidate_id", "offer_status", "destination", "reasons")
