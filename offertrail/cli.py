"""Funnel analytics, verification and interview scheduling for job offers."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offertrail.jobs import (
    booking,
    enforcing,
    exports,
    handover,
    loading,
    mending,
    pages,
    reminders,
    sealing,
)
from offertrail.lifecycle import DEFAULT_SEED, FRESHNESS_SLA_HOURS, SEAL_TAG
from offertrail.operators import overview, verification
from offertrail.plans.catalog import QUERIES
from offertrail.session import cluster_session, local_session
from offertrail.sources.csv_lines import read_lines
from offertrail.sources.day_log import DayPartitionedLog
from offertrail.sources.schemas import FUNNEL_TABLES
from offertrail.sources.store import Store

# Options of the "query" command that are forwarded to the query parameter of the same name.
_QUERY_SETTINGS = {
    "tag": (str, "the tag that the offers were sealed with"),
    "new_tag": (str, "the tag to reseal them with"),
    "limit": (int, "the length of a list"),
    "after": (datetime.fromisoformat, "leave out interviews before this time"),
    "sla_hours": (int, "freshness limit"),
    "seed": (int, "the seed of random choices"),
}


def _load(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a store's tables from a folder of Parquet tables or from CSV files."""
    store = Store(spark, options.output)
    if options.csv:
        loading.load_csv_files(dict(options.csv), store)
    else:
        loading.replace_tables(Store(spark, options.data), store)


def _handover(spark: SparkSession, options: Namespace) -> None:
    """Load raw CSV lines, run the quality checks, book interviews and write both exports."""
    if options.csv:
        lines = read_lines(spark, dict(options.csv))
    else:
        lines = Store(spark, options.data).read("csv_lines")
    _print_row(handover.run_handover(lines, options.output, options.as_of))


def _metrics(spark: SparkSession, options: Namespace) -> None:
    """Print stage counts, conversion rates and interview counts by status."""
    store = Store(spark, options.data)
    _print_row(overview.headline_metrics(store.offers, store.interviews))


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the quality checks, write the monitoring tables and print the summary."""
    store = Store(spark, options.data)
    output = Store(spark, options.output)
    tables = pages.refresh_monitoring(store, output, options.as_of, options.sla_hours)
    _print_row(tables["quality_summary"])


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Verify the hashes of the given offers, or of one sample offer if none is given."""
    offers = Store(spark, options.data).offers
    offer_ids = options.offer_ids or verification.sample_sealed_offer(offers).first()
    if not offer_ids:
        raise SystemExit("No offer has a hash yet.")
    results = verification.verify_offer_ids(offers, *offer_ids, tag=options.tag)
    results.drop("request_id").show(options.rows, truncate=False, vertical=True)


def _schedule(spark: SparkSession, options: Namespace) -> None:
    """Append an interview to the store for every accepted offer that needs one."""
    store = Store(spark, options.data)
    booking.book_interviews(
        store.offers, store, options.seed, options.one_per_candidate
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the store's offers table from its event log."""
    store = Store(spark, options.data)
    mending.backfill_offers(store, store.events).groupBy("action").count().show()


def _publish_ledger(spark: SparkSession, options: Namespace) -> None:
    """Compute missing hashes for signed offers and publish completed days to the ledger."""
    ledger = sealing.Ledger(spark, options.ledger)
    sealing.publish_ledger(
        Store(spark, options.data), ledger, options.as_of.date(), options.tag
    )


def _audit_ledger(spark: SparkSession, options: Namespace) -> None:
    """Write and print the offers that no longer match the published ledger."""
    ledger = sealing.Ledger(spark, options.ledger)
    offers = Store(spark, options.data).offers
    audit = sealing.audit_ledger(ledger, offers, Store(spark, options.output))
    audit.findings.show(options.rows, truncate=False)


def _rotate_tag(spark: SparkSession, options: Namespace) -> None:
    """Rehash the store's verified offers with a new tag."""
    rotated = sealing.rotate_tag(
        Store(spark, options.data), options.tag, options.new_tag
    )
    rotated.groupBy("resealed").count().show()


def _remind(spark: SparkSession, options: Namespace) -> None:
    """Queue a reminder for every upcoming interview that does not have one yet."""
    store = Store(spark, options.data)
    outbox = reminders.Outbox(spark, options.output)
    outbox.queue(store.interviews, store.candidates, options.as_of, options.hours)


def _enforce(spark: SparkSession, options: Namespace) -> None:
    """Write the four tables with their constraints enforced, and quarantine invalid rows."""
    enforcing.enforce_constraints(
        Store(spark, options.data), Store(spark, options.output)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in an event log's past day partitions. No stream may be writing to it."""
    DayPartitionedLog(spark, options.log).compact(options.as_of.date())


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the tables for the overview, funnel and scheduling pages."""
    store = Store(spark, options.data)
    output = Store(spark, options.output)
    pages.refresh_overview(store, output, options.as_of, options.sla_hours)
    pages.refresh_funnel(store, output)
    pages.refresh_scheduling(store, output)


def _export_tables(spark: SparkSession, options: Namespace) -> None:
    """Export the candidates, the offers and the event log as CSV."""
    exports.export_tables(Store(spark, options.data), options.output)


def _export_report(spark: SparkSession, options: Namespace) -> None:
    """Export the acceptance report as CSV."""
    exports.export_acceptance_report(
        Store(spark, options.data), options.output, options.limit
    )


def _export_summary(spark: SparkSession, options: Namespace) -> None:
    """Export the one-row dashboard summary as CSV."""
    store = Store(spark, options.data)
    exports.export_dashboard_summary(
        store, options.output, options.as_of, options.sla_hours
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and print its first rows. The "list" command shows the names."""
    query = QUERIES[options.name]
    kwargs = {
        "output_dir": options.output,
        "as_of": options.as_of,
        "moments": [options.as_of],
    }
    if options.start:
        kwargs |= {"split": options.start, "first_day": options.start.date()}
    parameters = inspect.signature(query).parameters
    overrides = {
        name: value
        for name in _QUERY_SETTINGS
        if (value := vars(options)[name]) is not None
    }
    if unsupported := sorted(overrides.keys() - parameters.keys()):
        raise SystemExit(f"{options.name} takes no {' and no '.join(unsupported)}.")
    kwargs |= overrides
    result = query(
        spark, options.data, **{k: v for k, v in kwargs.items() if k in parameters}
    )
    if options.output and "output_dir" not in parameters:
        result = Store(spark, options.output).replace(options.name, result)
    result.show(options.rows, truncate=False)


def _print_row(df: DataFrame) -> None:
    df.show(truncate=False, vertical=True)


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in FUNNEL_TABLES or not path:
        raise ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(FUNNEL_TABLES)}"
        )
    return table, path


def _build_parser() -> ArgumentParser:
    def make_option(*flags: str, **kwargs) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(*flags, **kwargs)
        return parent

    cores = make_option(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    data = make_option("--data", required=True, help="folder of the input tables")
    output = make_option("--output", required=True, help="folder to write below")
    as_of = make_option(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the time to report as of (default: now)",
    )
    sla = make_option(
        "--sla-hours", type=int, default=FRESHNESS_SLA_HOURS, help="freshness limit"
    )
    rows = make_option("--rows", type=int, default=50, help="the most rows to print")
    tag = make_option(
        "--tag", default=SEAL_TAG, help="the tag that the offers are sealed with"
    )
    ledger = make_option("--ledger", required=True, help="folder of the seal ledger")
    source = ArgumentParser(add_help=False)
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(
        "--csv", nargs="+", type=_parse_table_path, metavar="TABLE=PATH"
    )

    parser = ArgumentParser(prog="offertrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=[*parents, cores]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, source, output)
    add_command("handover", _handover, source, output, as_of)
    add_command("metrics", _metrics, data)
    add_command("check", _check, data, output, as_of, sla)
    verify = add_command("verify", _verify, data, rows, tag)
    verify.add_argument("offer_ids", nargs="*", metavar="OFFER_ID")
    schedule = add_command("schedule", _schedule, data)
    schedule.add_argument("--seed", type=int, default=DEFAULT_SEED)
    schedule.add_argument("--one-per-candidate", action="store_true")
    add_command("backfill", _backfill, data)
    add_command("publish-ledger", _publish_ledger, data, ledger, as_of, tag)
    add_command("audit-ledger", _audit_ledger, data, ledger, output, rows)
    add_command("rotate-tag", _rotate_tag, data, tag).add_argument(
        "--new-tag", required=True
    )
    remind = add_command("remind", _remind, data, output, as_of)
    remind.add_argument(
        "--hours",
        type=int,
        default=reminders.REMINDER_WINDOW_HOURS,
        help="how far to look",
    )
    add_command("enforce", _enforce, data, output)
    add_command("compact", _compact, as_of).add_argument(
        "--log", required=True, help="its folder"
    )
    add_command("refresh", _refresh, data, output, as_of, sla)
    add_command("export-tables", _export_tables, data, output)
    report = add_command("export-report", _export_report, data, output)
    report.add_argument(
        "--limit", type=int, help="export only this many of the newest rows"
    )
    add_command("export-summary", _export_summary, data, output, as_of, sla)
    query = add_command("query", _query, data, as_of, rows)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help="folder in which to store the whole result")
    query.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="the day from which a model predicts",
    )
    for name, (arg_type, help_text) in _QUERY_SETTINGS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offertrail").setLevel(logging.INFO)
    options.run(
        local_session(options.local) if options.local else cluster_session(), options
    )
