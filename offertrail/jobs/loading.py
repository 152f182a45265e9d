"""Load the four funnel tables into a store."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offertrail.functions.columns import all_not_null
from offertrail.operators.audits import column_profile
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_partitioned, scratch_scope
from offertrail.sources import files
from offertrail.sources.csv_lines import (
    classify_lines,
    parsed_schema,
    read_lines,
    rejected_lines,
    parse_records,
)
from offertrail.sources.schemas import CSV_LINES, FUNNEL_TABLES
from offertrail.sources.store import Store

REJECTED_LINES_TABLE = "rejected_lines"

log = logging.getLogger(__name__)


def replace_tables(source: Store, store: Store) -> None:
    """Overwrite the four funnel tables in ``store`` with exact copies from ``source``."""
    if files.qualify_path(source.spark, source.folder) == files.qualify_path(
        store.spark, store.folder
    ):
        raise ValueError(f"Cannot load {store.folder} from itself.")
    store.replace_all({name: source.read(name) for name in FUNNEL_TABLES})
    _validate_loaded_tables(store)


def profile_tables(store: Store) -> DataFrame:
    """Return row, null and distinct counts for every column of the four funnel tables."""
    return column_profile({name: store.read(name) for name in FUNNEL_TABLES})


def load_csv_files(paths: Mapping[str, str], store: Store) -> None:
    """Overwrite tables from CSV files, such as exports, given a file or folder per table name.

    Fields are mapped by position and may span lines. Unparseable timestamps become null, and
    malformed records are quarantined. Other tables are left unchanged, or created empty if missing.
    """
    tables = [name for name in FUNNEL_TABLES if name in paths or not store.has(name)]
    load_csv_lines(read_lines(store.spark, paths), store, tables)


def load_csv_lines(
    lines: DataFrame, store: Store, tables: Iterable[str] = FUNNEL_TABLES
) -> None:
    """Overwrite the funnel tables from raw CSV lines, and quarantine malformed lines.

    The input is scanned once. If any table fails to load, all tables are left unchanged.
    """
    with scratch_scope(store.spark):
        classified = materialize_partitioned(classify_lines(lines), "kind")
        parsed_tables = {name: parse_records(classified, name) for name in tables}
        store.replace_all(
            {**parsed_tables, REJECTED_LINES_TABLE: rejected_lines(classified)}
        )
    _validate_loaded_tables(store)


def read_line_outcomes(store: Store) -> DataFrame:
    """Return each line's outcome from the last ``load_csv_lines``: its parsed row, or REJECTED."""
    loaded = [
        store.read(name, parsed_schema(name))
        .filter(all_not_null("line_id"))
        .withColumns({"table_name": lit(name), "outcome": lit("LOADED")})
        for name in FUNNEL_TABLES
    ]
    rejected = store.read(REJECTED_LINES_TABLE, CSV_LINES).select(
        "line_id", "table_name", lit("REJECTED").alias("outcome")
    )
    fields = dict.fromkeys(
        name for schema in FUNNEL_TABLES.values() for name in schema.names
    )
    return union_by_name(*loaded, rejected).select(
        *rejected.columns, "bad_times", *fields
    )


def _validate_loaded_tables(store: Store) -> None:
    missing = [name for name in FUNNEL_TABLES if not store.has(name)]
    if missing:
        raise RuntimeError(
            f"The load left {store.folder} without {', '.join(missing)}."
        )
    log.info("Loaded %s into %s", ", ".join(FUNNEL_TABLES), store.folder)
