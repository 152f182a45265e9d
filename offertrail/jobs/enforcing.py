"""Build a store that satisfies the primary key, foreign key and not-null constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from offertrail.functions.columns import label_at, all_not_null
from offertrail.operators.audits import CONSTRAINTS, foreign_key_audit
from offertrail.scale.concurrent import run_concurrently
from offertrail.scale.copies import collapse_duplicates, expand_duplicates
from offertrail.scale.joins import flag_unmatched, join_lookup
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import (
    materialize_partitioned,
    scratch_scope,
    materialize_with_stats,
)
from offertrail.sources.schemas import FUNNEL_TABLES
from offertrail.sources.store import Store

KEPT = "KEPT"
# Intermediate outcome for an otherwise valid row whose primary key may be duplicated.
_DUPLICATE_KEY_REASON = "RIVAL"
# Rejection reasons in priority order. The first that applies becomes the row's outcome.
_REJECTION_REASONS = ("NULL_FIELD", "NO_CANDIDATE", "NO_OFFER", _DUPLICATE_KEY_REASON)
_REASON_RANKS = {
    reason: rank for rank, reason in enumerate(_REJECTION_REASONS, start=1)
}
_ID_HASH_COLUMN = "id_hash"

# Maps each foreign key to its parent table and the rejection reason for orphaned rows.
_FOREIGN_KEY_PARENTS = {
    "candidate_id": ("candidates", "NO_CANDIDATE"),
    "offer_id": ("offers", "NO_OFFER"),
}
# Parent tables come before their children. Tables in the same level are independent.
_TABLES_BY_DEPENDENCY_LEVEL = (
    ("candidates",),
    ("offers", "interviews"),
    ("offer_events",),
)


def enforce_constraints(source: Store, output: Store) -> None:
    """Write the four tables' valid rows, and the rest to ``rejected_<table>`` with an outcome.

    A row is rejected for the first reason that applies: NULL_FIELD, NO_CANDIDATE, NO_OFFER or
    REPEATED_KEY. Rejections cascade from parent rows to child rows. The remaining rows are
    deduplicated by primary key, keeping the row with the fewest nulls and breaking ties by the
    smallest column values.
    """
    valid: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    with scratch_scope(source.spark):
        for names in _TABLES_BY_DEPENDENCY_LEVEL:
            tasks = {
                name: partial(
                    _split_valid_and_rejected, name, source.read(name), dict(valid)
                )
                for name in names
            }
            for name, result in run_concurrently(source.spark, tasks).items():
                valid[name], rejected[f"rejected_{name}"] = result
        output.replace_all(valid | rejected)
    _validate_keys(output)


def read_row_outcomes(output: Store) -> DataFrame:
    """Return the outcome of every row from the last ``enforce_constraints`` run."""
    table_outcomes = []
    for name, schema in FUNNEL_TABLES.items():
        valid = output.read(name).withColumn("outcome", lit(KEPT))
        rows = valid.unionByName(output.read(f"rejected_{name}", valid.schema))
        row_id = col(CONSTRAINTS[name].primary_key).alias("row_id")
        null_count = _count_null_fields(schema.names).alias("null_fields")
        table_outcomes.append(
            rows.select(lit(name).alias("table_name"), row_id, null_count, "outcome")
        )
    return union_by_name(*table_outcomes)


def _count_null_fields(columns: list[str]) -> Column:
    return sum(isnull(name).cast("int") for name in columns)


def _split_valid_and_rejected(
    name: str, rows: DataFrame, kept: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid and rejected rows. Rereading the valid rows needs no shuffle."""
    key = CONSTRAINTS[name].primary_key
    columns = rows.columns
    classified = materialize_partitioned(_with_outcome(name, rows, kept), "outcome")
    outcome = col("outcome")

    conflicts = collapse_duplicates(
        classified.filter(outcome == _DUPLICATE_KEY_REASON).drop("outcome")
    )
    row = struct(*conflicts.columns)
    best_row = F.min(struct(_count_null_fields(columns), row.alias("row")))["row"]
    best_per_key = conflicts.groupBy(key).agg(best_row.alias("winner"))
    joined = join_lookup(conflicts, best_per_key, key, how="inner")
    ranked = materialize_with_stats(
        joined.select(*conflicts.columns, (row == col("winner")).alias("wins"))
    )
    duplicate_count = (col("copies") - col("wins").cast("int")).alias("copies")
    duplicates = expand_duplicates(ranked.select(*columns, duplicate_count))
    return (
        classified.filter(outcome.isNull())
        .drop("outcome")
        .union(ranked.filter("wins").select(*columns)),
        classified.filter(outcome != _DUPLICATE_KEY_REASON).union(
            duplicates.select(*columns, lit("REPEATED_KEY"))
        ),
    )


def _with_outcome(
    name: str, rows: DataFrame, kept: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``outcome`` column with each row's first rejection reason, or null if it is valid.

    Foreign keys are checked against the validated parent tables in ``kept``.
    """
    constraints = CONSTRAINTS[name]
    columns = rows.columns
    key = constraints.primary_key
    foreign_keys = [
        column for column in _FOREIGN_KEY_PARENTS if column in columns and column != key
    ]
    # Hash collisions are harmless: the flagged rows are later deduplicated by their actual key.
    rows = rows.withColumn(_ID_HASH_COLUMN, xxhash64(key))
    key_sets = _collect_key_sets(rows, foreign_keys)
    duplicate_hashes = materialize_with_stats(key_sets[_ID_HASH_COLUMN]).withColumn(
        "rank", lit(_REASON_RANKS[_DUPLICATE_KEY_REASON])
    )
    rows = rows.join(duplicate_hashes, _ID_HASH_COLUMN, "left")
    for column in foreign_keys:
        parent, reason = _FOREIGN_KEY_PARENTS[column]
        rows = flag_unmatched(rows, kept[parent], column, reason, key_sets.get(column))
        rows = _with_rejection_rank(rows, reason, all_not_null(column) & col(reason))
    rows = _with_rejection_rank(
        rows, "NULL_FIELD", ~all_not_null(key, *constraints.also_required)
    )
    return rows.select(*columns, label_at("rank", _REJECTION_REASONS).alias("outcome"))


def _with_rejection_rank(rows: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Update ``rank`` to the highest-priority reason. A single integer keeps joined rows narrow."""
    return rows.withColumn(
        "rank", least("rank", when(condition, _REASON_RANKS[reason]))
    )


def _collect_key_sets(rows: DataFrame, foreign_keys: list[str]) -> dict[str, DataFrame]:
    """Compute the duplicate id hashes and each foreign key's distinct values in a single scan.

    With only one foreign key, its values are omitted: materializing them costs more than a rescan.
    """
    if len(foreign_keys) < 2:
        return {
            _ID_HASH_COLUMN: rows.groupBy(_ID_HASH_COLUMN)
            .count()
            .filter("count > 1")
            .select(_ID_HASH_COLUMN)
        }
    columns = [_ID_HASH_COLUMN, *foreign_keys]
    grouped_by = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    counts = rows.groupingSets([[name] for name in columns], *columns).agg(
        grouped_by.alias("list"), count("*").alias("count")
    )
    key_sets = materialize_partitioned(
        counts.filter((col("list") != _ID_HASH_COLUMN) | (col("count") > 1)), "list"
    )
    return {name: key_sets.filter(col("list") == name).select(name) for name in columns}


def _validate_keys(store: Store) -> None:
    audit = foreign_key_audit(
        store.candidates,
        store.offers,
        store.interviews,
        store.events,
        primary_keys=True,
    )
    invalid_tables = {
        row.child_table for row in audit.filter("violations > 0").collect()
    }
    if invalid_tables:
        raise RuntimeError(f"Keys do not hold in {sorted(invalid_tables)}.")
