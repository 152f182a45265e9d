"""Data quality audits for declared but unenforced constraints and cross-table consistency."""

import operator
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    get,
    isnull,
    lit,
    when,
    zeroifnull,
)

from offertrail.functions.columns import explode_records, label_at, all_not_null
from offertrail.functions.stages import (
    stage_event_time,
    furthest_stage_position,
    is_stage_event,
)
from offertrail.lifecycle import (
    CANDIDATE_STATUSES,
    EVENT_NAMES,
    INTERVIEW_STATUSES,
    OFFER_STATUSES,
    STAGE_COLUMNS,
    STAGE_NAMES,
    STAGE_BY_STATUS,
    STAGES,
    STAGE_TRANSITIONS,
)
from offertrail.scale.joins import join_lookup
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_with_stats


class TableConstraints(NamedTuple):
    """The constraints declared for a table."""

    primary_key: str
    also_required: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...]
    allowed_values: dict[str, tuple[str, ...]]


CONSTRAINTS = {
    "candidates": TableConstraints(
        primary_key="candidate_id",
        also_required=("full_name", "email", "status", "created_at"),
        unique=(("email",),),
        allowed_values={"status": CANDIDATE_STATUSES},
    ),
    "offers": TableConstraints(
        primary_key="offer_id",
        also_required=("candidate_id", "offer_status"),
        unique=(("candidate_id", "offer_id"),),
        allowed_values={"offer_status": OFFER_STATUSES},
    ),
    "interviews": TableConstraints(
        primary_key="interview_id",
        also_required=("candidate_id", "interview_status"),
        unique=(),
        allowed_values={"interview_status": INTERVIEW_STATUSES},
    ),
    "offer_events": TableConstraints(
        primary_key="event_id",
        also_required=("event_name", "event_timestamp"),
        unique=(),
        allowed_values={"event_name": EVENT_NAMES},
    ),
}


def constraint_audit(
    candidates: DataFrame, offers: DataFrame, interviews: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the violations of each rule in ``CONSTRAINTS``, scanning each table once."""
    return union_by_name(
        _audit_table("candidates", candidates),
        _audit_table("offers", offers),
        _audit_table("interviews", interviews),
        _audit_table("offer_events", events),
    )


def _audit_table(table: str, df: DataFrame) -> DataFrame:
    constraints = CONSTRAINTS[table]
    checks = [
        (
            constraints.primary_key,
            "PRIMARY_KEY",
            _duplicate_key_count(constraints.primary_key),
        )
    ]
    checks += [
        (",".join(key), "UNIQUE", _duplicate_key_count(*key))
        for key in constraints.unique
    ]
    checks += [
        (name, "NOT_NULL", count_if(isnull(name)))
        for name in (constraints.primary_key, *constraints.also_required)
    ]
    checks += [
        (name, "ALLOWED_VALUES", count_if(~col(name).isin(*values)))
        for name, values in constraints.allowed_values.items()
    ]
    violation_counts = df.agg(array(*(count for _, _, count in checks)).alias("counts"))
    return violation_counts.select(
        explode_records(
            {
                "table_name": table,
                "column_name": name,
                "rule": rule,
                "violations": get("counts", index),
            }
            for index, (name, rule, _) in enumerate(checks)
        )
    )


def _duplicate_key_count(*key_columns: str) -> Column:
    """Return an aggregate that counts duplicates: rows with no null key column minus distinct keys."""
    return call_function("count", *map(col, key_columns)) - count_distinct(*key_columns)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and distinct count for each column of each table.

    All columns are unpivoted into one narrow aggregation, which is much cheaper than a separate
    distinct count for each column of a wide table.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    positions = {column: position for position, column in enumerate(columns, start=1)}
    dtypes = sorted({dtype for df in tables.values() for _, dtype in df.dtypes})
    typed_nulls = {dtype: lit(None).cast(dtype) for dtype in dtypes}

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        records = (
            typed_nulls | {dtype: col(name), "at": positions[table, name]}
            for name, dtype in df.dtypes
        )
        return df.select(explode_records(records))

    value_counts = (
        union_by_name(*starmap(unpivot_table, tables.items()))
        .groupBy("at", *dtypes)
        .count()
    )
    # An empty table unpivots to no rows, but its columns must still appear in the output.
    all_positions = value_counts.sparkSession.range(
        1, len(columns) + 1, numPartitions=1
    )
    is_null = reduce(operator.and_, map(isnull, dtypes))
    return (
        union_by_name(
            value_counts,
            all_positions.select(col("id").alias("at"), lit(0).alias("count")),
        )
        .groupBy("at")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
        .select(
            label_at("at", [table for table, _ in columns]).alias("table_name"),
            label_at("at", [name for _, name in columns]).alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


class _KeyReference(NamedTuple):
    """A reference from a child table's column to a parent table's primary key."""

    child_table: str
    child_column: str
    parent_table: str


def foreign_key_audit(
    candidates: DataFrame,
    offers: DataFrame,
    interviews: DataFrame,
    events: DataFrame,
    primary_keys: bool = False,
) -> DataFrame:
    """Count orphan rows (non-null key with no parent) for each of the four foreign keys.

    With ``primary_keys``, each table also gets a self-referencing row that counts its duplicate
    primary keys. All referencing and referenced columns then share one scan.
    """
    child_tables = {"offers": offers, "interviews": interviews, "offer_events": events}
    tables = {"candidates": candidates, **child_tables}
    candidate_refs = [
        _KeyReference(name, "candidate_id", "candidates") for name in child_tables
    ]
    offer_refs = [_KeyReference("offer_events", "offer_id", "offers")]
    ref_groups = [candidate_refs, offer_refs]
    if primary_keys:
        self_refs = {
            name: _KeyReference(name, CONSTRAINTS[name].primary_key, name)
            for name in tables
        }
        related_refs = [
            *candidate_refs,
            *offer_refs,
            self_refs["candidates"],
            self_refs["offers"],
        ]
        # Aggregate unreferenced primary keys separately so each id needs only one counter in memory.
        ref_groups = [
            related_refs,
            [self_refs["interviews"]],
            [self_refs["offer_events"]],
        ]
    return union_by_name(*(_find_orphan_rows(tables, refs) for refs in ref_groups))


def _find_orphan_rows(
    tables: Mapping[str, DataFrame], refs: list[_KeyReference]
) -> DataFrame:
    """Count the violations of all key references with a single shuffle of per-value counts."""
    # Maps table -> key column -> alias of its count column.
    aliases: dict[str, dict[str, str]] = defaultdict(dict)
    for child, key, parent in refs:
        aliases[parent][key], aliases[child][key] = f"{parent}_{key}", f"{child}_{key}"
    key_values = [
        tables[table]
        .withColumnsRenamed(renames)
        .unpivot([], list(renames.values()), "source", "value")
        for table, renames in aliases.items()
    ]
    counts = [
        count_if(col("source") == name).alias(name)
        for renames in aliases.values()
        for name in renames.values()
    ]
    value_counts = (
        union_by_name(*key_values)
        .filter(all_not_null("value"))
        .groupBy("value")
        .agg(*counts)
    )

    def count_violations(child: str, key: str, parent: str) -> Column:
        child_rows = col(aliases[child][key])
        parent_rows = col(aliases[parent][key])
        violations = (
            when(child_rows > 1, child_rows - 1)
            if child == parent
            else when(parent_rows == 0, child_rows)
        )
        return zeroifnull(F.sum(violations))

    violation_counts = value_counts.agg(
        array(*starmap(count_violations, refs)).alias("counts")
    )
    return violation_counts.select(
        explode_records(
            ref._asdict() | {"violations": get("counts", index)}
            for index, ref in enumerate(refs)
        )
    )


def stage_sequence_audit(offers: DataFrame) -> DataFrame:
    """Return each reached offer stage whose preceding stage is missing or has a later timestamp."""
    checks = explode_records(
        {
            "stage": later.name,
            "violation": _sequence_violation(col(earlier.column), col(later.column)),
        }
        for earlier, later in STAGE_TRANSITIONS
    )
    return offers.select("offer_id", checks).filter(all_not_null("violation"))


def _sequence_violation(earlier: Column, later: Column) -> Column:
    is_skipped = earlier.isNull() & later.isNotNull()
    return when(is_skipped, "MISSING_PREDECESSOR").when(earlier > later, "OUT_OF_ORDER")


def offer_status_mismatches(offers: DataFrame) -> DataFrame:
    """Return offer rows whose status is unknown, or behind or ahead of their furthest timestamp.

    The funnel uses timestamps while the hash and stall checks use status, so they disagree on
    these rows.
    """
    status_cases = [
        when(col("offer_status") == status, STAGES.index(stage) + 1)
        for status, stage in STAGE_BY_STATUS.items()
    ]
    status_position = coalesce(*status_cases)
    furthest_position = furthest_stage_position()
    finding = (
        when(status_position < furthest_position, "STATUS_BEHIND")
        .when(status_position > furthest_position, "STATUS_AHEAD")
        .otherwise("UNKNOWN_STATUS")
    )
    return offers.filter(~status_position.eqNullSafe(furthest_position)).select(
        "offer_id",
        "offer_status",
        label_at(furthest_position, STAGE_NAMES).alias("furthest_stage"),
        finding.alias("finding"),
    )


def reconcile_offers_with_events(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each offer stage whose earliest time differs between the table and the event log."""
    event_times = {
        f"logged_{stage.column}": stage_event_time(stage) for stage in STAGES
    }
    combined = union_by_name(
        offers.select("offer_id", lit(True).alias("in_table"), *STAGE_COLUMNS),
        events.filter(is_stage_event(*STAGES))
        .withColumns(event_times)
        .select("offer_id", *event_times),
    )
    earliest_times = (
        combined.filter(all_not_null("offer_id"))
        .groupBy("offer_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("in_table", *STAGE_COLUMNS, *event_times)
            )
        )
    )
    per_stage = explode_records(
        {
            "stage": stage.name,
            "table_time": col(stage.column),
            "log_time": col(log_column),
        }
        for stage, log_column in zip(STAGES, event_times, strict=True)
    )
    finding = (
        when(isnull("in_table"), "UNKNOWN_OFFER")
        .when(isnull("table_time"), "MISSING_TIMESTAMP")
        .when(isnull("log_time"), "MISSING_EVENT")
        .otherwise("TIME_DIFFERS")
    )
    return (
        earliest_times.select("offer_id", "in_table", per_stage)
        .filter(~equal_null("table_time", "log_time"))
        .select("offer_id", "stage", "table_time", "log_time", finding.alias("finding"))
    )


def event_owner_mismatches(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Summarize events for existing offers whose candidate matches none of that offer's rows."""
    join_keys = ("offer_id", "candidate_id")
    key_pairs = union_by_name(
        events.filter(all_not_null(*join_keys)).select(*join_keys),
        offers.select(*join_keys, lit(True).alias("is_owner")),
    )
    unmatched = (
        key_pairs.groupBy(*join_keys)
        .agg(F.count("is_owner").alias("rows"))
        .filter("rows = 0")
    )
    owners = offers.groupBy("offer_id").agg(F.min("candidate_id").alias("owner_id"))
    # Find the mismatched pairs first to avoid shuffling the ids of all other events.
    mismatches = materialize_with_stats(
        join_lookup(unmatched.select(*join_keys), owners, "offer_id", how="inner")
    )
    return (
        join_lookup(events, mismatches, *join_keys, how="inner")
        .groupBy(*join_keys, "owner_id")
        .agg(
            count_distinct("event_id").alias("events"),
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
        )
    )
