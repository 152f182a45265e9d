"""Data quality checks for the monitoring page. Violations are reported, never raised."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from offertrail.functions.stages import is_accepted_unsigned, is_missing_hash
from offertrail.functions.times import day_of, moment
from offertrail.lifecycle import FRESHNESS_SLA_HOURS, HASH_REQUIRED_STATUSES
from offertrail.operators.freshness import age_hours, freshness_status
from offertrail.scale.joins import anti_join
from offertrail.scale.unions import combine_single_rows, union_by_name


def duplicate_offers(offers: DataFrame) -> DataFrame:
    """Return candidates with multiple offer rows, highest count first. Null ids form one group."""
    counts = offers.groupBy("candidate_id").agg(count("*").alias("offer_count"))
    return counts.filter("offer_count > 1").orderBy(desc("offer_count"), "candidate_id")


def missing_hash_offers(
    offers: DataFrame, statuses: Sequence[str] = HASH_REQUIRED_STATUSES
) -> DataFrame:
    """Return offers in the given statuses with a null hash. An empty string is not missing."""
    return offers.filter(is_missing_hash(statuses)).select(
        "offer_id", "candidate_id", "offer_status", "offer_hash", "signed_timestamp"
    )


def stage_order_violations(offers: DataFrame) -> DataFrame:
    """Return one row with the number of offers accepted without being signed."""
    return offers.filter(is_accepted_unsigned()).agg(
        count("*").alias("stage_order_violations")
    )


def orphan_events(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the number of events whose candidate id is null or unknown."""
    candidate_refs = union_by_name(
        candidates.select(
            "candidate_id", isnotnull("candidate_id").alias("is_registration")
        ),
        events.select("candidate_id", lit(True).alias("is_event")),
    )
    per_candidate = candidate_refs.groupBy("candidate_id").agg(
        count_if("is_registration").alias("registrations"),
        count("is_event").alias("events"),
    )
    return per_candidate.filter("registrations = 0").agg(
        _sum_or_zero("events").alias("orphan_events")
    )


def event_integrity(
    candidates: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row with orphan event and stage order violation counts, and PASS if both are 0."""
    counts = combine_single_rows(
        orphan_events(candidates, events), stage_order_violations(offers)
    )
    return counts.withColumn("status", _integrity_status())


def quality_summary(
    candidates: DataFrame,
    offers: DataFrame,
    events: DataFrame,
    as_of: datetime,
    sla_hours: int = FRESHNESS_SLA_HOURS,
) -> DataFrame:
    """Return one row with each check's result and an overall PASS or ATTENTION_NEEDED status."""
    now = moment(as_of)
    checks = _compute_quality_metrics(candidates, offers, events).select(
        "duplicate_candidates_flagged",
        "null_hash_signed_offers_flagged",
        "total_events",
        "last_event_time",
        age_hours(now).alias("age_hours"),
        freshness_status(now, sla_hours).alias("freshness_status"),
        "orphan_events",
        "stage_order_violations",
        _integrity_status().alias("integrity_status"),
    )
    is_healthy = (
        (col("duplicate_candidates_flagged") == 0)
        & (col("null_hash_signed_offers_flagged") == 0)
        & (col("freshness_status") == "PASS")
        & (col("integrity_status") == "PASS")
    )
    overall_status = when(is_healthy, "PASS").otherwise("ATTENTION_NEEDED")
    return checks.withColumn("overall_status", overall_status)


def _compute_quality_metrics(
    candidates: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the metrics for all checks with one scan per table and one shuffle by candidate."""
    combined = union_by_name(
        candidates.select("candidate_id", lit(True).alias("is_registration")),
        offers.select(
            "candidate_id",
            lit(True).alias("is_offer"),
            is_missing_hash().alias("lacks_hash"),
            is_accepted_unsigned().alias("is_unsigned"),
        ),
        events.select("candidate_id", lit(True).alias("is_event"), "event_timestamp"),
    )
    per_candidate = combined.groupBy("candidate_id").agg(
        count_if("is_registration").alias("registrations"),
        count_if("is_offer").alias("offers"),
        count_if("lacks_hash").alias("missing_hashes"),
        count_if("is_unsigned").alias("unsigned"),
        count_if("is_event").alias("events"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    is_unknown = isnull("candidate_id") | (col("registrations") == 0)
    return per_candidate.agg(
        count_if(col("offers") > 1).alias("duplicate_candidates_flagged"),
        _sum_or_zero("missing_hashes").alias("null_hash_signed_offers_flagged"),
        _sum_or_zero("events").alias("total_events"),
        F.max("last_event_time").alias("last_event_time"),
        _sum_or_zero(when(is_unknown, col("events"))).alias("orphan_events"),
        _sum_or_zero("unsigned").alias("stage_order_violations"),
    )


def daily_quality_trend(
    candidates: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Count quality issues by offer creation date or event date, to show when a defect began."""
    event_day = day_of("event_timestamp").alias("day")
    offer_metrics = offers.groupBy(day_of("created_timestamp").alias("day")).agg(
        count("*").alias("offer_rows"),
        count_if(is_missing_hash()).alias("missing_hashes"),
        count_if(is_accepted_unsigned()).alias("stage_order_violations"),
    )
    event_counts = events.groupBy(event_day, "candidate_id").agg(
        count("*").alias("orphan_events")
    )
    orphan_counts = anti_join(event_counts, candidates, "candidate_id")
    delivery_metrics = events.groupBy(event_day).agg(
        count("*").alias("event_rows"),
        (count("*") - count_distinct("event_id")).alias("redelivered_events"),
    )
    metric_columns = [
        *offer_metrics.columns[1:],
        "event_rows",
        "orphan_events",
        "redelivered_events",
    ]
    by_day = union_by_name(offer_metrics, orphan_counts, delivery_metrics).groupBy(
        "day"
    )
    return by_day.agg(*(_sum_or_zero(name).alias(name) for name in metric_columns))


def _sum_or_zero(column: Column | str) -> Column:
    return zeroifnull(F.sum(column))


def _integrity_status() -> Column:
    violation_count = col("orphan_events") + col("stage_order_violations")
    return when(violation_count == 0, "PASS").otherwise("FAIL")
