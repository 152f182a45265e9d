"""Backfill, deduplicate and validate the offers table. ``jobs.mending`` writes the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from offertrail.functions.columns import label_at, all_not_null
from offertrail.functions.seals import is_tampered
from offertrail.functions.stages import (
    is_accepted_unsigned,
    furthest_stage_position,
    is_missing_hash,
)
from offertrail.lifecycle import (
    OFFER_STATUSES,
    SEAL_TAG,
    STAGE_COLUMNS,
    STAGE_NAMES,
    STAGES,
)
from offertrail.operators.journeys import earliest_stage_times
from offertrail.scale.copies import collapse_duplicates, expand_duplicates
from offertrail.scale.joins import flag_unmatched, join_lookup
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import checkpoint, materialize_with_stats
from offertrail.sources.schemas import OFFERS

# Deduplication key: rows sharing these values are retries of one offer, regardless of offer id.
RETRY_KEY = ("candidate_id", "created_timestamp")


def backfill_offers(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Backfill null stage timestamps from the event log and insert offers found only in the log.

    Existing values are never overwritten. ``action`` marks each row as KEPT, FILLED or INSERTED.
    """
    stage_times = checkpoint(earliest_stage_times(events, STAGES)).withColumn(
        "offer_status", label_at(furthest_stage_position(), STAGE_NAMES)
    )
    logged_times = stage_times.select(
        "offer_id", struct(*STAGE_COLUMNS).alias("logged")
    )
    filled_columns = {name: coalesce(name, f"logged.{name}") for name in STAGE_COLUMNS}
    fill_conditions = [
        isnull(name) & isnotnull(f"logged.{name}") for name in STAGE_COLUMNS
    ]
    action = when(greatest(*fill_conditions), "FILLED").otherwise("KEPT")
    backfilled = join_lookup(offers, logged_times, "offer_id").withColumns(
        {**filled_columns, "action": action}
    )

    missing_offers = stage_times.join(
        offers.select("offer_id").distinct(), "offer_id", "left_anti"
    )
    inserted = missing_offers.withColumn("action", lit("INSERTED"))
    return union_by_name(backfilled, inserted).select(*OFFERS.names, "action")


def split_retry_duplicates(
    offers: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split offers into deduplicated rows and retry duplicates tagged with their ``kept_offer_id``.

    Within each duplicate group, prefer a row whose id appears in the event log, then the row with
    the most stage timestamps, then the smallest id.
    """
    offers = offers.select(*OFFERS.names)
    key_counts = offers.filter(all_not_null(*RETRY_KEY)).groupBy(*RETRY_KEY).count()
    duplicate_keys = materialize_with_stats(key_counts.filter("count > 1"))
    duplicates = collapse_duplicates(
        join_lookup(offers, duplicate_keys, *RETRY_KEY, how="left_semi")
    )
    duplicates = flag_unmatched(
        materialize_with_stats(duplicates), events, "offer_id", "is_unlogged"
    )

    row = struct(*OFFERS.names)
    null_timestamp_count = sum(isnull(name).cast("int") for name in STAGE_COLUMNS)
    preferred_row = F.min(
        struct("is_unlogged", null_timestamp_count, row.alias("row"))
    )["row"]
    originals = duplicates.groupBy(*RETRY_KEY).agg(preferred_row.alias("original"))

    unique_offers = join_lookup(offers, duplicate_keys, *RETRY_KEY, how="left_anti")
    deduplicated = unique_offers.unionByName(originals.select("original.*"))
    removed_count = col("copies") - (row == col("original")).cast("int")
    removed = join_lookup(duplicates, originals, *RETRY_KEY).select(
        *OFFERS.names,
        col("original.offer_id").alias("kept_offer_id"),
        removed_count.alias("copies"),
    )
    return deduplicated, expand_duplicates(removed).drop("copy")


def summarize_retries(removed: DataFrame) -> DataFrame:
    """Return the retained id and the counts of removed rows and ids for each duplicate group."""
    return removed.groupBy(*RETRY_KEY, "kept_offer_id").agg(
        count("*").alias("removed_rows"),
        count_distinct(nullif("offer_id", "kept_offer_id")).alias("removed_ids"),
    )


def validate_offers(
    offers: DataFrame, candidates: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed checks, or null if the row is valid."""
    duplicate_ids = materialize_with_stats(
        offers.groupBy("offer_id").count().filter("count > 1")
    )
    flagged = flag_unmatched(offers, candidates, "candidate_id", "no_candidate")
    joined = join_lookup(flagged, duplicate_ids, "offer_id")
    checks = {
        "REPEATED_ID": isnotnull("count"),
        "NO_CANDIDATE": col("no_candidate"),
        "BAD_STATUS": isnull("offer_status")
        | ~col("offer_status").isin(*OFFER_STATUSES),
        "MISSING_HASH": is_missing_hash(),
        "TAMPERED": is_tampered(tag),
        "ACCEPTED_UNSIGNED": is_accepted_unsigned(),
    }
    reasons = concat_ws(
        ",", *(when(is_invalid, code) for code, is_invalid in checks.items())
    )
    return joined.select(*OFFERS.names, nullif(reasons, lit("")).alias("reasons"))
