"""Named queries for store maintenance: seals, the ledger, reminders, constraints and compaction."""

import itertools
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_distinct,
    equal_null,
    isnotnull,
    lit,
    pmod,
)

from offertrail.functions.seals import compute_offer_hash, verdict
from offertrail.functions.times import day_of, time_bucket
from offertrail.jobs import enforcing, reminders, sealing
from offertrail.lifecycle import SEAL_TAG
from offertrail.operators import changes, ledger
from offertrail.plans.defaults import (
    AS_OF,
    LEDGER_RUNS,
    NEXT_SEAL_TAG,
    REMINDER_RUNS,
    get_output_store,
)
from offertrail.sources.day_log import DayPartitionedLog, is_day_closed
from offertrail.sources.store import Store


def _copy_offers_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    output = get_output_store(spark, output_dir)
    output.create("offers", Store(spark, data_dir).offers)
    return output


def publish_seal_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moments: Sequence[datetime] = LEDGER_RUNS,
    tag: str = SEAL_TAG,
) -> DataFrame:
    """Seal a copy of the offers, append to the ledger at each run time and return the ledger."""
    output = _copy_offers_to_store(spark, data_dir, output_dir)
    seal_ledger = sealing.Ledger(spark, f"{output.folder}/ledger")
    for as_of in moments:
        sealing.publish_ledger(output, seal_ledger, as_of.date(), tag)
    return seal_ledger.entries().join(
        broadcast(seal_ledger.roots().drop("leaves")), "signing_day"
    )


def audit_published_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the ledger, apply the change feed and return the offers that no longer match it."""
    store = Store(spark, data_dir)
    output = get_output_store(spark, output_dir)
    seal_ledger = sealing.Ledger(spark, f"{output.folder}/ledger")
    seal_ledger.publish(store.offers, as_of.date())
    updated_df = output.replace(
        "offers", changes.apply_changes(store.offers, store.changes)
    )
    return sealing.audit_ledger(seal_ledger, updated_df, output, as_of.date()).findings


def issue_seal_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inclusion proof linking each sealed offer to its signing day's root hash."""
    receipts_df = ledger.seal_receipts(Store(spark, data_dir).offers)
    return get_output_store(spark, output_dir).replace("seal_receipts", receipts_df)


def rotate_seal_tag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str = SEAL_TAG,
    new_tag: str = NEXT_SEAL_TAG,
) -> DataFrame:
    """Rotate the seal tag on a copy of the offers and verify every row with the new tag."""
    rotated_df = sealing.rotate_tag(
        _copy_offers_to_store(spark, data_dir, output_dir), tag, new_tag
    )
    return rotated_df.withColumn("status", verdict(compute_offer_hash(new_tag)))


def queue_interview_reminders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moments: Sequence[datetime] = REMINDER_RUNS,
) -> DataFrame:
    """At each run time, queue reminders for interviews in the next two days."""
    store = Store(spark, data_dir)
    outbox = reminders.Outbox(spark, get_output_store(spark, output_dir).folder)
    for as_of in moments:
        outbox.queue(store.interviews, store.candidates, as_of)
    return outbox.read()


def enforce_declared_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four tables with key constraints enforced and return the outcome of each row."""
    output = get_output_store(spark, output_dir)
    enforcing.enforce_constraints(Store(spark, data_dir), output)
    return enforcing.read_row_outcomes(output)


def compact_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    deliveries: int = 10,
) -> DataFrame:
    """Append events in batches, compact after each of the last two and return per-day stats."""
    events = Store(spark, data_dir).events.withColumn(
        "event_day", day_of("event_timestamp")
    )
    day_log = DayPartitionedLog(
        spark, f"{get_output_store(spark, output_dir).folder}/log"
    )
    for batch_id, batch_df in enumerate(_split_by_event_time(events, deliveries)):
        day_log.append(batch_id, batch_df)
        if batch_id >= deliveries - 2:
            day_log.compact(as_of.date())
    return _daily_partition_stats(day_log, as_of.date())


def _split_by_event_time(events: DataFrame, deliveries: int) -> list[DataFrame]:
    """Split events by time into roughly equal batches that are deterministic across reruns."""
    hour = time_bucket("event_timestamp", timedelta(hours=1))
    # Safe to collect: one row per hour, so the size is bounded by the time range.
    counts = sorted(events.filter(isnotnull(hour)).groupBy(hour).count().collect())
    cumulative = list(itertools.accumulate(count for _, count in counts))
    split_indices = [
        bisect_left(cumulative, cumulative[-1] * n / deliveries)
        for n in range(1, deliveries)
        if counts
    ]
    batch_by_time = sum(
        ((hour > counts[i][0]).cast("int") for i in split_indices), 0 * hour
    )
    batch_col = coalesce(batch_by_time, pmod(F.hash("event_id"), lit(deliveries)))
    return [events.filter(batch_col == batch_id) for batch_id in range(deliveries)]


def _daily_partition_stats(day_log: DayPartitionedLog, as_of: date) -> DataFrame:
    counts_df = (
        day_log.read()
        .groupBy("event_day", is_day_closed(as_of).alias("closed"))
        .agg(
            F.count("*").alias("event_rows"),
            count_distinct("event_id").alias("distinct_events"),
            count_distinct("offer_id").alias("distinct_offers"),
        )
    )
    sizes_df = day_log.sizes().withColumnRenamed("event_day", "day")
    return counts_df.join(sizes_df, equal_null("event_day", "day")).drop("day")
