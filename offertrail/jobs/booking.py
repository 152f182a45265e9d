"""Book interviews and append them to a store's interviews table.

Appending multiple Parquet files is not atomic, so each run first writes its bookings to a
write-ahead journal. The next run uses the journal to complete a partial append.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from offertrail.lifecycle import DEFAULT_SEED
from offertrail.operators.scheduling import plan_interviews
from offertrail.scale.joins import semi_join, filter_new_keys
from offertrail.sources.batches import BatchLog
from offertrail.sources.notes import MetadataFile
from offertrail.sources.schemas import STRING, TIMESTAMP, build_schema
from offertrail.sources.store import Store

BOOKINGS_SCHEMA = build_schema(
    interview_id=STRING,
    candidate_id=STRING,
    offer_id=STRING,
    accepted_timestamp=TIMESTAMP,
    schedule_time=TIMESTAMP,
    interview_status=STRING,
)

log = logging.getLogger(__name__)


class BookingRun(NamedTuple):
    """A run's bookings, with counts of created interviews and accepted offers with no candidate."""

    bookings: DataFrame
    created: int
    without_candidate: int


def book_interviews(
    offers: DataFrame,
    store: Store,
    seed: int = DEFAULT_SEED,
    one_per_candidate: bool = False,
) -> BookingRun:
    """Append an interview to the store for every accepted offer whose candidate has none.

    This is idempotent and leaves existing interviews unchanged. ``created`` includes bookings
    recovered from an interrupted run.
    """
    recovered_count = recover_interrupted_append(store)
    plan = plan_interviews(offers, store.interviews, seed, one_per_candidate)
    bookings, planned_count = append_bookings(plan, store)
    created_count = recovered_count + planned_count
    skipped_count = offers.filter(
        isnotnull("accepted_timestamp") & isnull("candidate_id")
    ).count()
    log.info(
        "Booked %d interviews; %d accepted offers name no candidate",
        created_count,
        skipped_count,
    )
    return BookingRun(bookings, created_count, skipped_count)


def append_bookings(plan: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Write planned interviews to the journal, then append them to the interviews table.

    Call ``recover_interrupted_append`` before planning.
    """
    journal = booking_journal(store)
    progress = _progress_marker(store)
    batch_id = progress.read().get("next") or journal.next_number()
    bookings = journal.write(batch_id, plan)
    count = bookings.count()
    if count:
        progress.write({"next": batch_id + 1, "appending": batch_id})
        store.append("interviews", bookings)
    progress.write({"next": batch_id + 1})
    return bookings, count


def booking_journal(store: Store) -> BatchLog:
    """Return the journal of each run's planned bookings, including their offer ids."""
    return BatchLog(store.spark, f"{store.folder}/booking_journal", BOOKINGS_SCHEMA)


def read_committed_bookings(store: Store) -> DataFrame:
    """Return the journaled bookings from all runs that are present in the interviews table."""
    return semi_join(
        booking_journal(store).read(), store.interviews, "interview_id"
    ).distinct()


def recover_interrupted_append(store: Store) -> int:
    """Append the missing rows of a partially written batch and return their count.

    If no row of the batch is in the table, either the run stopped before appending or the table
    has since been reloaded. In both cases the batch is skipped and the caller should replan.
    """
    progress = _progress_marker(store)
    batch_id = progress.read().get("appending")
    if batch_id is None:
        return 0
    planned = booking_journal(store).batch(batch_id)
    missing = filter_new_keys(planned, store.interviews, "interview_id")
    remaining_count = missing.count() % planned.count()
    if remaining_count:
        log.warning("Completing the bookings of an interrupted run in %s", store.folder)
        store.append("interviews", missing)
    progress.write({"next": batch_id + 1})
    return remaining_count


def _progress_marker(store: Store) -> MetadataFile:
    return MetadataFile(store.spark, f"{booking_journal(store).folder}/_progress")
