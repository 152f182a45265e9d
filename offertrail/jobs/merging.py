"""Incrementally update tables from change data capture (CDC) batches, without a full reload."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offertrail.functions.columns import all_not_null
from offertrail.operators.changes import filter_newer_changes
from offertrail.operators.trends import daily_conversion, revise_daily_conversion
from offertrail.scale.workspace import scratch_scope, materialize_with_stats
from offertrail.sources.batches import BatchLog
from offertrail.sources.keyed import KeyedTable
from offertrail.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    OFFER_CHANGES,
    OFFERS,
    build_schema,
)

DAILY_CONVERSION_SCHEMA = build_schema(
    day=DATE, offers_created=LONG, offers_accepted=LONG, acceptance_rate_pct=DOUBLE
)

log = logging.getLogger(__name__)


class CurrentOffers:
    """A persisted copy of the offers table, kept up to date by upserting changes.

    An offer's latest change replaces all its rows. Each row records its source ``change_id``, so
    a duplicate, late or out-of-order batch never overwrites newer data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/current_offers",
            OFFER_CHANGES,
            "offer_id",
            searchable=True,
        )

    def start_from(self, offers: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if not self.table.layers():
            self.table.upsert(0, offers)

    def apply(self, changes: DataFrame, existing: DataFrame | None = None) -> None:
        """Atomically merge a batch of changes.

        Pass the ``existing`` rows for the batch's offers, if already loaded, to skip the lookup.
        """
        batch_id = self.table.next_number()
        existing = self.table.matching(changes) if existing is None else existing
        self.table.upsert(
            batch_id,
            filter_newer_changes(changes, existing.filter(all_not_null("change_id"))),
        )
        log.info("Merged delivery %d into %s", batch_id, self.table.folder)

    def read(self) -> DataFrame:
        """Return the current state of the offers table."""
        return self.table.read().select(*OFFERS.names)


class DailyConversion:
    """A daily conversion table maintained incrementally from ``CurrentOffers`` in the same folder.

    Version n reflects the offers after merge n. If a run fails between the merge and the aggregate
    update, the next run catches up, and no merge is ever counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.offers = CurrentOffers(spark, folder)
        self.versions = BatchLog(
            spark, f"{folder}/daily_conversion", DAILY_CONVERSION_SCHEMA
        )

    def start_from(self, offers: DataFrame) -> None:
        """Initialize the offers and daily conversion tables, unless they already exist."""
        self.offers.start_from(offers)
        self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, then update the days affected by the old and new rows."""
        self._catch_up()
        with scratch_scope(changes.sparkSession):
            existing = materialize_with_stats(self.offers.table.matching(changes))
            self.offers.apply(changes, existing)
            self._catch_up(existing)

    def _catch_up(self, before_merge: DataFrame | None = None) -> None:
        table = self.offers.table
        version = table.next_number() - 1
        if version < 0 or self.versions.has(version):
            return
        if self.versions.has(version - 1):
            added = table.last_batch()
            if before_merge is None:
                removed = table.matching(added, before=version)
            else:
                removed = before_merge.join(added, "offer_id", "left_semi")
            updated = revise_daily_conversion(
                self.versions.batch(version - 1), removed, added
            )
        else:
            updated = daily_conversion(self.offers.read())
        self.versions.write(version, updated)

    def read(self) -> DataFrame:
        """Return the latest version of the daily conversion table."""
        return self.versions.latest()


def split_backlog(changes: DataFrame, max_batches: int) -> Iterator[DataFrame]:
    """Split a backlog into at most ``max_batches`` batches, in ``change_id`` (arrival) order.

    The batches cover every change. Merging them one at a time checkpoints a long catch-up.
    """
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    step = (max_id - min_id) // max_batches + 1
    for start in range(min_id, max_id + 1, step):
        yield changes.filter(
            col("change_id").between(start, min(start + step - 1, max_id))
        )
