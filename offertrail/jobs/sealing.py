"""Jobs that write offer hashes and maintain an append-only ledger to detect later rehashing."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from offertrail.functions.times import day_of
from offertrail.lifecycle import SEAL_TAG
from offertrail.operators import ledger, verification
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import scratch_scope, materialize_with_stats
from offertrail.sources.batches import BatchLog
from offertrail.sources.schemas import DATE, BOOLEAN, LONG, STRING, build_schema
from offertrail.sources.store import Store

NEW_SEALS_TABLE = "new_seals"
REPLACED_SEALS_TABLE = "replaced_seals"

_ENTRIES_SCHEMA = build_schema(
    signing_day=DATE, offer_id=STRING, offer_hash=STRING, newly_sealed=BOOLEAN
)
_ROOTS_SCHEMA = build_schema(
    signing_day=DATE, leaves=LONG, published_on=DATE, root=STRING
)

log = logging.getLogger(__name__)


class Ledger:
    """The entries and root hash of each published signing day. Published days are immutable.

    Publishing writes the entries first and the roots last, and commits only once both are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = BatchLog(spark, f"{folder}/entries", _ENTRIES_SCHEMA)
        self._roots = BatchLog(spark, f"{folder}/roots", _ROOTS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the distinct offer ids and hashes of each published day."""
        return self._entries.numbered(self._roots.numbers()).drop("batch")

    def roots(self) -> DataFrame:
        """Return the root hashes. There is one row per published day, so the result stays small."""
        return self._roots.read()

    def publish(
        self, offers: DataFrame, as_of: date, new_hashes: DataFrame | None = None
    ) -> None:
        """Append the unpublished days before ``as_of``, flagging the entries in ``new_hashes``."""
        closed_entries = ledger.ledger_entries(offers).filter(
            col("signing_day") < as_of
        )
        unpublished = closed_entries.join(
            broadcast(self.roots()), "signing_day", "left_anti"
        )
        if new_hashes is None:
            unpublished = unpublished.withColumn("newly_sealed", lit(False))
        else:
            flagged = unpublished.join(
                new_hashes.withColumn("newly_sealed", lit(True)),
                unpublished.columns,
                "left",
            )
            unpublished = flagged.fillna({"newly_sealed": False})
        batch_id = self._roots.next_number()
        roots = ledger.entry_roots(self._entries.write(batch_id, unpublished))
        self._roots.write(batch_id, roots.withColumn("published_on", lit(as_of)))


class AuditResult(NamedTuple):
    """Offers that differ from the ledger, and whether each published root matches (``holds``)."""

    findings: DataFrame
    days: DataFrame


def backfill_missing_hashes(store: Store, tag: str = SEAL_TAG) -> int:
    """Hash the store's signed offers that have no hash, and return the number of rows updated.

    The ``new_seals`` table accumulates the hashes backfilled by all runs.
    """
    hashed = verification.seal_offers(store.offers, tag)
    backfilled = hashed.filter("newly_sealed")
    count = backfilled.count()
    if count or not store.has(NEW_SEALS_TABLE):
        new_hashes = backfilled.select(
            day_of("signed_timestamp").alias("signing_day"), "offer_id", "offer_hash"
        )
        _replace_offers_atomically(
            store, hashed if count else None, NEW_SEALS_TABLE, new_hashes
        )
    log.info("Stored %d new seals in %s", count, store.folder)
    return count


def publish_ledger(
    store: Store, offer_ledger: Ledger, as_of: date, tag: str = SEAL_TAG
) -> int:
    """Run ``backfill_missing_hashes``, publish closed days and return the number of new hashes."""
    count = backfill_missing_hashes(store, tag)
    offer_ledger.publish(store.offers, as_of, store.read(NEW_SEALS_TABLE))
    return count


def audit_ledger(
    offer_ledger: Ledger, offers: DataFrame, output: Store, as_of: date | None = None
) -> AuditResult:
    """Reconcile offers against the ledger, and write ``ledger_findings`` and ``ledger_days``.

    Only closed days are audited: those before ``as_of``, by default the last publication date.
    """
    roots = offer_ledger.roots()
    is_closed = col("signing_day") < (
        as_of or roots.agg(F.max("published_on")).scalar()
    )
    with scratch_scope(output.spark):
        current = materialize_with_stats(
            ledger.ledger_entries(offers).filter(is_closed)
        )
        tables = {
            "ledger_findings": ledger.ledger_findings(
                offer_ledger.entries().filter(is_closed), current
            ),
            "ledger_days": ledger.compare_roots(
                roots.filter(is_closed), ledger.entry_roots(current)
            ),
        }
        return AuditResult(*output.replace_all(tables).values())


def rotate_tag(store: Store, old_tag: str, new_tag: str) -> DataFrame:
    """Rehash the offers that verify under ``old_tag`` with ``new_tag``, leaving others unchanged.

    Each old and new hash pair is appended to ``replaced_seals``. Returns the written offers with
    this run's ``old_hash`` and ``resealed`` columns.
    """
    rotated = verification.rotate_seals(store.offers, old_tag, new_tag)
    with scratch_scope(store.spark):
        materialized = materialize_with_stats(rotated)
        replaced = materialized.filter("resealed").select(
            "offer_id", "old_hash", "offer_hash"
        )
        _replace_offers_atomically(store, materialized, REPLACED_SEALS_TABLE, replaced)
    return store.read("offers", rotated.schema)


def _replace_offers_atomically(
    store: Store, offers: DataFrame | None, audit_table: str, new_rows: DataFrame
) -> None:
    """Overwrite the offers, if given, and add ``new_rows`` to the audit table in one atomic write."""
    existing = [store.read(audit_table)] if store.has(audit_table) else []
    tables = {audit_table: union_by_name(new_rows, *existing).distinct()}
    if offers is not None:
        tables["offers"] = offers.drop("newly_sealed")
    store.replace_all(tables)
