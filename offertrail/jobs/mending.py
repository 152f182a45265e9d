"""Jobs that repair, deduplicate and validate the offers table and write the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from offertrail.lifecycle import SEAL_TAG
from offertrail.operators import repairs
from offertrail.scale.workspace import materialize_partitioned, scratch_scope
from offertrail.sources.store import Store


def backfill_offers(store: Store, events: DataFrame) -> DataFrame:
    """Backfill the store's offers table from the event log, overwriting it in place.

    Returns the written rows, each with the ``action`` applied by this run.
    """
    return store.replace("offers", repairs.backfill_offers(store.offers, events))


def remove_retry_offers(store: Store, output: Store) -> dict[str, DataFrame]:
    """Split the offers into ``original_offers`` and ``retry_copies`` tables, dropping no rows."""
    with scratch_scope(store.spark):
        originals, duplicates = repairs.split_retry_duplicates(
            store.offers, store.events
        )
        return output.replace_all(
            {"original_offers": originals, "retry_copies": duplicates}
        )


def quarantine_offers(
    store: Store, output: Store, tag: str = SEAL_TAG
) -> dict[str, DataFrame]:
    """Write valid offers to ``trusted_offers`` and the rest to ``quarantined_offers`` with reasons."""
    with scratch_scope(store.spark):
        validated = repairs.validate_offers(store.offers, store.candidates, tag)
        partitioned = materialize_partitioned(
            validated.withColumn("trusted", isnull("reasons")), "trusted"
        )
        return output.replace_all(
            {
                "trusted_offers": partitioned.filter("trusted").drop(
                    "trusted", "reasons"
                ),
                "quarantined_offers": partitioned.filter("NOT trusted").drop("trusted"),
            }
        )
