"""Named queries for offer hash verification and tamper detection."""

from pyspark.sql import DataFrame, SparkSession

from offertrail.lifecycle import DEFAULT_SEED, SEAL_TAG
from offertrail.operators import changes, forensics, ledger, verification
from offertrail.sources.store import Store


def seal_offers(spark: SparkSession, data_dir: str, tag: str = SEAL_TAG) -> DataFrame:
    """Return all offers, computing the hash for signed offers that lack one."""
    return verification.seal_offers(Store(spark, data_dir).offers, tag=tag)


def verify_offers(spark: SparkSession, data_dir: str, tag: str = SEAL_TAG) -> DataFrame:
    """Classify each offer as verified, tampered or unsigned."""
    return verification.verify_offers(Store(spark, data_dir).offers, tag=tag)


def verify_offer_lookup(
    spark: SparkSession, data_dir: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Return the result of each offer verification request."""
    store = Store(spark, data_dir)
    return verification.verify_offer_lookup(store.requests, store.offers, tag=tag)


def mistyped_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely offers for unmatched requests, ignoring case, padding and extra pasted text."""
    store = Store(spark, data_dir)
    return verification.mistyped_request_matches(store.requests, store.offers)


def sample_sealed_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically select one offer with a hash for a spot check."""
    return verification.sample_sealed_offer(Store(spark, data_dir).offers)


def audit_sample_by_week(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample 20 sealed offers from each weekly cohort."""
    return verification.audit_sample_by_week(Store(spark, data_dir).offers, seed=seed)


def tampered_offer_triage(
    spark: SparkSession, data_dir: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Return the likely cause of each verification failure."""
    store = Store(spark, data_dir)
    return forensics.tampered_offer_triage(store.offers, store.events, tag=tag)


def sealed_offer_edits(
    spark: SparkSession, data_dir: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Return change records that modify an offer after it was signed."""
    store = Store(spark, data_dir)
    return forensics.sealed_offer_edits(store.offers, store.changes, tag=tag)


def dispute_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log evidence for each disputed offer as of the time of the dispute."""
    store = Store(spark, data_dir)
    return forensics.dispute_evidence(store.requests, store.offers, store.events)


def seal_ledger_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one publishable root hash per signing day from the stored offer hashes."""
    return ledger.seal_ledger_roots(Store(spark, data_dir).offers)


def seal_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signing days whose root hash no longer matches after applying the change feed."""
    store = Store(spark, data_dir)
    roots_df = ledger.seal_ledger_roots(store.offers)
    return ledger.find_ledger_mismatches(
        roots_df, changes.apply_changes(store.offers, store.changes)
    )
