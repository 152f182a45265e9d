"""Compute and verify offer seals (integrity hashes). See ``functions.seals`` for what is hashed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from offertrail.functions.columns import all_not_null
from offertrail.functions.emails import normalize_text
from offertrail.functions.seals import compute_offer_hash, verdict
from offertrail.functions.stages import cohort_week
from offertrail.lifecycle import DEFAULT_SEED, SEAL_TAG
from offertrail.scale.joins import join_lookup, anti_join
from offertrail.scale.unions import union_by_name

_UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_VERIFICATION_COLUMNS = ("offer_id", "status", "stored_hash", "recomputed_hash")


def seal_offers(offers: DataFrame, tag: str = SEAL_TAG) -> DataFrame:
    """Compute the hash for signed offers that have none, and flag them as ``newly_sealed``.

    An existing hash is never overwritten, even if invalid, so sealing cannot hide tampering.
    """
    needs_hash = isnull("offer_hash") & isnotnull("signed_timestamp")
    offer_hash = when(needs_hash, compute_offer_hash(tag)).otherwise(col("offer_hash"))
    return offers.withColumns({"offer_hash": offer_hash, "newly_sealed": needs_hash})


def rotate_seals(offers: DataFrame, old_tag: str, new_tag: str) -> DataFrame:
    """Rehash rows that verify under ``old_tag`` with ``new_tag``, and flag them as ``resealed``.

    Other hashes are unchanged, so tampered offers stay invalid. ``old_hash`` holds the prior value.
    """
    is_authentic = equal_null("offer_hash", compute_offer_hash(old_tag))
    flagged = offers.withColumns(
        {"old_hash": col("offer_hash"), "resealed": is_authentic}
    )
    new_hash = when(col("resealed"), compute_offer_hash(new_tag)).otherwise(
        col("old_hash")
    )
    return flagged.withColumn("offer_hash", new_hash)


def verify_offers(offers: DataFrame, tag: str = SEAL_TAG) -> DataFrame:
    """Return each offer row's verification status, with stored and recomputed hashes if sealed."""
    return _with_verification_status(offers, tag).select(*_VERIFICATION_COLUMNS)


def _with_verification_status(offers: DataFrame, tag: str) -> DataFrame:
    rehashed = offers.withColumn(
        "recomputed_hash", when(isnotnull("offer_hash"), compute_offer_hash(tag))
    )
    status = verdict(col("recomputed_hash"))
    return rehashed.withColumn("status", status).withColumnRenamed(
        "offer_hash", "stored_hash"
    )


def verify_offer_lookup(
    requests: DataFrame, offers: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """For each request, return the verification status of all matching offer rows, or NOT_FOUND."""
    request_keys = requests.select("request_id", "offer_id")
    # Spark can split a skewed key on both sides of an inner join, but only one side of an outer join.
    matched = _with_verification_status(
        request_keys.join(offers, "offer_id"), tag
    ).select("request_id", *_VERIFICATION_COLUMNS)
    unmatched = anti_join(request_keys, offers, "offer_id").withColumn(
        "status", lit("NOT_FOUND")
    )
    reason = when(col("status") == "UNSIGNED", "Offer was never signed.")
    return union_by_name(matched, unmatched).withColumn("reason", reason)


def verify_offer_ids(
    offers: DataFrame, *offer_ids: str, tag: str = SEAL_TAG
) -> DataFrame:
    """Run ``verify_offer_lookup`` for a few ids, pushing the filter down to the ``offers`` scan."""
    exploded_ids = posexplode(lit(list(offer_ids))).alias("request_id", "offer_id")
    requests = offers.sparkSession.range(0, 1, numPartitions=1).select(exploded_ids)
    return verify_offer_lookup(
        requests, offers.filter(col("offer_id").isin(*offer_ids)), tag
    )


def mistyped_request_matches(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Suggest the likely intended offers for each request with no exact match.

    ``slip`` is CASE_OR_PADDING if the text differs from an offer id only in case or padding, and
    PASTED_TEXT if it contains the id as an embedded UUID. Requests with no suggestion are omitted.
    """
    normalized_id = normalize_text("offer_id")
    match_keys = array_union(
        array(normalized_id), regexp_extract_all(normalized_id, lit(_UUID_PATTERN), 0)
    )
    unmatched = anti_join(requests, offers, "offer_id").withColumn(
        "reading", explode(match_keys)
    )
    offer_lookup = offers.select(
        normalized_id.alias("reading"), col("offer_id").alias("meant_offer_id")
    )
    error_type = when(col("reading") == normalized_id, "CASE_OR_PADDING").otherwise(
        "PASTED_TEXT"
    )
    return join_lookup(
        unmatched, offer_lookup.distinct(), "reading", how="inner"
    ).select("request_id", "offer_id", "meant_offer_id", error_type.alias("slip"))


def sample_sealed_offer(offers: DataFrame) -> DataFrame:
    """Return the smallest offer id that has a hash, as a deterministic default for spot checks."""
    return (
        offers.filter(all_not_null("offer_hash"))
        .select("offer_id")
        .orderBy("offer_id")
        .limit(1)
    )


def audit_sample_by_week(
    offers: DataFrame, per_week: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of distinct sealed offers, stratified by cohort week."""
    sealed = (
        offers.filter(all_not_null("offer_hash"))
        .select(cohort_week(), "offer_id")
        .distinct()
    )
    sort_key = xxhash64(lit(str(seed)), "cohort_week", "offer_id")
    cohort_window = Window.partitionBy("cohort_week").orderBy(sort_key, "offer_id")
    # Spark optimizes this filter into a per-cohort limit in each task, applied before the shuffle.
    sampled = sealed.withColumn("draw", row_number().over(cohort_window)).filter(
        col("draw") <= per_week
    )
    cohort_sizes = sealed.groupBy(col("cohort_week").alias("week")).agg(
        count("*").alias("population")
    )
    return sampled.join(cohort_sizes, equal_null("cohort_week", "week")).select(
        "cohort_week", "draw", "offer_id", "population"
    )
