"""Root cause analysis for offers that fail hash verification or are disputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from offertrail.functions.columns import explode_records, all_not_null
from offertrail.functions.seals import is_tampered, compute_offer_hash
from offertrail.functions.stages import stage_event_time, is_stage_event
from offertrail.lifecycle import SEAL_TAG, SIGNED, STAGE_COLUMNS, VIEWED
from offertrail.scale.joins import semi_join, sharded_join, join_lookup, anti_join
from offertrail.scale.running import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_with_stats

# Fields that must not change once an offer is signed.
AUDITED_STRING_FIELDS = ("candidate_id", "offer_hash")
AUDITED_FIELDS = (*AUDITED_STRING_FIELDS, *STAGE_COLUMNS)


def tampered_offer_triage(
    offers: DataFrame, events: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Classify each offer row that fails verification by the first matching cause.

    MALFORMED: the hash is not 64 lowercase hex digits. COPIED: it is the expected hash of another
    offer, whose id is ``original_id``. REASSIGNED: it verifies with a candidate from this offer's
    events, whose id is ``original_id``. Anything else is UNEXPLAINED.
    """
    is_well_formed = col("offer_hash").rlike(r"\A[0-9a-f]{64}\z")
    # A struct join key is null-safe, so rows with no creation time still match in the join below.
    tampered = offers.filter(is_tampered(tag)).withColumn(
        "claim", struct("offer_id", "created_timestamp", "offer_hash")
    )
    stored_hashes = materialize_with_stats(
        tampered.filter(is_well_formed).select("claim", "claim.*").distinct()
    )

    expected_hashes = offers.select(
        compute_offer_hash(tag).alias("offer_hash"),
        col("offer_id").alias("copied_from"),
    )
    source_offers = semi_join(expected_hashes, stored_hashes, "offer_hash").distinct()
    copied = join_lookup(stored_hashes, source_offers, "offer_hash").filter(
        "copied_from <> offer_id"
    )

    # A hash cannot be inverted, so recompute it for each candidate in the offer's events.
    event_candidates = events.select(
        "offer_id", col("candidate_id").alias("taken_from")
    )
    possible_owners = semi_join(
        event_candidates.filter(all_not_null("taken_from")).distinct(),
        stored_hashes,
        "offer_id",
    )
    hash_owner_pairs = sharded_join(stored_hashes, possible_owners, "offer_id")
    reassigned = hash_owner_pairs.filter(
        col("offer_hash") == compute_offer_hash(tag, candidate_id="taken_from")
    )

    original_ids = (
        union_by_name(copied, reassigned)
        .groupBy("claim")
        .agg(
            F.min("copied_from").alias("copied_from"),
            F.min("taken_from").alias("taken_from"),
        )
    )
    cause = (
        when(~is_well_formed, "MALFORMED")
        .when(isnotnull("copied_from"), "COPIED")
        .when(isnotnull("taken_from"), "REASSIGNED")
        .otherwise("UNEXPLAINED")
    )
    return join_lookup(tampered, original_ids, "claim").select(
        "offer_id",
        "candidate_id",
        "offer_hash",
        cause.alias("cause"),
        coalesce("copied_from", "taken_from").alias("original_id"),
    )


def sealed_offer_edits(
    offers: DataFrame, changes: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Return each change and audited field whose value matches none of the offer's signed values.

    Setting a populated field to null is an edit; populating a null field is not. ``still_verifies``
    flags the high-risk edits that hash verification cannot detect.
    """
    signed_offers = offers.filter(all_not_null("signed_timestamp"))
    populated_flags = [(count(field) > 0).alias(field) for field in AUDITED_FIELDS]
    populated_fields = signed_offers.groupBy("offer_id").agg(
        struct(*populated_flags).alias("settled")
    )
    signed_offer_changes = join_lookup(
        changes.distinct(), populated_fields, "offer_id", how="inner"
    ).withColumn("still_verifies", equal_null("offer_hash", compute_offer_hash(tag)))
    change_values = signed_offer_changes.select(
        "change_id",
        "offer_id",
        "changed_at",
        "still_verifies",
        explode_records(
            {
                "field": field,
                "value": _field_as_struct(field),
                "is_settled": col(f"settled.{field}"),
            }
            for field in AUDITED_FIELDS
        ),
    ).filter("is_settled")
    signed_values = (
        semi_join(signed_offers, changes, "offer_id")
        .select(
            "offer_id",
            explode_records(
                {"field": f, "value": _field_as_struct(f)} for f in AUDITED_FIELDS
            ),
        )
        .dropna()
    )
    edits = anti_join(change_values, signed_values, "offer_id", "field", "value")
    return edits.select(
        "change_id", "field", "offer_id", "changed_at", "still_verifies"
    )


def _field_as_struct(field: str) -> Column:
    """Wrap an audited field in a struct type common to strings and timestamps, preserving nulls."""
    text, time = (
        (field, lit(None)) if field in AUDITED_STRING_FIELDS else (lit(None), field)
    )
    value_struct = struct(text, time).cast("struct<text:string,time:timestamp_ntz>")
    return when(isnotnull(field), value_struct)


def dispute_evidence(
    requests: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return a point-in-time summary of the offer's events as of each request.

    Redelivered events are deduplicated. A signature is confirmed if a signing event matches an
    offer row on offer id, candidate id and timestamp.
    """
    disputed_events = semi_join(
        events.filter(all_not_null("event_timestamp")), requests, "offer_id"
    )
    offer_signatures = offers.filter(all_not_null(SIGNED.column)).select(
        "offer_id", "candidate_id", col(SIGNED.column).alias("signed_at")
    )
    enriched_events = join_lookup(
        disputed_events.withColumn("signed_at", stage_event_time(SIGNED)).distinct(),
        offer_signatures.distinct().withColumn("is_confirmed", lit(True)),
        *offer_signatures.columns,
    )
    per_timestamp = enriched_events.groupBy(
        "offer_id", col("event_timestamp").alias("time")
    ).agg(
        count("*").alias("new_events"),
        count_if(is_stage_event(VIEWED)).alias("new_views"),
        F.min("signed_at").alias("signed_at"),
        F.max("is_confirmed").alias("is_confirmed"),
    )
    request_times = requests.select(
        "request_id", "offer_id", col("requested_at").alias("time")
    )
    # Events have a null request_id, which sorts first, so a request includes events at its timestamp.
    history = with_running_aggregates(
        union_by_name(per_timestamp, request_times),
        ["offer_id"],
        ["time", "request_id"],
        events=total("new_events"),
        views=total("new_views"),
        last_event_time=running_max(when(isnotnull("new_events"), col("time"))),
        first_signed_time=running_min("signed_at"),
        confirmed=running_max("is_confirmed"),
    )
    return history.filter(isnull("new_events")).select(
        "request_id",
        "offer_id",
        "events",
        "views",
        "last_event_time",
        "first_signed_time",
        isnotnull("confirmed").alias("signature_confirmed"),
    )
