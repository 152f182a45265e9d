"""Reports that join offers with their candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from offertrail.functions.columns import label_at
from offertrail.functions.emails import email_domain
from offertrail.functions.seals import is_tampered
from offertrail.functions.stages import furthest_stage_position
from offertrail.functions.times import descending_time_key
from offertrail.lifecycle import CREATED, SEAL_TAG, STAGE_COLUMNS, STAGE_NAMES
from offertrail.scale.joins import top_n_matching, join_lookup

UNKNOWN = "UNKNOWN"
_OFFER_COLUMNS = ("offer_status", *STAGE_COLUMNS)
_REPORT_COLUMNS = ("candidate_id", "full_name", "email", *_OFFER_COLUMNS)


def with_email_domain(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the candidate's ``email_domain``: the minimum if there are several, UNKNOWN if none."""
    domains = candidates.groupBy("candidate_id").agg(
        F.min(email_domain("email")).alias("email_domain")
    )
    return join_lookup(df, domains, "candidate_id").fillna({"email_domain": UNKNOWN})


def candidate_funnel(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each offer to its candidate's name. Duplicate candidate rows duplicate their offers."""
    return offers.join(candidates, "candidate_id").select(
        "candidate_id",
        "full_name",
        "offer_status",
        "signed_timestamp",
        "accepted_timestamp",
    )


def acceptance_report(
    candidates: DataFrame, offers: DataFrame, tie_breaks: Sequence[str] = ()
) -> DataFrame:
    """Return each offer with its candidate and all stage timestamps, newest offer first.

    Sorting sends rows with equal sort keys to the same task. ``tie_breaks`` are input columns that
    differ even between duplicate rows, so a skewed key can be split across partitions.
    """
    sort_keys = [
        *_newest_offer_first(),
        "full_name",
        "email",
        *_OFFER_COLUMNS,
        *tie_breaks,
    ]
    return (
        offers.join(candidates, "candidate_id")
        .orderBy(*sort_keys)
        .select(*_REPORT_COLUMNS)
    )


def recent_candidate_funnel(
    candidates: DataFrame, offers: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the first ``limit`` rows of ``acceptance_report``."""
    # The result can only come from the first `limit` offers that have a candidate. Selecting them
    # before the join avoids a many-to-many row explosion when an id is duplicated in both tables.
    sort_keys = [*_newest_offer_first(), *_OFFER_COLUMNS]
    latest_offers = top_n_matching(
        offers.drop("offer_hash"), candidates, "candidate_id", sort_keys, limit
    )
    return acceptance_report(candidates, latest_offers).limit(limit)


def _newest_offer_first() -> list[Column]:
    return [desc(CREATED.column), asc("offer_id"), asc("candidate_id")]


def candidate_furthest_stage(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the most advanced offer for each candidate who has one. Ties go to the newest offer."""
    sort_key = struct(
        (-furthest_stage_position()).alias("furthest_first"),
        descending_time_key(CREATED.column).alias("newest_first"),
        "offer_id",
        *_OFFER_COLUMNS,
    )
    furthest_offers = offers.groupBy("candidate_id").agg(F.min(sort_key).alias("offer"))
    unique_candidates = candidates.groupBy("candidate_id").agg(
        F.min(struct("full_name", "email")).alias("person")
    )
    joined = unique_candidates.join(furthest_offers, "candidate_id").select(
        "candidate_id", "person.*", "offer.*"
    )
    stage = label_at(-col("furthest_first"), STAGE_NAMES).alias("furthest_stage")
    return joined.select(*_REPORT_COLUMNS, stage)


def verified_candidate_report(
    candidates: DataFrame, offers: DataFrame, interviews: DataFrame, tag: str = SEAL_TAG
) -> DataFrame:
    """Return each candidate's furthest stage, verification status, and offer and interview counts.

    A candidate is marked TAMPERED if any of their offers is tampered.
    """
    nulls_last_key = struct(isnull("email"), "email", isnull("full_name"), "full_name")
    unique_candidates = candidates.groupBy("candidate_id").agg(
        F.min(nulls_last_key).alias("person")
    )
    offer_stats = offers.groupBy("candidate_id").agg(
        count_distinct("offer_id").alias("offer_count"),
        F.max(furthest_stage_position()).alias("furthest"),
        bool_or(is_tampered(tag)).alias("any_tampered"),
        bool_or(isnotnull("offer_hash")).alias("any_sealed"),
    )
    interview_counts = interviews.groupBy("candidate_id").agg(
        count_distinct("interview_id").alias("interview_count")
    )
    verification_status = (
        when(isnull("furthest"), "NO_OFFER")
        .when(col("any_tampered"), "TAMPERED")
        .when(col("any_sealed"), "VERIFIED")
        .otherwise("UNSIGNED")
    )
    joined = unique_candidates.join(offer_stats, "candidate_id", "left").join(
        interview_counts, "candidate_id", "left"
    )
    return joined.select(
        "candidate_id",
        "person.full_name",
        "person.email",
        zeroifnull("offer_count").alias("offer_count"),
        label_at("furthest", STAGE_NAMES).alias("furthest_stage"),
        verification_status.alias("verification_status"),
        zeroifnull("interview_count").alias("interview_count"),
    )
