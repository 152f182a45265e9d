"""Operators for the offers change data capture (CDC) feed.

Each change holds the full offer row after a write. Changes can arrive late and more than once, so
they are ordered by ``changed_at`` and then ``change_id``, never by arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnull, lit, struct

from offertrail.functions.seals import compute_offer_hash, verdict
from offertrail.lifecycle import SEAL_TAG
from offertrail.scale.joins import anti_join
from offertrail.scale.running import running_max, with_running_aggregates, total
from offertrail.scale.unions import union_by_name

VERSION_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each offer."""
    value_columns = [
        name for name in changes.columns if name not in ("offer_id", *VERSION_COLUMNS)
    ]
    latest = changes.groupBy("offer_id").agg(
        F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("change")
    )
    return latest.select("offer_id", "change.*").select(*changes.columns)


def apply_changes(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into ``offers``. An offer's latest change replaces all its existing rows."""
    unchanged_offers = anti_join(offers, changes, "offer_id")
    return unchanged_offers.unionByName(
        get_latest_changes(changes).drop(*VERSION_COLUMNS)
    )


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each offer's latest change, unless ``applied`` has the same or a newer version.

    ``applied`` must have at most one row per offer.
    """
    version = struct(*VERSION_COLUMNS)
    applied_versions = applied.select(
        col("offer_id").alias("known_id"), version.alias("known_version")
    )
    is_superseded = (col("offer_id") == col("known_id")) & (
        version <= col("known_version")
    )
    return get_latest_changes(changes).join(
        applied_versions, is_superseded, "left_anti"
    )


def verify_changes(changes: DataFrame, tag: str = SEAL_TAG) -> DataFrame:
    """Classify each change independently as UNSIGNED, VERIFIED or TAMPERED."""
    return changes.select(
        "offer_id", *VERSION_COLUMNS, verdict(compute_offer_hash(tag)).alias("status")
    )


def offer_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per offer status period, numbered by ``version``.

    Each period ends when the next begins. The current period has a null ``valid_to``.
    """
    unique_changes = changes.select(
        "offer_id", *VERSION_COLUMNS, "offer_status"
    ).distinct()
    ordered_changes = with_running_aggregates(
        unique_changes,
        ["offer_id"],
        VERSION_COLUMNS,
        position=total(lit(1)),
        previous=running_max(struct(*VERSION_COLUMNS, "offer_status")),
    )
    is_period_start = isnull("previous") | ~equal_null(
        "offer_status", "previous.offer_status"
    )
    period_starts = ordered_changes.filter(is_period_start).select(
        "offer_id", "position", "changed_at", "offer_status"
    )
    end_markers = ordered_changes.groupBy("offer_id").agg(count("*").alias("position"))

    # Each boundary row ends the period that started at the previous boundary.
    boundaries = with_running_aggregates(
        union_by_name(period_starts, end_markers),
        ["offer_id"],
        ["position"],
        version=total(lit(1)),
        opened=running_max(struct("position", "changed_at", "offer_status")),
    )
    return boundaries.filter("version > 0").select(
        "offer_id",
        "version",
        "opened.offer_status",
        col("opened.changed_at").alias("valid_from"),
        col("changed_at").alias("valid_to"),
        (col("position") - col("opened.position")).alias("changes"),
    )
