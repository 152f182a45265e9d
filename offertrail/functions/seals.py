"""Tamper-detection hashes (seals) for offers.

The hash is a checksum, not a signature. It uses no secret key, so anyone can recompute it, and it
covers only the offer's identifying fields: candidate id, offer id and creation time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)

from offertrail.functions.columns import ColumnOrName
from offertrail.functions.times import format_iso_seconds
from offertrail.lifecycle import SEAL_TAG


def compute_offer_hash(
    tag: str = SEAL_TAG, candidate_id: ColumnOrName = "candidate_id"
) -> Column:
    """Return the hex SHA-256 of ``candidate_id|offer_id|created_timestamp|tag``.

    Null fields are encoded as the string ``None``.
    """
    identity_cols = (candidate_id, "offer_id", format_iso_seconds("created_timestamp"))
    fields = [coalesce(field, lit("None")) for field in identity_cols]
    return sha2(concat_ws("|", *fields, lit(tag)), 256)


def is_tampered(tag: str = SEAL_TAG) -> Column:
    """Return whether a stored hash exists and differs from the recomputed hash. Never null."""
    return isnotnull("offer_hash") & (col("offer_hash") != compute_offer_hash(tag))


def verdict(recomputed_hash: Column) -> Column:
    """Return UNSIGNED if no hash is stored, VERIFIED if the hashes match, else TAMPERED."""
    return (
        when(isnull("offer_hash"), "UNSIGNED")
        .when(col("offer_hash") == recomputed_hash, "VERIFIED")
        .otherwise("TAMPERED")
    )
