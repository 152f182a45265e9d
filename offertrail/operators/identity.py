"""Identity resolution: find candidate accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    zeroifnull,
)

from offertrail.functions.columns import all_not_null
from offertrail.functions.emails import is_valid_email, normalize_text
from offertrail.scale.components import connected_components
from offertrail.scale.joins import join_lookup
from offertrail.scale.similar import find_similar_pairs
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import materialize_with_stats


def candidate_identity_clusters(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared email addresses.

    Each candidate gets the cluster's smallest id, account count and distinct offer count.
    Addresses are trimmed and compared case-insensitively.
    """
    linked_accounts = materialize_with_stats(_cluster_linked_accounts(candidates))

    def with_cluster_id(df: DataFrame) -> DataFrame:
        clustered = join_lookup(df, linked_accounts, "candidate_id")
        return clustered.withColumn(
            "cluster_id", coalesce("cluster_id", "candidate_id")
        )

    cluster_offers = with_cluster_id(
        offers.filter(all_not_null("candidate_id")).select("candidate_id", "offer_id")
    )
    totals = (
        union_by_name(linked_accounts, cluster_offers.drop("candidate_id"))
        .groupBy("cluster_id")
        .agg(
            count("candidate_id").alias("linked"),
            count_distinct("offer_id").alias("offers"),
        )
    )
    accounts = with_cluster_id(candidates.select("candidate_id").distinct())
    return join_lookup(accounts, totals, "cluster_id").select(
        "candidate_id",
        "cluster_id",
        greatest("linked", lit(1)).alias("cluster_size"),
        zeroifnull("offers").alias("cluster_offers"),
    )


def _cluster_linked_accounts(candidates: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of every account that shares an email address with another.

    Each account is linked to the smallest candidate id using its address (the hub), which avoids a
    pairwise self-join. Only accounts with several hubs add edges between hubs, so the connected
    components graph stays small even when many accounts share an address.
    """
    addresses = candidates.select(
        "candidate_id", normalize_text("email").alias("address")
    )
    addresses = addresses.filter(is_valid_email("address"))
    hubs = (
        addresses.groupBy("address")
        .agg(
            F.min("candidate_id").alias("hub"), F.max("candidate_id").alias("last_user")
        )
        .filter("hub <> last_user")
    )
    hub_edges = join_lookup(addresses, hubs, "address", how="inner").select(
        "candidate_id", "hub"
    )
    hub_edges = materialize_with_stats(hub_edges.distinct())
    min_hubs = hub_edges.groupBy("candidate_id").agg(F.min("hub").alias("node"))
    components = connected_components(
        join_lookup(hub_edges, min_hubs, "candidate_id").select("hub", "node")
    )
    return join_lookup(min_hubs, components, "node").select(
        "candidate_id", coalesce("root", "node").alias("cluster_id")
    )


def near_duplicate_candidates(candidates: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find account pairs with the same name and an email edit distance of 1 to ``max_edits``.

    Names and emails are trimmed and compared case-insensitively. The search is exhaustive.
    """
    normalized = candidates.select(
        "candidate_id",
        normalize_text("full_name").alias("group"),
        normalize_text("email").alias("text"),
    ).filter("group <> '' AND text <> ''")
    multi_email_names = (
        normalized.groupBy("group")
        .agg((F.min("text") != F.max("text")).alias("has_several_emails"))
        .filter("has_several_emails")
    )
    same_name_accounts = join_lookup(
        normalized, multi_email_names, "group", how="left_semi"
    )
    same_name_accounts = materialize_with_stats(same_name_accounts.distinct())

    email_pairs = find_similar_pairs(
        same_name_accounts.select("group", "text").distinct(), max_edits
    ).distinct()
    account_pairs = email_pairs.join(
        same_name_accounts.toDF("id_a", "group", "text_a"), ["group", "text_a"]
    ).join(same_name_accounts.toDF("id_b", "group", "text_b"), ["group", "text_b"])
    return (
        account_pairs.filter("id_a <> id_b")
        .groupBy(
            least("id_a", "id_b").alias("candidate_id_a"),
            greatest("id_a", "id_b").alias("candidate_id_b"),
        )
        .agg(F.min("distance").alias("email_distance"))
    )
