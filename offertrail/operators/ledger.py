"""Daily Merkle roots over the stored offer hashes, for tamper detection.

Anyone who can edit an offer can also recompute its hash. Once a day's root has been published,
such an edit is detectable because it changes the root.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    equal_null,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from offertrail.functions.columns import all_not_null, integer_divide
from offertrail.functions.times import day_of
from offertrail.scale.running import with_running_aggregates, total
from offertrail.scale.unions import union_by_name
from offertrail.scale.workspace import checkpoint

_ENTRY_COLUMNS = ("signing_day", "offer_id", "offer_hash")
_PROOF_PATTERN = r"\A(?:[LR][0-9a-f]{64}(?:,[LR][0-9a-f]{64})*+)?\z"


def ledger_entries(offers: DataFrame) -> DataFrame:
    """Return the distinct (signing day, offer id, hash) rows where all three are non-null."""
    return _entries(offers).distinct()


def seal_ledger_roots(offers: DataFrame, levels_per_pass: int = 12) -> DataFrame:
    """Compute the daily Merkle roots of the offers' stored hashes. See ``entry_roots``."""
    return entry_roots(_entries(offers), levels_per_pass)


def entry_roots(entries: DataFrame, levels_per_pass: int = 12) -> DataFrame:
    """Compute the Merkle root, leaf count and tree height for each signing day.

    The leaves are the distinct SHA-256 digests of ``offer_id|offer_hash`` in ascending order. A
    parent is the digest of its children's concatenated hex strings, and an unpaired node is
    promoted unchanged.

    An aligned block of ``2 ** levels_per_pass`` nodes is an independent subtree, so each pass
    reduces the blocks in parallel and no task has to hold a whole day.
    """
    nodes, max_height = _build_leaves(entries)
    for _ in range(0, max_height, levels_per_pass):
        nodes = _subtree_roots(_build_subtrees(nodes, levels_per_pass))
    height = when(col("leaves") > 1, length(F.bin(col("leaves") - 1))).otherwise(0)
    return nodes.select(
        "signing_day", "leaves", height.alias("rounds"), col("digest").alias("root")
    )


def seal_receipts(offers: DataFrame, levels_per_pass: int = 6) -> DataFrame:
    """Return each ledger entry with its ``leaf`` hash, inclusion ``proof`` and daily ``root``.

    The proof lists the sibling hash at every level that has one, prefixed with L or R for its side.
    The tree is built in passes as in ``entry_roots``, and each pass contributes the proof steps
    within one block.
    """
    entries = ledger_entries(offers)
    nodes, max_height = _build_leaves(entries)
    subtrees_by_pass = []
    for _ in range(0, max(max_height, 1), levels_per_pass):
        subtrees_by_pass.append(checkpoint(_build_subtrees(nodes, levels_per_pass)))
        nodes = _subtree_roots(subtrees_by_pass[-1])

    paths = nodes.select(
        "*", col("digest").alias("root"), array().cast("array<string>").alias("path")
    )
    for subtrees in reversed(subtrees_by_pass):
        parent_paths = paths.select(
            "signing_day", col("position").alias("block"), "root", "path"
        )
        block_nodes = transform(
            col("levels")[0],
            lambda digest, place: struct(
                digest.alias("digest"), _proof_steps(place).alias("within")
            ),
        )
        paths = (
            subtrees.join(parent_paths, ["signing_day", "block"])
            .select(
                *parent_paths.columns, posexplode(block_nodes).alias("place", "member")
            )
            .select(
                "signing_day",
                (col("block") * 2**levels_per_pass + col("place")).alias("position"),
                "member.digest",
                "root",
                concat("member.within", "path").alias("path"),
            )
        )
    proofs = paths.select(
        "signing_day",
        col("digest").alias("leaf"),
        array_join("path", ",").alias("proof"),
        "root",
    )
    receipts = entries.withColumn("leaf", _leaf_hash()).join(
        proofs, ["signing_day", "leaf"]
    )
    return receipts.select(*_ENTRY_COLUMNS, "leaf", "proof", "root")


def verify_receipts(receipts: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``is_valid``: whether a receipt's id, hash and proof reproduce its day's published root."""

    def apply_proof_step(digest: Column, step: Column) -> Column:
        sibling = substring(step, 2, 64)
        pair = when(step.startswith("L"), concat(sibling, digest))
        return sha2(pair.otherwise(concat(digest, sibling)), 256)

    computed_root = aggregate(
        array_remove(split("proof", ","), ""), _leaf_hash(), apply_proof_step
    )
    published = roots.select(
        "signing_day", "root", lit(True).alias("is_published")
    ).distinct()
    hashes_match = (col("leaf") == _leaf_hash()) & (col("root") == computed_root)
    # One root per day, so this is small enough to broadcast.
    joined = receipts.join(broadcast(published), ["signing_day", "root"], "left")
    is_valid = coalesce(
        col("is_published") & col("proof").rlike(_PROOF_PATTERN) & hashes_match,
        lit(False),
    )
    return joined.select(*receipts.columns, is_valid.alias("is_valid"))


def compare_roots(published: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each published root with the current one, setting ``holds`` if they match.

    A day without leaves has a null root.
    """
    expected = published.select(
        "signing_day",
        col("leaves").alias("published_leaves"),
        col("root").alias("published_root"),
    )
    compared = expected.join(
        current.select("signing_day", "leaves", "root"), "signing_day", "left"
    )
    return compared.fillna({"leaves": 0}).withColumn(
        "holds", equal_null("published_root", "root")
    )


def find_ledger_mismatches(published: DataFrame, offers: DataFrame) -> DataFrame:
    """Return ``published`` roots that differ from the recomputed ones, ignoring unpublished days."""
    return (
        compare_roots(published, seal_ledger_roots(offers))
        .filter("NOT holds")
        .drop("holds")
    )


def ledger_findings(published: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two sets of ledger entries, returning the offers whose hashes differ on a signing day.

    The ``finding`` is ADDED, REMOVED or CHANGED. ``published_hash`` and ``current_hash`` each hold
    the smallest hash found only on that side.
    """
    tagged_entries = [
        df.select(*_ENTRY_COLUMNS, lit(True).alias(flag_column))
        for flag_column, df in (("was", published), ("now", current))
    ]
    entries = (
        union_by_name(*tagged_entries)
        .groupBy(*_ENTRY_COLUMNS)
        .agg(count("was").alias("was"), count("now").alias("now"))
    )
    finding = when(F.max("was") == 0, "ADDED").when(F.max("now") == 0, "REMOVED")
    offers = entries.groupBy("signing_day", "offer_id").agg(
        finding.otherwise("CHANGED").alias("finding"),
        F.min(when(col("now") == 0, col("offer_hash"))).alias("published_hash"),
        F.min(when(col("was") == 0, col("offer_hash"))).alias("current_hash"),
    )
    return offers.filter(all_not_null(coalesce("published_hash", "current_hash")))


def _entries(offers: DataFrame) -> DataFrame:
    hashed_offers = offers.filter(
        all_not_null("offer_id", "offer_hash", "signed_timestamp")
    )
    return hashed_offers.withColumn("signing_day", day_of("signed_timestamp")).select(
        *_ENTRY_COLUMNS
    )


def _leaf_hash() -> Column:
    return sha2(concat("offer_id", lit("|"), "offer_hash"), 256)


def _build_leaves(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return each day's leaves with their positions, and the maximum tree height."""
    leaves = entries.select("signing_day", _leaf_hash().alias("digest")).distinct()
    leaves_with_count = leaves.withColumn("leaves", lit(1).cast("bigint"))
    nodes = with_running_aggregates(
        leaves_with_count, ["signing_day"], ["digest"], position=total("leaves")
    )
    max_leaf_count = (
        nodes.groupBy("signing_day").count().agg(F.max("count")).first()[0] or 1
    )
    return nodes, (max_leaf_count - 1).bit_length()


def _build_subtrees(nodes: DataFrame, height: int) -> DataFrame:
    """Build the ``levels`` of each aligned block, from its input nodes up to the subtree root."""
    blocks = nodes.groupBy(
        "signing_day", integer_divide("position", 2**height).alias("block")
    ).agg(
        F.sum("leaves").alias("leaves"),
        sort_array(collect_list(struct("position", "digest"))).alias("members"),
    )
    levels = aggregate(
        array_repeat(lit(0), height),
        array("members.digest"),
        lambda acc, _: array_append(acc, _parent_hashes(element_at(acc, -1))),
    )
    return blocks.select("signing_day", "block", "leaves", levels.alias("levels"))


def _subtree_roots(subtrees: DataFrame) -> DataFrame:
    root_digest = element_at("levels", -1)[0].alias("digest")
    return subtrees.select(
        "signing_day", col("block").alias("position"), "leaves", root_digest
    )


def _proof_steps(place: Column) -> Column:
    """Return the proof steps from the node at index ``place`` in a block to the subtree root."""

    def sibling_step(level: Column, height: Column) -> Column:
        node_index = call_function("shiftright", place, height)
        return concat(
            when(node_index % 2 == 1, "L").otherwise("R"),
            get(level, node_index.bitwiseXOR(1)),
        )

    return F.filter(transform("levels", sibling_step), lambda step: step.isNotNull())


def _parent_hashes(digests: Column) -> Column:
    def hash_pair(index: Column) -> Column:
        left = get(digests, index)
        right = get(digests, index + 1)
        return coalesce(sha2(concat(left, right), 256), left)

    return transform(sequence(lit(0), size(digests) - 1, lit(2)), hash_pair)
