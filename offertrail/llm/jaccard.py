"""Exact Jaccard similarity join on word shingles, using multiple prefix filters.

Under a global ordering of shingles, two sufficiently similar sets must share a shingle among the
first few of each, their *prefixes*. This holds for any ordering, so a pair is verified only if its
prefixes intersect under each of several orderings (Rong et al., 2013). The first ordering, by
ascending document frequency, supplies the join keys. The others sort by increasingly coarse
frequency buckets and break ties with a hash specific to the ordering.

Shingles unique to one document sort first in every ordering and cannot match. Most documents have
enough of them to fill their prefix and are pruned. Identical sets are deduplicated before the join.
"""

import operator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from offertrail.functions.columns import pack_struct
from offertrail.llm import arrays
from offertrail.llm.blocks import DocumentBlocks, BlockLayout, unpack_responses
from offertrail.llm.texts import tokenize_whitespace
from offertrail.scale.components import connected_components
from offertrail.scale.joins import semi_join, sharded_join, join_lookup
from offertrail.scale.workspace import (
    checkpoint,
    scratch_scope,
    materialize_and_free_shuffles,
)

# Key collisions are safe: they only inflate a shingle's frequency, equally for all documents.
_KEY_BYTES = 4
_PARITY_WORDS = 8
_POSTINGS_PER_SHARD = 1000


class Join(NamedTuple):
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets."""

    pairs: DataFrame
    members: DataFrame


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Cluster documents transitively connected by a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and
    matches nothing. The threshold is inclusive.

    Returns one row per input row, with ``doc_id``, ``n_shingles`` and ``component_id`` (the
    smallest id in the cluster). Rows with the same id belong to the same cluster. A row with a
    null id matches nothing and gets a null ``component_id``.

    Large clusters are never expanded into all their pairs. Documents that share a prefix shingle
    are first compared with a single leader. A second pass checks every candidate pair that still
    spans two clusters, so no edge that affects the result is missed.
    """
    rule = _Rule.of(shingle_words, threshold, orders)
    with scratch_scope(docs.sparkSession):
        members, sets, postings = _build_prefix_index(docs, rule, layout)

        leader_candidates = postings.filter(
            (col("doc_id") != col("leader")) & col("meets_leader")
        )
        leader_edges = _verify_candidates(
            leader_candidates.select("doc_id", "leader"), sets, rule
        )
        edges = members.select("doc_id", "representative").union(
            leader_edges.select("a", "b")
        )
        components = connected_components(
            materialize_and_free_shuffles(edges.filter("doc_id <> representative"))
        )

        cross_edges = _verify_candidates(
            _cross_group_candidates(components, postings, sets, rule), sets, rule
        )
        root_edges = materialize_and_free_shuffles(
            _map_to_component_roots(
                _map_to_component_roots(cross_edges.select("a", "b"), components, "a"),
                components,
                "b",
            )
        )
        result = members.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        result = _map_to_component_roots(result, components, "component_id")
        if not root_edges.isEmpty():
            result = _map_to_component_roots(
                result, connected_components(root_edges), "component_id"
            )
        return checkpoint(result)


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    layout: BlockLayout = BlockLayout(),
) -> Join:
    """Return all similar pairs, using the same matching rules as ``cluster_similar_documents``.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``representative`` (the smallest id
    with an identical shingle set). ``pairs`` has the matching representatives ``a`` < ``b`` and
    their ``similarity``. The pair count can be quadratic in the size of a near-duplicate cluster,
    and if an id is duplicated, a pair appears once for each of its rows.
    """
    rule = _Rule.of(shingle_words, threshold, orders)
    members, sets, postings = _build_prefix_index(docs, rule, layout)
    postings = _with_parity(postings, sets)
    candidates = _generate_candidate_pairs(postings, postings, rule).filter(
        "a.doc_id < b.doc_id"
    )
    return Join(
        _verify_candidates(candidates.select("a.doc_id", "b.doc_id"), sets, rule),
        members,
    )


def deduplicate_by_similarity(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_similar_documents`` cluster.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id and
    documents without words match nothing and are kept.
    """
    clusters = cluster_similar_documents(docs, **options)
    duplicate_ids = clusters.filter("doc_id <> component_id").select("doc_id")
    is_first = (
        row_number().over(Window.partitionBy("doc_id").orderBy(asc_nulls_last("text")))
        == 1
    )
    ranked = docs.join(duplicate_ids, "doc_id", "left_anti").select(
        pack_struct(docs.columns).alias("row"),
        (is_first | isnull("doc_id")).alias("stays"),
    )
    return ranked.filter("stays").select("row.*")


class _Rule(NamedTuple):
    """Similarity criterion: two sets match if ``whole * |intersection| >= part * |union|``."""

    words: int
    part: int
    whole: int
    orders: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float, orders: int) -> "_Rule":
        if shingle_words < 1 or orders < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Give at least one word, one order and a threshold within (0, 1]."
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
            orders,
        )

    @property
    def prefixes(self) -> list[str]:
        return [f"prefix_{order}" for order in range(self.orders)]

    def overlap_needed(self, size: Column, other_size: Column) -> Column:
        return ceil((size + other_size) * self.part / (self.part + self.whole))

    def shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingle hashes and distinct (row, shingle) index pairs."""
        words = tokenize_whitespace(block["text"])
        rows, positions = words.rows(), words.places()
        width = np.minimum(words.counts, self.words)[rows]
        hashes = np.zeros_like(words.hashes)
        for length, ngram_hashes in enumerate(words.ngrams(self.words), start=1):
            np.copyto(hashes, ngram_hashes, where=width == length)
        is_complete = positions >= width - 1
        keys, key_indices = arrays.factorize_hashes(hashes[is_complete])
        return keys, *arrays.distinct_pairs(rows[is_complete], key_indices)

    def count_holders(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _, key_indices = self.shingles(block)
        return keys, np.bincount(key_indices)

    def describe_sets(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each row's set size, plus shared shingles and prefixes if the row may match."""
        keys, rows, key_indices = self.shingles(block)
        doc_freqs = unpack_responses(responses)[key_indices]
        sizes = np.bincount(rows, minlength=len(block))
        n_shared = np.bincount(rows[doc_freqs > 1], minlength=len(block))
        slack = n_shared - (sizes * self.part + self.whole - 1) // self.whole
        is_candidate = (
            (slack >= 0) & (sizes > 0) & block["doc_id"].is_valid().to_numpy()
        )
        n_shared = n_shared * is_candidate
        prefix_lengths = (slack + 1) * is_candidate
        keep_mask = is_candidate[rows] & (doc_freqs > 1)
        rows = rows[keep_mask]
        hashes = keys[key_indices[keep_mask]]
        doc_freqs = doc_freqs[keep_mask]

        parity = np.zeros((len(block), _PARITY_WORDS), np.int64)
        bits = (hashes % np.uint64(64 * _PARITY_WORDS)).astype(np.int64)
        np.bitwise_xor.at(parity, (rows, bits // 64), 1 << bits % 64)
        columns = {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "shared": arrays.to_list_array(hashes.view(np.int64), n_shared),
            "parity": arrays.to_list_array(
                parity[is_candidate].ravel(), _PARITY_WORDS * is_candidate
            ),
        }
        prefix_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(n_shared)[:-1], prefix_lengths
        )
        for order, name in enumerate(self.prefixes):
            freq_bucket = np.frexp(doc_freqs)[1] // (2 * order) if order else doc_freqs
            _, by_hash = arrays.sort_hashes(arrays.combine_hashes(hashes, order))
            ranked = by_hash[
                np.argsort((rows << 40 | freq_bucket)[by_hash], kind="stable")
            ]
            columns[name] = arrays.to_list_array(
                hashes[ranked[prefix_indices]].view(np.int64), prefix_lengths
            )
        return pa.table(columns)


def _build_prefix_index(
    docs: DataFrame, rule: _Rule, layout: BlockLayout
) -> tuple[DataFrame, ...]:
    """Return each row's representative, the candidate sets, and postings for the distinct sets."""
    blocks = DocumentBlocks(docs.select(col("doc_id").cast("long"), "text"), layout)
    doc_freqs = blocks.consult(rule.count_holders, {"holders": np.add}, _KEY_BYTES)
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("shared", "parity", *rule.prefixes)
    )
    all_sets = blocks.apply_with(
        doc_freqs, rule.describe_sets, f"doc_id long, n_shingles long, {array_fields}"
    )

    # A set with a unique shingle cannot equal another set, so salt its digest with the doc id.
    salt = when(col("n_shared") < col("n_shingles"), col("doc_id"))
    digest_parts = [
        xxhash64(lit(seed), "n_shingles", "shared", salt) for seed in (0, 1)
    ]
    digest = when(col("n_shared") > 0, concat_ws(":", *map(F.hex, digest_parts)))
    all_sets = materialize_and_free_shuffles(
        all_sets.withColumn("n_shared", F.size("shared")).withColumn("set", digest)
    )

    sets = all_sets.filter(isnotnull("set"))
    singletons = all_sets.filter(isnull("set"))
    representatives = materialize_and_free_shuffles(
        sets.groupBy("set").agg(F.min("doc_id").alias("representative"))
    )
    with_representative = sets.join(representatives, "set")
    members = with_representative.select(
        "doc_id", "n_shingles", "representative"
    ).union(singletons.select("doc_id", "n_shingles", "doc_id"))
    distinct_sets = with_representative.filter("doc_id = representative")
    return (
        members,
        sets,
        materialize_and_free_shuffles(_filter_prefix_postings(distinct_sets, rule)),
    )


def _filter_prefix_postings(sets: DataFrame, rule: _Rule) -> DataFrame:
    """Return the first ordering's prefix postings that pass the positional filter.

    If a shingle is the first that two sets share, their overlap is bounded by the number of
    shingles from that position onward in either set. ``reach`` is the largest partner size for
    which that bound still meets the threshold. A shingle's ``leader`` is the document with the
    highest ``reach`` relative to its size, which among near-duplicates is the least edited one.
    """
    postings = sets.select(
        "doc_id",
        "n_shingles",
        "n_shared",
        posexplode(rule.prefixes[0]).alias("place", "shingle"),
    )
    max_overlap = (col("n_shared") - col("place")).cast("long")
    max_partner_size = floor(max_overlap * (rule.part + rule.whole) / rule.part) - col(
        "n_shingles"
    )
    postings = postings.select(
        "shingle", "doc_id", "n_shingles", max_partner_size.alias("reach")
    )

    leader_sort_key = struct(
        col("n_shingles") / col("reach"), "doc_id", "n_shingles", "reach"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
        F.min(leader_sort_key).alias("best"),
    )
    return (
        join_lookup(
            postings, shingle_stats.filter("holders > 1"), "shingle", how="inner"
        )
        .filter("reach >= smallest AND n_shingles <= furthest")
        .select(
            *postings.columns,
            col("best.doc_id").alias("leader"),
            expr("reach >= best.n_shingles AND n_shingles <= best.reach").alias(
                "meets_leader"
            ),
        )
    )


def _cross_group_candidates(
    components: DataFrame, postings: DataFrame, sets: DataFrame, rule: _Rule
) -> DataFrame:
    """Return all candidate pairs that span two clusters.

    At least one side of such a pair is outside the cluster of the shingle's leader.
    """
    clustered = _map_to_component_roots(
        postings.withColumn("group", col("doc_id")), components, "group"
    )
    clustered = materialize_and_free_shuffles(
        _map_to_component_roots(clustered, components, "leader").drop("meets_leader")
    )
    outside_leader_cluster = col("group") != col("leader")
    cross_postings = materialize_and_free_shuffles(
        _with_parity(
            semi_join(clustered, clustered.filter(outside_leader_cluster), "shingle"),
            sets,
        )
    )
    pairs = _generate_candidate_pairs(
        cross_postings.filter(outside_leader_cluster), cross_postings, rule
    )
    dedup_condition = "a.group > b.group OR b.group = b.leader"
    return pairs.filter(dedup_condition).select("a.doc_id", "b.doc_id")


def _with_parity(postings: DataFrame, sets: DataFrame) -> DataFrame:
    n_unshared = (col("n_shingles") - col("n_shared")).alias("unshared")
    return postings.join(sets.select("doc_id", "parity", n_unshared), "doc_id")


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, rule: _Rule
) -> DataFrame:
    """Join postings on shingle and keep the ``a``, ``b`` pairs passing the size and bitmap filters.

    Each shared shingle flips one bit of its set's parity bitmap, so the Hamming distance between
    two bitmaps is a lower bound on the sets' symmetric difference (Sandes et al., 2017). This
    prunes most near misses inside the join.
    """
    sides = [
        side.select("shingle", struct(*side.drop("shingle").columns).alias(name))
        for name, side in (("a", left), ("b", right))
    ]
    a, b = col("a"), col("b")
    hamming_distances = (
        bit_count(a.parity[i].bitwiseXOR(b.parity[i])) for i in range(_PARITY_WORDS)
    )
    diff_lower_bound = sum(hamming_distances, a.unshared + b.unshared)
    max_diff = (
        a.n_shingles
        + b.n_shingles
        - 2 * rule.overlap_needed(a.n_shingles, b.n_shingles)
    )
    return sharded_join(*sides, "shingle", _POSTINGS_PER_SHARD).filter(
        (a.reach >= b.n_shingles)
        & (b.reach >= a.n_shingles)
        & (diff_lower_bound <= max_diff)
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, rule: _Rule
) -> DataFrame:
    """Return the candidate pairs that pass every prefix filter and meet the Jaccard threshold."""
    fields = ["n_shingles", "n_shared", "shared", *rule.prefixes]
    pairs = materialize_and_free_shuffles(candidates.toDF("a", "b").distinct())
    # Set rows are wide and most are in no candidate pair, so filter them before the shuffle.
    candidate_ids = materialize_and_free_shuffles(
        pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    )
    sets = materialize_and_free_shuffles(
        sets.select("doc_id", *fields).join(candidate_ids, "doc_id", "left_semi")
    )
    set_struct = struct(*fields)
    for id_col in pairs.columns:
        pairs = pairs.join(
            sets.select(col("doc_id").alias(id_col), set_struct.alias(f"{id_col}_set")),
            id_col,
        )
    sides = a, b = col("a_set"), col("b_set")
    min_overlap = rule.overlap_needed(a.n_shingles, b.n_shingles)

    def prefixes_intersect(name: str) -> Column:
        lengths = (
            greatest(side.n_shared - min_overlap + 1, lit(0)).cast("int")
            for side in sides
        )
        return arrays_overlap(
            *(F.slice(side[name], 1, n) for side, n in zip(sides, lengths))
        )

    passes_filters = reduce(operator.and_, map(prefixes_intersect, rule.prefixes))
    overlap = when(passes_filters, F.size(array_intersect(a.shared, b.shared)))
    similarity = overlap / (a.n_shingles + b.n_shingles - overlap)
    # Grouping by either id here would stop Spark from splitting skewed join partitions on hot keys.
    return pairs.filter(overlap >= min_overlap).select(
        "a", "b", similarity.alias("similarity")
    )


def _map_to_component_roots(
    df: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its connected component."""
    with_root = df.join(components.toDF(column, "root"), column, "left")
    return with_root.withColumn(column, coalesce("root", column)).select(*df.columns)
