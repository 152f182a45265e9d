"""Exact nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks by id, and each pair of blocks is a *tile*.
Each tile multiplies int8-quantised vectors. The known quantisation errors give lower and upper
bounds on each true inner product. Only pairs whose upper bound reaches the query's k-th best lower
bound are rescored in double precision, so no neighbour is missed. The per-tile top-k lists are
then combined in a tree of heap merges.

Partitioning is independent of the vector values, so a dense cluster is spread across all tiles,
and each tile emits at most k neighbours per query.
"""

import heapq
import itertools
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from offertrail.llm import arrays
from offertrail.scale.partitions import target_partition_count, repartition_fixed

_NEIGHBOUR_LISTS_SCHEMA = (
    "query_block int, block int, query_id long, ids array<long>, scores array<double>"
)
_PAIRS_PER_BATCH = 1 << 18
# Sums of up to this many int8 products are exact in float32, which has the fastest matmul.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Margin for float64 rounding, scaled by the vector's norm and added to its quantisation error.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. Reduce ``block_rows`` for vectors with thousands of dimensions.

    A row is dropped if its id is null or its vector is null, empty, all zeros or has a null or
    non-finite component. Rows with the same id are deduplicated, keeping the lexicographically
    largest vector. Shorter vectors are zero-padded.
    """
    if k < 1 or block_rows < 1 or fan_in < 2:
        raise ValueError("k and block_rows must be at least 1, and fan_in at least 2.")
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_blocks = max(
        math.ceil(candidates.count() / block_rows),
        math.ceil(target_partition_count(queries.sparkSession) / n_query_blocks),
    )
    grid = {"query_block": n_query_blocks, "block": n_blocks}
    tiles = _replicate_to_tiles(queries, "query_block", grid).cogroup(
        _replicate_to_tiles(candidates, "block", grid)
    )
    top_k_lists = tiles.applyInArrow(
        lambda tile_key, left, right: _search_tile(tile_key, left, right, k),
        _NEIGHBOUR_LISTS_SCHEMA,
    )
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / fan_in)
        # Also bucket by query so that a merge group holds no more lists than one tile produced.
        merge_groups = top_k_lists.withColumn("block", col("block") % n_blocks).groupBy(
            "query_block", "block", pmod(F.hash("query_id"), lit(fan_in))
        )
        top_k_lists = merge_groups.applyInArrow(
            lambda group: _merge_top_k(group, k), _NEIGHBOUR_LISTS_SCHEMA
        )
    neighbours = top_k_lists.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return neighbours.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )


def _replicate_to_tiles(vectors: DataFrame, partition_axis: str, grid: dict[str, int]):
    """Hash-partition the valid vectors along one grid axis and replicate them along the other."""
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    deduplicated = (
        vectors.filter(isnotnull("vec_id") & is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )
    tile_cols = [
        (
            pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(axis)
            if axis == partition_axis
            else explode(sequence(lit(0), lit(n_blocks - 1))).alias(axis)
        )
        for axis, n_blocks in grid.items()
    ]
    return repartition_fixed(
        deduplicated.select(*tile_cols, "id", "vector"), *grid
    ).groupBy(*grid)


class _Block(NamedTuple):
    """Vectors and their int8 codes. ``errors`` bounds the L2 error of ``scales * codes``."""

    ids: np.ndarray
    components: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_dims: int) -> "_Block":
        vectors = np.zeros((len(table), n_dims))
        has_value = (
            np.arange(n_dims)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        vectors[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        norms = np.linalg.norm(vectors, axis=1)
        errors = (
            np.linalg.norm(vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(
            table["id"].to_numpy(), vectors.T.copy(), codes, scales, norms, errors
        )


def _search_tile(
    tile_key: tuple, queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates within one tile, best first."""
    non_empty = [table for table in (queries, candidates) if len(table)]
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in non_empty
    )
    left = _Block.of(queries, n_dims)
    right = _Block.of(candidates, n_dims)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_idx, candidate_idx in _prefilter_pairs(left, right, k):
        # Sum in dimension order so that identical vectors get identical scores in every tile.
        scores = np.zeros(len(query_idx))
        for left_values, right_values in zip(
            left.components, right.components, strict=True
        ):
            scores += left_values[query_idx] * right_values[candidate_idx]
        order = np.lexsort((right.ids[candidate_idx], -scores, query_idx))
        top_k = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
        results.append(
            (query_idx[top_k], right.ids[candidate_idx[top_k]], scores[top_k])
        )
    query_idx, ids, scores = map(np.concatenate, zip(*results, strict=True))
    counts = np.bincount(query_idx, minlength=len(queries))
    return _build_neighbour_table(
        tile_key,
        left.ids,
        arrays.to_list_array(ids, counts),
        arrays.to_list_array(scores, counts),
    )


def _prefilter_pairs(left: _Block, right: _Block, k: int):
    """Yield batches of (query, candidate) row indices that the int8 score bounds cannot prune."""
    if not len(right.ids):
        return
    dtype = (
        np.float32 if len(right.components) <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    codes = right.codes.T.astype(dtype)
    batch_size = max(_PAIRS_PER_BATCH // len(right.ids), 1)
    for start in range(0, len(left.ids), batch_size):
        batch = slice(start, start + batch_size)
        estimate = (
            left.codes[batch].astype(dtype)
            @ codes
            * right.scales
            * left.scales[batch, None]
        )
        error = np.outer(left.lengths[batch] + left.errors[batch], right.errors)
        error += np.outer(left.errors[batch], right.lengths)
        not_self = left.ids[batch, None] != right.ids
        lower_bound = np.where(not_self, estimate - error, -np.inf)
        kth = max(len(right.ids) - k, 0)
        cutoff = np.partition(lower_bound, kth, axis=1)[:, kth, None]
        query_idx, candidate_idx = np.nonzero(not_self & (estimate + error >= cutoff))
        yield start + query_idx, candidate_idx


def _merge_top_k(group: pa.Table, k: int) -> pa.Table:
    """Heap-merge each query's sorted neighbour lists and keep the top ``k``."""
    lists_by_query = defaultdict(list)
    for row in group.select(["query_id", "ids", "scores"]).to_pylist():
        lists_by_query[row["query_id"]].append(
            zip([-s for s in row["scores"]], row["ids"])
        )
    top_k = [
        list(itertools.islice(heapq.merge(*lists), k))
        for lists in lists_by_query.values()
    ]
    return _build_neighbour_table(
        (group["query_block"][0], group["block"][0]),
        np.array(list(lists_by_query), np.int64),
        pa.array(
            [[vec_id for _, vec_id in neighbours] for neighbours in top_k],
            pa.list_(pa.int64()),
        ),
        pa.array(
            [[-neg_score for neg_score, _ in neighbours] for neighbours in top_k],
            pa.list_(pa.float64()),
        ),
    )


def _build_neighbour_table(
    tile_key: tuple, query_ids: np.ndarray, ids: pa.Array, scores: pa.Array
) -> pa.Table:
    key_columns = [pa.repeat(block_id, len(query_ids)) for block_id in tile_key]
    names = ["query_block", "block", "query_id", "ids", "scores"]
    return pa.table([*key_columns, query_ids, ids, scores], names)
