"""Skew-tolerant joins that let Spark split a hot key across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle. A side that was just grouped by the join key is already partitioned, so Spark skips its
shuffle and every row of a hot key goes to one task. Adding the key's hash to the join keys restores
that shuffle, at the cost of shuffling the grouped side again. No broadcast hints are used: Spark
broadcasts the grouped side only if it is below the broadcast threshold.

Null keys never match in any of these joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offertrail.functions.columns import ColumnOrName, all_not_null
from offertrail.scale.partitions import target_partition_count, repartition_fixed
from offertrail.scale.workspace import checkpoint, materialize_with_stats

_KEY_HASH_COLUMN = "_key_hash"
_OVERFETCH_FACTOR = 4


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that was grouped by ``keys``.

    The columns of ``df`` keep their order, followed by those of ``lookup_df``.
    """
    key_hash = {_KEY_HASH_COLUMN: F.hash(*keys)}
    joined_df = df.withColumns(key_hash).join(
        lookup_df.withColumns(key_hash), [_KEY_HASH_COLUMN, *keys], how
    )
    left_cols = df.columns
    lookup_cols = [
        name for name in joined_df.columns if name not in (*left_cols, _KEY_HASH_COLUMN)
    ]
    return joined_df.select(*left_cols, *lookup_cols)


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys exist in ``other_df``. Either side may be skewed."""
    return join_lookup(df, other_df.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys do not exist in ``other_df``. Either side may be skewed."""
    return join_lookup(df, other_df.select(*keys).distinct(), *keys, how="left_anti")


def exclude_grouped_keys(
    grouped_df: DataFrame, other_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``grouped_df`` whose key is not in ``other_df``, both grouped by ``key``.

    Avoids an anti join, which Spark may push down below the aggregation onto the skewed rows.
    """
    joined_df = grouped_df.join(
        other_df.select(key, lit(True).alias("_matched")), key, "left"
    )
    return joined_df.filter(isnull("_matched")).select(*grouped_df.columns)


def filter_new_keys(batch_df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in the much larger ``history_df``.

    The batch must have one row per key. The history is first filtered to the batch's keys, so for
    a small batch Spark scans the history without shuffling it.
    """
    existing_keys = history_df.select(key).join(batch_df, key, "left_semi")
    return exclude_grouped_keys(batch_df, existing_keys, key)


def flag_unmatched(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    flag_col: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where the row's key is not in ``other_df``.

    Only the keys are compared. Usually few are unmatched, in which case ``df`` is not shuffled.
    If a table already holds all keys of ``df``, pass it as ``keys_df`` to avoid an extra scan.
    """
    sides = (df if keys_df is None else keys_df, other_df)
    keys, known_keys = (
        side.filter(all_not_null(key)).select(key).distinct() for side in sides
    )
    unmatched_df = materialize_with_stats(
        filter_new_keys(keys, known_keys, key)
    ).withColumn(flag_col, lit(True))
    return join_lookup(df, unmatched_df, key).withColumn(
        flag_col, isnotnull(flag_col) | isnull(key)
    )


def sharded_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_shard: int = 100
) -> DataFrame:
    """Inner join two sets of distinct rows where a key may have many rows on both sides.

    AQE detects skew by input bytes, so it would leave a small key with a huge join output in one
    task. Instead, both sides of each key are hashed into shards, and each pair of shards forms a
    grid cell that can run in any task. A cell yields at most about ``rows_per_shard`` squared rows.
    """
    shard_counts = (
        left.select(key, lit(True).alias("_left"))
        .union(right.select(key, lit(False)))
        .groupBy(key)
        .agg(
            ceil(count_if("_left") / rows_per_shard).alias("_rows"),
            ceil(count_if(~col("_left")) / rows_per_shard).alias("_columns"),
        )
        .filter("_rows > 0 AND _columns > 0")
    )
    cell_keys = [key, "_row", "_column"]

    def shard_and_replicate(
        df: DataFrame, shard_col: str, replica_col: str
    ) -> DataFrame:
        sharded_df = join_lookup(df, shard_counts, key, how="inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{shard_col}s").alias(shard_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )
        return repartition_fixed(sharded_df, *cell_keys)

    joined_df = shard_and_replicate(left, "_row", "_column").join(
        shard_and_replicate(right, "_column", "_row"), cell_keys
    )
    return joined_df.drop("_row", "_column")


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``."""
    # Every task sends its top rows to a single task, so coalesce to avoid one task per input file.
    return (
        df.coalesce(target_partition_count(df.sparkSession))
        .orderBy(*order_by)
        .limit(limit)
    )


def top_n_matching(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` among those whose key is in ``other_df``.

    Nearly all rows usually match, so an overfetched top-N is tried first, which shuffles neither
    table. Falls back to joining the full tables only if too few of those rows match.
    """
    non_null_df = df.filter(all_not_null(key))
    top_df = checkpoint(top_n(non_null_df, order_by, _OVERFETCH_FACTOR * limit))
    matched_keys = join_lookup(other_df.select(key), top_df, key, how="left_semi")
    matched_df = checkpoint(semi_join(top_df, matched_keys, key))
    if matched_df.count() < limit:
        matched_df = semi_join(non_null_df, other_df, key)
    return matched_df.orderBy(*order_by).limit(limit)
