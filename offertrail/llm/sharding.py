"""Range-partition documents into shards of nearly equal size, using sampled splitters.

Documents are sorted by text hash and then by id, which shuffles the corpus and colocates duplicate
texts. Quantiles of a size-weighted sample of these keys split the key space into many small ranges.
Exact range sizes are then computed, and oversized ranges are resampled and split again, this time
also allowing splits between duplicates of one text. Each shard consists of consecutive ranges.

Only the sample and one row per range are collected to the driver, and both scale with the number
of ranges, not the corpus size. All transformations use native Spark expressions.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from offertrail.functions.columns import pack_struct
from offertrail.scale.partitions import target_partition_count
from offertrail.scale.workspace import scratch_scope, materialize_and_free_shuffles

# A sort key is an 8-byte text hash followed by the 8-byte document id.
_HASH_BYTES, _KEY_BYTES = 8, 16
_SAMPLES_PER_RANGE = 16
_OVERLOAD_FACTOR = 2
# Subranges of a split range stay in one shard unless together they exceed this fraction of a shard.
_INDIVISIBLE_SHARE = 0.25


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 128
) -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus 1), ``shard`` and ``slot`` (index within the shard).

    Slots are contiguous and start at 0. Duplicate texts go to the same shard unless they would fill
    a quarter of it. A shard deviates from its target size by about one range, or by the largest
    document or duplicate group at its boundaries. The result is independent of input partitioning.

    A null text has size 1. Null and duplicate ids get no special handling, and rows with the same
    id and text get adjacent slots. Existing columns with the three output names are replaced.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range for each.")
    spark = docs.sparkSession
    size = (zeroifnull(octet_length("text")).cast("long") + 1).alias("size")
    key_parts = xxhash64("text"), zeroifnull(col("doc_id").cast("long"))
    key = unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts))).alias(
        "key"
    )
    with scratch_scope(spark):
        num_ranges = max(shards * ranges_per_shard, target_partition_count(spark))
        splitters, range_stats = _choose_splitters(
            materialize_and_free_shuffles(docs.select(key, size)), num_ranges
        )

    payload = pack_struct(
        name for name in docs.columns if name.lower() not in ("size", "shard", "slot")
    )
    ranged_df = docs.select(payload.alias("row"), key, size).withColumn(
        "range", _range_index(splitters)
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    assignments_df = broadcast(
        spark.createDataFrame(_assign_ranges_to_shards(splitters, range_stats, shards))
    )
    sharded_df = ranged_df.withColumn("within", index_in_range).join(
        assignments_df, "range", "left"
    )
    return sharded_df.select(
        "row.*", "size", "shard", expr("first_slot + within").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory partitioned by ``shard``.

    A shard can be written by many tasks, each writing a contiguous run of slots in order.
    """
    sharded_df = assign_shards(docs, shards, **options)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _choose_splitters(
    keys_df: DataFrame, num_ranges: int
) -> tuple[list[bytes], list[Row]]:
    """Return inclusive upper bounds for all but the last range, and exact non-empty range stats."""
    splitters: list[bytes] = []
    agg_exprs = list(
        map(expr, ["sum(size) AS size", "max(size) AS largest", "count(*) AS rows"])
    )
    for attempt in itertools.count():
        ranged_df = keys_df.withColumn("range", _range_index(splitters))
        range_stats = sorted(ranged_df.groupBy("range").agg(*agg_exprs).collect())
        target_size = sum(stats.size for stats in range_stats) / num_ranges
        oversized = [
            stats.range
            for stats in range_stats
            if stats.size - stats.largest > _OVERLOAD_FACTOR * target_size
        ]
        if not oversized:
            return splitters, range_stats
        sample = _weighted_sample(
            ranged_df.filter(col("range").isin(oversized)), target_size, attempt
        )
        candidates = set(_weighted_quantile_keys(sample, target_size))
        if attempt == 0:
            candidates = {_hash_upper_bound(key) for key in candidates}
        elif candidates <= set(splitters):
            return splitters, range_stats
        splitters = sorted(candidates.union(splitters))


def _weighted_sample(ranged_df: DataFrame, target_size: float, seed: int) -> list[Row]:
    """Sample keys in proportion to their size. ``weight`` is the total size each key represents."""
    interval = target_size / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64("key", lit(seed)), lit(2**53)) / 2**53
    sampled_df = ranged_df.filter(uniform * interval < col("size"))
    weight = F.sum(greatest(col("size"), lit(interval))).alias("weight")
    return sorted(sampled_df.groupBy("range", "key").agg(weight).collect())


def _weighted_quantile_keys(
    sample: Sequence[Row], target_size: float
) -> Iterator[bytes]:
    for _, range_sample in itertools.groupby(sample, lambda row: row.range):
        cumulative_weight = 0.0
        for _, key, weight in range_sample:
            cumulative_weight += weight
            if cumulative_weight >= target_size:
                cumulative_weight = 0.0
                yield bytes(key)


def _hash_upper_bound(key: bytes) -> bytes:
    return key[:_HASH_BYTES].ljust(_KEY_BYTES, b"\xff")


def _assign_ranges_to_shards(
    splitters: Sequence[bytes], range_stats: Sequence[Row], shards: int
) -> pa.Table:
    """Map each range to the shard containing its midpoint, and to its first slot in that shard."""
    parent_ids = [
        0,
        *itertools.accumulate(key == _hash_upper_bound(key) for key in splitters),
    ]
    total_size = sum(stats.size for stats in range_stats)
    offset = 0
    row_counts = [0] * shards
    assignments = []
    for _, (*subranges,) in itertools.groupby(
        range_stats, lambda stats: parent_ids[stats.range]
    ):
        parent_span = offset, sum(subrange.size for subrange in subranges)
        for subrange in subranges:
            is_small = parent_span[1] <= _INDIVISIBLE_SHARE * total_size / shards
            start, size = parent_span if is_small else (offset, subrange.size)
            shard = (2 * start + size) * shards // (2 * total_size)
            assignments.append(
                {
                    "range": subrange.range,
                    "shard": shard,
                    "first_slot": row_counts[shard],
                }
            )
            offset += subrange.size
            row_counts[shard] += subrange.rows
    schema = pa.schema(
        {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(assignments, schema)


def _range_index(splitters: Sequence[bytes]) -> Column:
    """Count the splitters less than ``key``, by binary search over a single binary literal."""
    packed_splitters = lit(b"".join(splitters))
    steps = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def search_step(index: Column, step: Column) -> Column:
        candidate = index + step
        splitter = substring(
            packed_splitters, (candidate - 1) * _KEY_BYTES + 1, _KEY_BYTES
        )
        is_below = (candidate <= len(splitters)) & (splitter < col("key"))
        return when(is_below, candidate).otherwise(index)

    return aggregate(steps, lit(0), search_step)
