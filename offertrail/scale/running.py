"""Running aggregates over groups that may be too large for one task.

A window partitioned by a key sorts all rows of that key in a single task.
``with_running_aggregates`` computes the same results over evenly sized range partitions. Ranks,
lagged values and as-of joins can all be expressed with it.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lead,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from offertrail.functions.columns import ColumnOrName
from offertrail.scale.workspace import checkpoint


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results are merged with ``combine``."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum over the preceding values; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda *partials: operator.add(*map(zeroifnull, partials))
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum over the preceding values; null if there are none."""
    return RunningAggregate(value, F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum over the preceding values; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over all strictly preceding rows with the same keys.

    Rows are range-partitioned by ``keys`` and ``order_by``, which spreads a hot key over as many
    partitions as needed. A window runs within each partition, and its result is combined with the
    key's carry-over from earlier partitions. Rows that tie on both ``keys`` and ``order_by`` stay
    in the same partition, so ties should be rare.

    The partitioned data is checkpointed eagerly because the range bounds come from a sample and
    both passes must see the same partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_key = struct(*keys) if keys else lit(0)
    # Safe to broadcast: at most one row per partition, regardless of data size.
    carry_over_df = broadcast(
        _partition_carry_over(partitioned_df, group_key, aggregates)
    )
    join_condition = (col("_slice") == col("_into_slice")) & (
        group_key == col("_group")
    )
    preceding_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_cols = {
        name: combine(aggregate(value).over(preceding_window), col(f"_carry.{name}"))
        for name, (value, aggregate, combine) in aggregates.items()
    }
    # Spark no longer knows the data is partitioned by _slice. A one-to-one shuffle restores that.
    repartitioned_df = partitioned_df.repartitionById(
        partitioned_df.rdd.getNumPartitions() or 1, "_slice"
    )
    joined_df = repartitioned_df.join(carry_over_df, join_condition, "left")
    return joined_df.withColumns(result_cols).drop(
        "_slice", "_into_slice", "_group", "_carry"
    )


def _partition_carry_over(
    partitioned_df: DataFrame,
    group_key: Column,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the cumulative aggregates that each partition carries over to the next.

    Only a partition's last group can continue into the next partition.
    """
    partial_aggs = struct(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    last_groups_df = (
        partitioned_df.groupBy("_slice", group_key.alias("_group"))
        .agg(partial_aggs.alias("_own"))
        .groupBy("_slice")
        .agg(F.max("_group").alias("_group"), max_by("_own", "_group").alias("_own"))
        .withColumn("_into_slice", lead("_slice").over(Window.orderBy("_slice")))
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    carry_cols = [
        agg.aggregate(f"_own.{name}").over(cumulative_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return last_groups_df.select(
        "_into_slice", "_group", struct(*carry_cols).alias("_carry")
    )
