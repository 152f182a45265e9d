"""Partitioning helpers for stages where input size is a poor predictor of compute cost."""

from pyspark.sql import DataFrame, SparkSession


def target_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised to at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions that AQE cannot coalesce."""
    return df.repartition(target_partition_count(df.sparkSession), *keys)
