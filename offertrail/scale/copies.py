"""Collapse duplicate rows into a single row with a count, and expand them again.

No partition key can separate identical rows, so a large group of duplicates would always end up in
one task. Operators therefore process the distinct rows and restore the duplicates at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from offertrail.scale.partitions import repartition_fixed


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(
    counts_df: DataFrame, copies_per_chunk: int = 100_000
) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in the ``copy`` column.

    Counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    chunk_starts = sequence(lit(1), "copies", lit(copies_per_chunk))
    chunks_df = counts_df.filter("copies > 0").withColumn(
        "_first", explode(chunk_starts)
    )
    chunk_end = least("copies", col("_first") + (copies_per_chunk - 1))
    return (
        repartition_fixed(chunks_df, *chunks_df.columns)
        .withColumn("copy", explode(sequence("_first", chunk_end)))
        .drop("copies", "_first")
    )
