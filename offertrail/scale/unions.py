"""Combine DataFrames by union and aggregation where a join would be more expensive or skewed."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a key replaces a full outer join of per-key aggregates with a single
    shuffle, and hot keys are partially aggregated before that shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    union_df = union_by_name(*single_row_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
