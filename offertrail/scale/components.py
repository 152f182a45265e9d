"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from offertrail.functions.columns import explode_records
from offertrail.scale.joins import join_lookup
from offertrail.scale.workspace import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node IDs. Root nodes have no row of their own in the result.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpoint(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    new_low = coalesce("lowest", "low").alias("low")
    return join_lookup(edges, min_neighbours, "low").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(edges, _min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        explode_records(
            [
                {"node": col("high"), "is_leaf": True},
                {"node": col("low"), "is_leaf": False},
            ]
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("ends")
    )
    return nodes.filter("is_leaf AND ends > 1").isEmpty()
