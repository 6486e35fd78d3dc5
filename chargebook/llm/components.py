"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even long chains converge in a few iterations. Each node's minimum neighbour is found by
aggregation, so no task holds an entire component or all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from chargebook.sources.scratch import materialize, materialize_lookup


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Edges must satisfy `low` < `high`. Root nodes have no row of their own in the result.
    """
    edges_df = materialize(edges_df.select("high", "low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("high", "low"), "low", "left"
    )
    return materialize(
        joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = edges_df.join(_min_neighbours(edges_df), "high")
    return materialize(
        joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize_lookup(
        edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .count()
        == 0
    )
