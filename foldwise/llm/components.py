"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from foldwise.llm.frames import store


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest ID in its component, given numeric (`left`, `right`) edges.

    Root nodes have no output row. Each iteration picks a node's smallest neighbour as its parent, shortcuts the
    node to its grandparent, and rewires all other edges to the parents of their endpoints (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components", 2019). The edge count never grows, and long paths
    halve in length. Both sides of each join are checkpointed so Spark can split partitions skewed by
    high-degree nodes.
    """
    oriented_df = store(_orient_edges(edges_df).distinct())
    while True:
        parents_df = store(
            oriented_df.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
        )
        joined_df = oriented_df.join(parents_df.toDF("high", "high_parent"), "high")
        joined_df = joined_df.join(parents_df.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = col("low") == col("high_parent")
        rewired_df = store(
            joined_df.select(
                when(is_parent_edge, col("high"))
                .otherwise(col("high_parent"))
                .alias("left"),
                coalesce("low_parent", "low").alias("right"),
                (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
            )
        )
        if not rewired_df.filter("moved").count():
            return parents_df
        oriented_df = _orient_edges(rewired_df)


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [
        greatest("left", "right").alias("high"),
        least("left", "right").alias("low"),
    ]
    return edges_df.filter(col("left") != col("right")).select(*endpoints)
