"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The algorithm
keeps at most one row per edge and halves path lengths on each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.joins import skew_aware_join
from volute.sources.scratch import checkpoint


def find_component_roots(edge_list_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column undirected edge list, where the root is the component's minimum node.

    Roots and isolated nodes are omitted.
    """
    oriented_df = edge_list_df.select(
        F.greatest(*edge_list_df.columns).alias("high"),
        F.least(*edge_list_df.columns).alias("low"),
    )
    edges_df = checkpoint(oriented_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)).distinct())
    return edges_df.toDF("node", "root")


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined_df = skew_aware_join(edges_df, _find_min_neighbours(edges_df, "low"), "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_aware_join(edges_df, _find_min_neighbours(edges_df, "high"), "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
