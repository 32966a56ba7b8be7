"""Approximate nearest neighbours using a k-means tree (Muja and Lowe, "Scalable Nearest Neighbor Algorithms", 2014).

Oversized cells are split recursively with spherical k-means, so the number of cells grows with the data while cell
size stays bounded. A search follows a fixed number of branches and scans only the leaf cells it reaches.

A tree is a table of ``(parent, item_id, vector)`` with one row per non-root cell and its centroid. Points are rows of
``(query_id, vector)``, and *assigned* points also have a ``cell`` column.
"""

import math
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.vectors import quantize_direction
from volute.operators.joins import skew_aware_join
from volute.operators.nearest import nearest, nearest_of_few
from volute.operators.projection import create_empty_df, stack
from volute.operators.ranking import score_desc_order, top_k_per_group
from volute.sources.scratch import checkpoint

TREE_SCHEMA = "parent bigint, item_id bigint, vector array<float>"
# Maximum number of children per cell. Larger cells are split over additional levels.
FAN_OUT = 256
# A cell is split once it exceeds this multiple of the target size.
_CELL_OVERFLOW_FACTOR = 4
_KMEANS_ITERATIONS = 3
# A cell ID stores the tree level in its high bits and a hash in this many low bits. The root ID is 0.
_HASH_BITS = 56


def assign_to_root(points_df: DataFrame) -> DataFrame:
    return points_df.select("query_id", "vector", F.lit(0).cast("long").alias("cell"))


def find_oversized_cells(assigned_df: DataFrame, cell_size: int) -> DataFrame:
    """Return ``(cell, size)`` for the cells to split. Points with the same direction are inseparable and count once."""
    directions_df = assigned_df.select(
        "cell", F.xxhash64(quantize_direction(F.col("vector")))
    ).distinct()
    return (
        directions_df.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > _CELL_OVERFLOW_FACTOR * cell_size)
    )


def split_oversized_cells(
    assigned_df: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells into cells of roughly ``cell_size``. Return the new tree rows and all assigned points."""
    tree_dfs = [create_empty_df(assigned_df.sparkSession, TREE_SCHEMA)]
    finalized_dfs = []
    assigned_df = checkpoint(assigned_df)
    prev_max_size = math.inf
    while True:
        oversized_df = checkpoint(find_oversized_cells(assigned_df, cell_size))
        max_size = oversized_df.agg(F.max("size")).first()[0]
        if max_size is None or max_size >= prev_max_size:
            return stack(tree_dfs), stack([*finalized_dfs, assigned_df])
        prev_max_size = max_size
        finalized_dfs.append(
            skew_aware_join(assigned_df, oversized_df, "cell", "left_anti")
        )
        to_split_df = skew_aware_join(assigned_df, oversized_df, "cell", "inner")
        tree_dfs.append(
            checkpoint(
                _k_means(
                    to_split_df,
                    F.least(F.ceil(F.col("size") / cell_size), F.lit(FAN_OUT)),
                )
            )
        )
        assigned_df = checkpoint(
            _assign_to_nearest_children(to_split_df, tree_dfs[-1], 1).select(
                "query_id", "vector", "cell"
            )
        )


def find_nearest_leaves(
    points_df: DataFrame, tree_df: DataFrame, probes: int
) -> DataFrame:
    """Return ``(query_id, vector, cell)`` for each point's ``probes`` approximate nearest leaves, using beam search."""
    depth = tree_df.agg(F.max(_cell_level("item_id"))).first()[0]
    if depth is None:
        return assign_to_root(points_df)
    beam_df = _assign_to_nearest_children(
        assign_to_root(points_df), tree_df.filter(F.col("parent") == 0), probes
    )
    for level in range(1, depth):
        beam_df = checkpoint(beam_df)
        children_df = tree_df.filter(_cell_level("parent") == level)
        leaves_df = skew_aware_join(
            beam_df,
            children_df.select(F.col("parent").alias("cell")).distinct(),
            "cell",
            "left_anti",
        )
        expanded_df = _assign_to_nearest_children(beam_df, children_df, probes)
        beam_df = top_k_per_group(
            leaves_df.unionByName(expanded_df),
            "query_id",
            score_desc_order("similarity", "cell"),
            probes,
        )
    return beam_df.select("query_id", "vector", "cell")


def search(
    queries_df: DataFrame,
    tree_df: DataFrame,
    get_members: Callable[[DataFrame], DataFrame],
    k: int,
    probes: int,
) -> DataFrame:
    """Return the ``k`` approximate nearest items for each query, with the same schema as ``nearest``.

    ``get_members`` must return ``(item_id, vector, cell)`` for at least the cells in its input. Queries with fewer
    than ``k`` results are retried with four times the probes until they have ``k`` or have probed every cell.
    """
    result_dfs = []
    while True:
        probed_cells_df = checkpoint(find_nearest_leaves(queries_df, tree_df, probes))
        neighbours_df = checkpoint(
            nearest(probed_cells_df, get_members(probed_cells_df), k, "cell")
        )
        at_probe_limit_df = (
            probed_cells_df.groupBy("query_id").count().filter(F.col("count") == probes)
        )
        retry_df = checkpoint(
            at_probe_limit_df.join(
                neighbours_df.filter(F.col("position") == k), "query_id", "left_anti"
            )
        )
        if retry_df.isEmpty():
            return stack([*result_dfs, neighbours_df])
        result_dfs.append(neighbours_df.join(retry_df, "query_id", "left_anti"))
        queries_df = queries_df.join(retry_df, "query_id", "left_semi")
        probes = 4 * probes


def find_approximate_neighbours(
    points_df: DataFrame, k: int, cell_size: int = 256, probes: int = 6
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each distinct point, including the point itself.

    The cost per point stays constant as the dataset grows, apart from an occasional extra tree level.
    """
    tree_df, assigned_df = split_oversized_cells(assign_to_root(points_df), cell_size)
    members_df = assigned_df.withColumnRenamed("query_id", "item_id")
    return search(assigned_df.drop("cell"), tree_df, lambda _: members_df, k, probes)


def _cell_level(cell_col: str) -> Column:
    return F.shiftright(cell_col, _HASH_BITS)


def _assign_to_nearest_children(
    assigned_df: DataFrame,
    children_df: DataFrame,
    probes: int,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Reassign each point to the ``probes`` nearest children of its current cell."""
    reassigned_df = nearest_of_few(
        assigned_df.withColumnRenamed("cell", "parent"),
        children_df,
        probes,
        "parent",
        ["vector", *keep],
    )
    return reassigned_df.withColumnRenamed("item_id", "cell")


def _k_means(assigned_df: DataFrame, num_clusters: Column) -> DataFrame:
    """Compute child centroids for each cell. Each iteration is a single aggregation over the points of all cells.

    Vectors are quantized so that sums are exact in any order and duplicates cannot produce coincident centroids.
    """
    points_df = assigned_df.select(
        "cell",
        quantize_direction(F.col("vector")).alias("vector"),
        num_clusters.alias("parts"),
    ).distinct()
    points_df = checkpoint(
        points_df.withColumn("query_id", F.xxhash64("cell", "vector"))
    )
    seeds_df = top_k_per_group(points_df, "cell", ["query_id"], FAN_OUT).filter(
        F.col("position") <= F.col("parts")
    )
    child_id = F.shiftleft(_cell_level("cell") + 1, _HASH_BITS) + F.pmod(
        "query_id", F.lit(1 << _HASH_BITS)
    )
    centroids_df = seeds_df.select(
        F.col("cell").alias("parent"), child_id.alias("item_id"), "vector"
    )
    for _ in range(_KMEANS_ITERATIONS):
        clustered_df = _assign_to_nearest_children(
            points_df, checkpoint(centroids_df), 1, keep=("parent",)
        )
        vector_sum = vector_to_array(
            Summarizer.sum(array_to_vector("vector")), "float32"
        ).alias("vector")
        centroids_df = clustered_df.groupBy(
            "parent", F.col("cell").alias("item_id")
        ).agg(vector_sum)
        centroids_df = centroids_df.filter(
            F.exists("vector", lambda component: component != 0)
        )
    return centroids_df
