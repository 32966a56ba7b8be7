"""Semantic search over tables of ``embedding`` vectors. Invalid vectors, such as zero vectors, are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.vectors import (
    DIMENSIONS,
    dot,
    quantize_direction,
    is_valid_vector,
    norm,
)
from volute.operators.cells import find_approximate_neighbours
from volute.operators.joins import skew_aware_join
from volute.operators.nearest import nearest
from volute.operators.projection import evaluate_once
from volute.operators.ranking import score_desc_order, top_k_per_group
from volute.search.keywords import FILTER_COLUMNS, MAX_RESULTS
from volute.sources.fleet import with_ids_from_name
from volute.sources.scratch import checkpoint


def filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows with a valid ``embedding`` and rename that column to ``vector``."""
    return df.filter(is_valid_vector(F.col("embedding"), dimensions)).withColumnRenamed(
        "embedding", "vector"
    )


def as_hits(neighbours: DataFrame) -> DataFrame:
    """Convert the output of ``nearest`` to search hits keyed by ``request_id`` and ``file_name``."""
    hits = neighbours.select("query_id", "position", "item_id", "similarity")
    return hits.toDF("request_id", "position", "file_name", "similarity")


def rank_by_similarity(hits: DataFrame, k: int) -> DataFrame:
    """Rank each request's hits by unrounded similarity and keep the top ``k``."""
    return top_k_per_group(hits, "request_id", [F.desc("similarity"), "file_name"], k)


def search(
    vectors: DataFrame,
    requests: DataFrame,
    k: int = MAX_RESULTS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the exact ``k`` nearest reports for each request among those matching its filters."""
    return as_hits(nearest(*_assign_scopes(vectors, requests, dimensions), k, "scope"))


def scores(
    vectors: DataFrame, requests: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute each request's cosine ``score`` against every report matching its filters, for count-based ranking."""
    queries, items = (
        evaluate_once(df, length=norm("vector", dimensions))
        for df in _assign_scopes(vectors, requests, dimensions)
    )
    query_vectors = queries.selectExpr(
        "scope", "query_id AS request_id", "vector AS wanted", "length AS wanted_length"
    )
    cosine = dot("vector", "wanted", dimensions) / (
        F.col("length") * F.col("wanted_length")
    )
    pairs = skew_aware_join(items, query_vectors, "scope", "inner")
    return pairs.select(
        "request_id", F.col("item_id").alias("file_name"), cosine.alias("score")
    )


def _assign_scopes(
    vectors: DataFrame, requests: DataFrame, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``scope`` join key to requests and reports that encodes the filter: none, pump, incident or both."""
    queries = filter_valid_embeddings(requests, dimensions).withColumnRenamed(
        "request_id", "query_id"
    )
    items = with_ids_from_name(
        filter_valid_embeddings(vectors, dimensions)
    ).withColumnRenamed("file_name", "item_id")

    def build_scope(*names: str) -> Column:
        return F.to_json(
            F.array(
                *(
                    F.col(name) if name in names else F.lit(None).cast("string")
                    for name in FILTER_COLUMNS
                )
            )
        )

    item_scopes = F.array_distinct(
        F.array(
            build_scope(),
            *map(build_scope, FILTER_COLUMNS),
            build_scope(*FILTER_COLUMNS)
        )
    )
    return queries.withColumn("scope", build_scope(*FILTER_COLUMNS)), items.withColumn(
        "scope", F.explode(item_scopes)
    )


def find_similar_reports(
    vectors: DataFrame, k: int = 5, dimensions: int = DIMENSIONS, **ann_options: int
) -> DataFrame:
    """Find each report's approximate ``k`` nearest neighbours, with their exact cosine similarity.

    Vectors are quantized and deduplicated before the search, so any number of duplicate reports
    costs the same as one. ``ann_options`` are passed to ``find_approximate_neighbours``.
    """
    with_norms = evaluate_once(
        filter_valid_embeddings(vectors, dimensions), length=norm("vector", dimensions)
    )
    quantized = with_norms.withColumn("grid", quantize_direction(F.col("vector")))
    reports = checkpoint(quantized.withColumn("query_id", F.xxhash64("grid")))
    points = reports.select("query_id", "grid").distinct().toDF("query_id", "vector")

    # Use k + 1 throughout because a report may match itself.
    neighbour_cols = ["similar_file", "other_vector", "other_length"]
    representatives = top_k_per_group(reports, "query_id", ["file_name"], k + 1)
    representatives = representatives.select(
        "query_id", "file_name", "vector", "length"
    ).toDF("item_id", *neighbour_cols)
    neighbours = skew_aware_join(
        find_approximate_neighbours(points, k + 1, **ann_options),
        representatives,
        "item_id",
        "inner",
    )
    candidates = top_k_per_group(
        neighbours, "query_id", score_desc_order("similarity", "similar_file"), k + 1
    )

    cosine = dot("vector", "other_vector", dimensions) / (
        F.col("length") * F.col("other_length")
    )
    pairs = (
        skew_aware_join(
            reports, candidates.select("query_id", *neighbour_cols), "query_id", "inner"
        )
        .filter(F.col("file_name") != F.col("similar_file"))
        .select("file_name", "similar_file", cosine.alias("similarity"))
    )
    top_k = top_k_per_group(
        pairs, "file_name", [F.desc("similarity"), "similar_file"], k
    )
    return top_k.select("file_name", "position", "similar_file", "similarity")
