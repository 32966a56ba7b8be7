"""Keyword search with BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.text import terms
from volute.operators.joins import skew_aware_join
from volute.operators.ranking import score_desc_order, top_k_per_group
from volute.operators.sizes import repartition_by_row_count
from volute.search.index import WordIndex
from volute.sources.fleet import with_ids_from_name

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
MAX_RESULTS = 10
FILTER_COLUMNS = ("pump_id", "incident_id")
# Requests with up to this many terms in total are broadcast, and their terms are pushed down to the Parquet scan.
MAX_LISTED_TERMS = 5_000


def relevance_order() -> list[Column]:
    return score_desc_order("score", "file_name")


def create_request_df(
    spark: SparkSession, text: str, pump_id: str | None = None
) -> DataFrame:
    """Create a DataFrame containing a single search request."""
    values = {"query_text": text, "pump_id": pump_id, "incident_id": None}
    request = spark.range(1, numPartitions=1).toDF("request_id")
    return request.withColumns(
        {name: F.lit(value).cast("string") for name, value in values.items()}
    )


def score_requests(
    index: WordIndex, requests: DataFrame, filtered: bool = False
) -> DataFrame:
    """Compute the BM25 ``score`` of each request against every report containing a term of its ``query_text``.

    With ``filtered``, reports must match a request's ``pump_id`` and ``incident_id`` where those are
    non-null. Corpus statistics always cover all reports, so a filter never changes a score.
    """
    filter_cols = FILTER_COLUMNS if filtered else ()
    query_terms = requests.select(
        "request_id",
        *(F.col(name).alias(f"only_{name}") for name in filter_cols),
        F.explode(F.array_distinct(terms(F.col("query_text")))).alias("term"),
    )
    conditions = [
        F.col(f"only_{name}").isNull() | (F.col(f"only_{name}") == F.col(name))
        for name in filter_cols
    ]
    term_rows = query_terms.select("request_id", "term").take(MAX_LISTED_TERMS + 1)
    if len(term_rows) <= MAX_LISTED_TERMS:
        filtered_postings = postings = index.postings({row.term for row in term_rows})
        if filtered:
            broadcast_terms = F.broadcast(
                query_terms.withColumnRenamed("term", "asked")
            )
            filtered_postings = postings.join(
                broadcast_terms,
                [F.col("term") == F.col("asked"), *conditions],
                "left_semi",
            )
        # Partition postings by report so scores can be summed and pruned to the top k without another shuffle.
        max_score_rows = (
            len({row.request_id for row in term_rows}) * index.documents().count()
        )
        postings_by_report = repartition_by_row_count(
            filtered_postings, max_score_rows, "file_name"
        )
        matches = postings_by_report.join(
            F.broadcast(_with_idf(query_terms, postings, index)), "term"
        )
    else:
        matches = skew_aware_join(
            index.postings(),
            _with_idf(query_terms, index.postings(), index),
            "term",
            "inner",
        )
    for condition in conditions:
        matches = matches.filter(condition)

    saturation = K1 * (1 - B + B * F.col("doc_length") / F.col("mean_length"))
    term_score = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + saturation)
    return matches.groupBy("request_id", "file_name").agg(
        F.sum(term_score).alias("score")
    )


def score_text(index: WordIndex, text: str) -> DataFrame:
    """Compute the BM25 ``score`` of a single query against every report containing any of its terms."""
    return with_ids_from_name(
        score_requests(index, create_request_df(index.spark, text)).drop("request_id")
    )


def search(
    index: WordIndex, requests: DataFrame, k: int = MAX_RESULTS, filtered: bool = False
) -> DataFrame:
    """Return the top ``k`` reports for each request. Filters apply before top-k selection."""
    top_k = top_k_per_group(
        score_requests(index, requests, filtered), "request_id", relevance_order(), k
    )
    return with_ids_from_name(top_k).select(
        "request_id", "position", "file_name", *FILTER_COLUMNS, "score"
    )


def _with_idf(
    query_terms: DataFrame, postings: DataFrame, index: WordIndex
) -> DataFrame:
    """Add ``idf`` and the corpus ``mean_length`` to the query terms, dropping terms that have no postings."""
    stats_expr = F.struct(
        F.count("*").alias("size"), F.avg("doc_length").alias("mean_length")
    )
    corpus_stats = index.documents().agg(stats_expr).scalar()
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("holding"))
    idf = F.log(
        1 + (corpus_stats["size"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5)
    )
    return query_terms.join(doc_frequencies, "term").withColumns(
        {"idf": idf, "mean_length": corpus_stats["mean_length"]}
    )
