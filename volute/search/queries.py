"""Predefined search queries over the service reports in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from volute.health.risk import assess_risk_per_pump
from volute.search import answers, evidence, hybrid, keywords, meaning
from volute.search.keywords import MAX_RESULTS
from volute.search.learned import LearnedVectors
from volute.search.vector_index import VectorIndex
from volute.sources.fleet import REPORTING_DATE, Fleet
from volute.sources.scratch import new_scratch_path


def search_semantic(
    spark: SparkSession, data_dir: str, k: int = MAX_RESULTS
) -> DataFrame:
    """Return the most semantically similar reports for each saved search, applying its filters."""
    fleet = Fleet(spark, data_dir)
    return meaning.search(fleet.report_vectors, fleet.search_requests, k)


def search_semantic_from_text(
    spark: SparkSession,
    data_dir: str,
    k: int = MAX_RESULTS,
    model_dir: str | None = None,
    text: str | None = None,
    pump_id: str | None = None,
) -> DataFrame:
    """Run semantic search on the text of each saved search, or on one ``text`` optionally filtered by ``pump_id``.

    No precomputed embeddings are needed. A model in ``model_dir`` is reused; one is trained only if none exists.
    """
    fleet = Fleet(spark, data_dir)
    learned_vectors = LearnedVectors(
        spark, model_dir or new_scratch_path(spark, "text-model")
    )
    if not learned_vectors.embedder.table.exists():
        learned_vectors.train(fleet)
    elif not learned_vectors.is_current(fleet):
        learned_vectors.embed(fleet)
    return learned_vectors.search(
        (
            fleet.search_requests
            if text is None
            else keywords.create_request_df(spark, text, pump_id)
        ),
        k,
    )


def search_semantic_approx(
    spark: SparkSession, data_dir: str, k: int = MAX_RESULTS
) -> DataFrame:
    """Run approximate semantic search using the vector index, which may miss a few of the nearest reports."""
    fleet = Fleet(spark, data_dir)
    return VectorIndex.of(fleet).search(fleet.search_requests, k)


def similar_reports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the most similar reports for each report, whether earlier or later."""
    return meaning.find_similar_reports(Fleet(spark, data_dir).report_vectors, k)
