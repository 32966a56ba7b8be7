"""Semantic search for text queries, using embeddings trained on the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.models.embeddings import TextEmbedder
from volute.search import meaning
from volute.search.keywords import FILTER_COLUMNS, MAX_RESULTS
from volute.sources.fleet import Fleet
from volute.sources.schemas import REPORT_VECTORS
from volute.sources.scratch import checkpoint


class LearnedVectors:
    """A text embedding model and the report embeddings it produces, stored under ``path``.

    Embeddings are written to ``report_vectors``. If ``path`` is a fleet's folder, all its semantic searches use them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.embedder = TextEmbedder(spark, f"{path}/word_vectors")
        self.table = Fleet(spark, path).stored(
            REPORT_VECTORS.extended(**dict.fromkeys(FILTER_COLUMNS, "string"))
        )

    def is_current(self, fleet: Fleet) -> bool:
        """Return whether the embeddings are up to date with the fleet's reports and the stored model."""
        return self.table.exists() and self.table.origin() == self._sources(fleet)

    def train(self, fleet: Fleet) -> "LearnedVectors":
        """Train a model on the fleet's reports, replacing any existing one, and embed the reports."""
        self.embedder.train(fleet.reports)
        return self.embed(fleet)

    def embed(self, fleet: Fleet) -> "LearnedVectors":
        """Embed the fleet's reports with the stored model, overwriting the existing embeddings."""
        source_state = self._sources(fleet)
        self.table.replace(
            fleet.reports.withColumn(
                "embedding", self.embedder.embedding(F.col("content"))
            )
        )
        self.table.set_origin(source_state)
        return self

    def search(self, requests: DataFrame, k: int = MAX_RESULTS) -> DataFrame:
        """Return the ``k`` reports most similar to each request's ``query_text`` among those matching its filters."""
        embedded = checkpoint(
            requests.withColumn(
                "embedding", self.embedder.embedding(F.col("query_text"))
            )
        )
        return meaning.rank_by_similarity(
            meaning.search(self.table.read(), embedded, k), k
        )

    def _sources(self, fleet: Fleet) -> str:
        return f"reports {fleet.reports_state()}, model {self.embedder.table.state()}"
