"""Streaming updates to the search indexes, which remain searchable between micro-batches.

Updates are idempotent, so several jobs can also write to the same index sequentially. Each job then needs a
unique ``name``, which determines its checkpoint location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.projection import stack
from volute.search.index import WordIndex
from volute.search.vector_index import VectorIndex
from volute.sources import folders
from volute.sources.scratch import checkpoint
from volute.streaming.job import StreamingJob


class WordIndexUpdater(StreamingJob):
    """Updates a word index from an ``Inbox`` of report files, a stream of report changes, or both."""

    def __init__(self, index: WordIndex, name: str = "upkeep"):
        super().__init__(f"{index.path}/{name}")
        self.index = index

    def initialise(self) -> None:
        self.index.create_if_missing()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.inbox:
            self.index.apply_changes(batch)
            return
        # Resolve changes by file name before reading the files, so their contents are never sorted or shuffled.
        is_file = F.col("path").isNotNull()
        changes = stack(
            [
                batch.filter(is_file).withColumn("file_name", F.col("path")),
                batch.filter(~is_file),
            ]
        )
        resolved = self.index.decide(changes, path="string")
        docs = checkpoint(
            folders.read_documents(self.inbox.folder, resolved.filter(is_file))
        )
        new_docs = docs.coalesce(
            batch.sparkSession.sparkContext.defaultParallelism
        ).withColumn("removed", F.lit(False))
        self.index.put(stack([new_docs, resolved.filter(~is_file).drop("path")]))

    def read(self) -> DataFrame:
        return self.index.postings()


class VectorIndexUpdater(StreamingJob):
    """Updates a vector index from a stream of report vectors, a stream of report changes, or both."""

    def __init__(self, index: VectorIndex, name: str = "upkeep"):
        super().__init__(f"{index.path}/{name}")
        self.index = index

    def initialise(self) -> None:
        self.index.create_if_missing()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if "change_id" in batch.columns:
            self.index.apply_changes(batch.filter(F.col("change_id").isNotNull()))
        if "embedding" in batch.columns:
            self.index.put(batch)

    def read(self) -> DataFrame:
        return self.index.vectors()
