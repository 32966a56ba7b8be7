"""Base class for starting and resuming streaming jobs and reading their results."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from volute.operators.projection import stack
from volute.sources.folders import Inbox


class StreamingJob(ABC):
    """Writes a stream to stored tables under ``path``, one micro-batch at a time.

    The checkpoint is stored under the same path so that it stays in sync with the tables. A restarted
    job resumes from its checkpoint, and replayed batches are idempotent. No job uses a watermark,
    because late readings must always be included.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self.path = path
        self.inbox: Inbox | None = None
        self._ledger = f"{path}/arrivals"

    def start(
        self, *sources: DataFrame | Inbox, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``; if omitted, stop when caught up.

        Multiple sources are unioned into one stream so that the tables keep a single writer. Resuming a job requires
        the same sources in the same order. One source may be an ``Inbox``, which emits one listing row per file.
        """
        self.initialise()
        self.inbox = next(
            (source for source in sources if isinstance(source, Inbox)), None
        )
        streams = [
            source.stream(self._ledger) if source is self.inbox else source
            for source in sources
        ]

        def apply_and_poll_inbox(batch: DataFrame, batch_id: int) -> None:
            if not batch.isEmpty():
                self.apply(batch, batch_id)
            if interval:
                self.inbox.note_arrivals(self._ledger)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stack(streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/_progress")
            .trigger(**trigger)
            .foreachBatch(apply_and_poll_inbox if self.inbox else self.apply)
            .start()
        )

    def catch_up(self, *sources: DataFrame | Inbox) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*sources).awaitTermination()
        return self.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def initialise(self) -> None:
        """Create the tables with their initial contents if they do not exist."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
