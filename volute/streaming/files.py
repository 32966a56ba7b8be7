"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame

from volute.ingest.delivery import select_bad_records
from volute.ingest.loads import select_accepted_rows, quarantine, get_table_with_lineage
from volute.ingest.records import STRICT, CsvFormat, read_records
from volute.operators.concurrency import run_concurrently
from volute.sources import folders
from volute.sources.fleet import Fleet
from volute.sources.schemas import TableSchema
from volute.streaming.job import StreamingJob


class CsvIngest(StreamingJob):
    """Appends each file from ``Delivery.inbox`` to a table exactly once.

    Bad records are quarantined and never fail the stream.
    """

    def __init__(
        self, fleet: Fleet, schema: TableSchema, csv_format: CsvFormat = STRICT
    ):
        self.schema = schema
        self.csv_format = csv_format
        self.table = get_table_with_lineage(fleet, schema)
        self.quarantine = quarantine(fleet, schema)
        super().__init__(self.table.path)

    def initialise(self) -> None:
        self.table.create_if_missing()
        self.quarantine.create_if_missing()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = read_records(
            folders.read_lines(self.inbox.folder, batch), self.schema, self.csv_format
        )
        writes = [
            lambda: self.quarantine.append(select_bad_records(records), batch_id),
            lambda: self.table.append(
                select_accepted_rows(records, self.schema), batch_id
            ),
        ]
        run_concurrently(batch.sparkSession, writes)

    def read(self) -> DataFrame:
        return self.table.read()
