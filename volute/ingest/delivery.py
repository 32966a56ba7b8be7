"""Read and validate CSV deliveries. A delivery is a folder with a subfolder named after each target table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.ingest.records import STRICT, CsvFormat, read_records
from volute.operators.concurrency import run_concurrently
from volute.operators.joins import deduplicate_by_key
from volute.operators.projection import stack
from volute.sources import filesystem, folders
from volute.sources.schemas import CSV_TABLES, TableSchema
from volute.sources.tables import StoredTable

QUARANTINE_SCHEMA = "file_path string, line_number bigint, reason string, line string"


class Delivery:
    """The input files under ``folder``. Paths are relative to it, so they start with the table name."""

    def __init__(self, spark: SparkSession, folder: str):
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"There is no delivery at {folder}")
        self.spark = spark
        self.folder = folder

    def records(
        self,
        table: TableSchema,
        csv_format: CsvFormat = STRICT,
        arrivals: DataFrame | None = None,
    ) -> DataFrame:
        """Parse a table's files with ``read_records``. The result is empty if the table has no subfolder.

        If ``arrivals`` is given, each file gets the latest ``last_modified`` listed there for its
        ``file_path``, or null if there is no match.
        """
        files = folders.list_files(self.spark, self.folder, table.name)
        if arrivals is not None:
            modified_times = arrivals.select(
                F.col("file_path").alias("path"), "last_modified"
            )
            modified_times = modified_times.filter(
                F.col("path").startswith(f"{table.name}/")
            )
            files = files.join(
                deduplicate_by_key(modified_times, "path"), "path", "left"
            )
        return read_records(folders.read_lines(self.folder, files), table, csv_format)

    def inbox(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> folders.Inbox:
        """Return a streaming source for a table's incoming files."""
        return folders.Inbox(self.spark, self.folder, table.name, files_per_batch)


def select_bad_records(records: DataFrame) -> DataFrame:
    """Select the records to quarantine, with their file path, line number, rejection reason and raw line."""
    bad_records = records.filter(F.col("reason").isNotNull())
    return bad_records.select("file_path", "line_number", "reason", "line").hint(
        "rebalance"
    )


def build_file_inventory(
    spark: SparkSession, folders_by_area: Mapping[str, str]
) -> DataFrame:
    """List every file in the given folders with its ``area``, ``path`` and ``size_bytes``."""
    return stack(
        folders.list_files(spark, folder).select(
            F.lit(area).alias("area"), "path", "size_bytes"
        )
        for area, folder in folders_by_area.items()
    )


def validate(delivery: Delivery, quarantine: StoredTable) -> DataFrame:
    """Report whether a strict load would accept each file in a table subfolder, without loading any data.

    Overwrites ``quarantine`` with the bad records from all tables.
    """
    records = stack(
        run_concurrently(
            delivery.spark, (partial(delivery.records, table) for table in CSV_TABLES)
        )
    )
    quarantine.replace(select_bad_records(records))
    file_stats = records.groupBy("file_path").agg(
        F.count("*").alias("records"),
        F.count("reason").alias("bad_records"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_number"))).alias(
            "first_bad_line"
        ),
    )
    table_name = F.regexp_extract("path", "^([^/]+)/", 1)
    return (
        folders.list_files(delivery.spark, delivery.folder)
        .select(F.col("path").alias("file_path"), table_name.alias("table_name"))
        .filter(F.col("table_name").isin([table.name for table in CSV_TABLES]))
        .join(file_stats, "file_path", "left")
        .fillna(0, ["records", "bad_records"])
        .withColumn("accepted", F.col("bad_records") == 0)
    )
