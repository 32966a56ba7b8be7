"""Access to a fleet's tables, stored under a single folder."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.text import extract_incident_id, extract_pump_id
from volute.operators.sizes import repartition_if_small
from volute.sources import filesystem, schemas
from volute.sources.schemas import TableSchema
from volute.sources.tables import StoredTable

# Default as-of date for the predefined queries.
REPORTING_DATE = date(2024, 11, 15)


def with_ids_from_name(df: DataFrame) -> DataFrame:
    """Add the first ``pump_id`` and ``incident_id`` found in each report's ``file_name``."""
    file_name = F.col("file_name")
    return df.withColumns(
        {
            "pump_id": extract_pump_id(file_name),
            "incident_id": extract_incident_id(file_name),
        }
    )


def filter_by_pump(df: DataFrame, pump_id: str | None) -> DataFrame:
    """Filter to the given pump, or to all rows with a non-null ``pump_id`` if ``None`` is passed."""
    return df.filter(
        F.col("pump_id").isNotNull() if pump_id is None else F.col("pump_id") == pump_id
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as the session's temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


class Fleet:
    """Loads each fleet table lazily, always with its declared schema.

    A table is either one that this library's jobs stored at ``folder/NAME``, or a plain Parquet
    export at ``folder/NAME.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.index_path = f"{folder}/report_index"
        self.vector_index_path = f"{folder}/vector_index"

    def stored(self, table: TableSchema) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{table.name}", table.ddl, table.key, table.time
        )

    def read(self, table: TableSchema) -> DataFrame:
        stored = self.stored(table)
        if stored.exists():
            # A row with null content is a tombstone for a deleted report.
            return (
                stored.read().dropna(subset="content")
                if table is schemas.REPORTS
                else stored.read()
            )
        export_path = filesystem.escape_glob(f"{self.folder}/{table.name}.parquet")
        return self.spark.read.schema(table.ddl).parquet(export_path)

    def state_of(self, *tables: TableSchema) -> str | None:
        """Return a change-detection fingerprint for the first of ``tables`` that exists, or None if none does."""
        for table in tables:
            if self.stored(table).exists():
                return self.stored(table).state()
            if fingerprint := filesystem.get_file_fingerprint(
                self.spark, f"{self.folder}/{table.name}.parquet"
            ):
                return fingerprint
        return None

    def reports_state(self) -> str | None:
        return self.state_of(schemas.REPORTS, schemas.REPORT_FILES)

    @cached_property
    def telemetry(self) -> DataFrame:
        return self.read(schemas.TELEMETRY)

    def telemetry_covering(self, lookback: timedelta) -> DataFrame:
        """Return at least the readings within ``lookback`` of the latest one. Stored tables prune older days."""
        stored = self.stored(schemas.TELEMETRY)
        return (
            stored.read_last_days(lookback.days + 1)
            if stored.exists()
            else self.telemetry
        )

    @cached_property
    def assets(self) -> DataFrame:
        return self.read(schemas.ASSETS)

    @cached_property
    def incidents(self) -> DataFrame:
        return self.read(schemas.INCIDENTS)

    @cached_property
    def fault_codes(self) -> DataFrame:
        return self.read(schemas.FAULT_CODES)

    @cached_property
    def faults(self) -> DataFrame:
        return self.read(schemas.FAULTS)

    @cached_property
    def report_texts(self) -> DataFrame:
        """``(file_name, content)`` from the stored reports table, falling back to the report files export."""
        table = (
            schemas.REPORTS
            if self.stored(schemas.REPORTS).exists()
            else schemas.REPORT_FILES
        )
        return self.read(table).select("file_name", "content")

    @cached_property
    def reports(self) -> DataFrame:
        """Reports with the ids parsed from their file names, repartitioned for expensive text processing."""
        if self.stored(schemas.REPORTS).exists():
            return repartition_if_small(self.read(schemas.REPORTS))
        return with_ids_from_name(repartition_if_small(self.report_texts))

    @cached_property
    def report_vectors(self) -> DataFrame:
        return self.read(schemas.REPORT_VECTORS)

    @cached_property
    def search_requests(self) -> DataFrame:
        return self.read(schemas.SEARCH_REQUESTS)
