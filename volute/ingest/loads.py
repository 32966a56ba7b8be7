"""Idempotent full loads and upserts for stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.ingest.delivery import QUARANTINE_SCHEMA, Delivery, select_bad_records
from volute.ingest.records import STRICT, CsvFormat
from volute.operators.concurrency import run_concurrently
from volute.operators.joins import with_match_flag
from volute.operators.ranking import top_k_per_group
from volute.sources import folders
from volute.sources.changes import get_effective_changes
from volute.sources.fleet import Fleet, with_ids_from_name
from volute.sources.schemas import REPORTS, TableSchema
from volute.sources.scratch import checkpoint
from volute.sources.tables import StoredTable


class LoadResult(NamedTuple):
    """The rows written and the records quarantined by a load or merge."""

    rows: DataFrame
    refused: DataFrame


def get_table_with_lineage(fleet: Fleet, table: TableSchema) -> StoredTable:
    """Return the stored table with the ``source_file`` and ``source_line`` lineage columns."""
    return fleet.stored(table.extended(source_file="string", source_line="bigint"))


def quarantine(fleet: Fleet, table: TableSchema) -> StoredTable:
    """Return the quarantine table that stores a table's rejected records for inspection."""
    return StoredTable(
        fleet.spark,
        f"{fleet.folder}/quarantine/{table.name}",
        QUARANTINE_SCHEMA,
        ["file_path"],
    )


def _select_with_lineage(records: DataFrame, table: TableSchema) -> DataFrame:
    lineage_cols = [
        F.col("file_path").alias("source_file"),
        F.col("line_number").alias("source_line"),
    ]
    return records.select(*table.columns, *lineage_cols)


def select_accepted_rows(records: DataFrame, table: TableSchema) -> DataFrame:
    """Select accepted records in the ``get_table_with_lineage`` schema, rebalanced to avoid small output files."""
    rows = _select_with_lineage(records.filter("accepted"), table)
    if table.time is None:
        return rows.hint("rebalance")
    return (
        rows.withColumn("day", F.col(table.time).cast("date"))
        .hint("rebalance", "day")
        .drop("day")
    )


def load_table(
    delivery: Delivery, fleet: Fleet, table: TableSchema, csv_format: CsvFormat = STRICT
) -> LoadResult:
    """Overwrite a table with the delivery's accepted records, and its quarantine with the invalid ones.

    In the strict format, one invalid record excludes its entire file. Key constraints are not enforced.
    """
    records = delivery.records(table, csv_format)
    rows = select_accepted_rows(records, table)
    rejected = select_bad_records(records)
    writes = [
        lambda: quarantine(fleet, table).replace(rejected),
        lambda: get_table_with_lineage(fleet, table).replace(rows),
    ]
    run_concurrently(fleet.spark, writes)
    return LoadResult(rows, rejected)


def load_reports(folder: str, fleet: Fleet) -> None:
    """Overwrite the report table with the text files under ``folder``, adding the ids parsed from their paths."""
    reports = with_ids_from_name(
        folders.read_documents(folder, folders.list_files(fleet.spark, folder))
    )
    fleet.stored(REPORTS).replace(reports.hint("rebalance"))


def apply_report_changes(changes: DataFrame, fleet: Fleet) -> DataFrame:
    """Apply inserts, updates and deletes to the report table, and return the changes that took effect.

    A delete leaves a hidden tombstone row with no content, so an older change cannot restore the report.
    """
    table = fleet.stored(REPORTS.extended(change_id="bigint"))
    effective_changes = checkpoint(get_effective_changes(changes, table.read()))
    table.upsert(with_ids_from_name(effective_changes))
    return effective_changes


def merge_table(
    delivery: Delivery,
    fleet: Fleet,
    table: TableSchema,
    arrivals: DataFrame | None = None,
) -> LoadResult:
    """Upsert a delivery into a stored table by the table's key.

    Records are deduplicated by key, keeping the one from the newest file and breaking ties by last path
    and line. Records with a null key column are ignored. Stored rows missing from the delivery are not deleted.
    If copying has reset file modification times, ``arrivals`` can supply ``last_modified`` for each ``file_path``.
    """
    records = delivery.records(table, arrivals=arrivals)
    candidates = records.filter("accepted").dropna(subset=table.key)
    newest_first = [F.desc("last_modified"), F.desc("file_path"), F.desc("line_number")]
    # The deduplication shuffle also compacts the output into large files.
    rows = _select_with_lineage(
        top_k_per_group(candidates, list(table.key), newest_first, 1), table
    )
    rejected = select_bad_records(records)
    writes = [
        lambda: quarantine(fleet, table).upsert(rejected),
        lambda: get_table_with_lineage(fleet, table).upsert(rows),
    ]
    run_concurrently(fleet.spark, writes)
    return LoadResult(rows, rejected)


def with_merge_outcome(
    after: DataFrame, before: DataFrame, merged: DataFrame, table: TableSchema
) -> DataFrame:
    """Label each row of a table after a merge as ``KEPT``, ``UPDATED`` or ``INSERTED``."""
    flagged = with_match_flag(
        with_match_flag(after, "merged", merged, *table.key),
        "known",
        before,
        *table.key,
    )
    outcome = (
        F.when(~F.col("merged"), "KEPT")
        .when(F.col("known"), "UPDATED")
        .otherwise("INSERTED")
    )
    return flagged.select(*after.columns, outcome.alias("outcome"))
