"""Built-in audit queries for the fleet tables in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.audits import keys, reports
from volute.operators.concurrency import run_concurrently
from volute.operators.projection import stack
from volute.sources.fleet import Fleet
from volute.sources.schemas import CSV_TABLES, REPORTS


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the six tables, to confirm that a load is complete."""
    fleet = Fleet(spark, data_dir)
    tables = {table.name: fleet.read(table) for table in CSV_TABLES}
    return keys.count_table_rows({**tables, REPORTS.name: fleet.report_texts})


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged pump IDs and fault codes that are missing from the asset or fault code table."""
    fleet = Fleet(spark, data_dir)
    relationships = {
        "TELEMETRY_TO_PUMP": (fleet.telemetry, fleet.assets, "pump_id"),
        "INCIDENT_TO_PUMP": (fleet.incidents, fleet.assets, "pump_id"),
        "FAULT_TO_PUMP": (fleet.faults, fleet.assets, "pump_id"),
        "FAULT_TO_CODE": (fleet.faults, fleet.fault_codes, "fault_code"),
    }
    return stack(
        keys.find_orphan_keys(*relationship).select(
            F.lit(name).alias("relationship"), "*"
        )
        for name, relationship in relationships.items()
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null primary keys, distinguishing exact duplicates from conflicting rows."""
    fleet = Fleet(spark, data_dir)
    return stack(
        run_concurrently(
            spark,
            [
                partial(keys.broken_keys, fleet.read(table), table)
                for table in CSV_TABLES
            ],
        )
    )


def report_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose file name has no pump ID, or references an unknown or mismatched pump or incident."""
    fleet = Fleet(spark, data_dir)
    return reports.find_grounding_problems(fleet.reports, fleet.assets, fleet.incidents)


def warranty_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repairs that were reported as under warranty when they were not, or vice versa."""
    fleet = Fleet(spark, data_dir)
    return reports.find_warranty_conflicts(fleet.reports, fleet.assets)
