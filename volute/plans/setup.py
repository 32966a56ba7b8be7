"""Initial load of delivered files into a queryable fleet."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from volute.audits.keys import count_table_rows
from volute.health.queries import failure_risk_prediction, high_risk_pumps
from volute.health.risk import assess_failure_risk
from volute.ingest.delivery import Delivery
from volute.ingest.loads import load_reports, load_table
from volute.operators.concurrency import run_concurrently
from volute.search.index import WordIndex
from volute.sources.fleet import Fleet, register_view
from volute.sources.schemas import ASSETS, CSV_TABLES, INCIDENTS, REPORTS, TELEMETRY
from volute.sources.tables import StoredTable
from volute.trends.queries import recent_telemetry


def set_up_fleet(
    spark: SparkSession,
    csv_dir: str,
    report_dir: str,
    output_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Load all six tables into ``output_dir``, index the reports, publish the views and return row counts.

    Each step overwrites the output of earlier runs, so an interrupted job can safely be rerun.
    """
    delivery = Delivery(spark, csv_dir)
    fleet = Fleet(spark, output_dir)

    def load_and_index_reports() -> None:
        load_reports(report_dir, fleet)
        WordIndex(spark, fleet.index_path).rebuild(fleet)

    load_tasks = [partial(load_table, delivery, fleet, table) for table in CSV_TABLES]
    run_concurrently(spark, [load_and_index_reports, *load_tasks])
    publish_views(fleet, as_of)
    return count_table_rows(
        {table.name: fleet.read(table) for table in (*CSV_TABLES, REPORTS)}
    )


def publish_views(fleet: Fleet, as_of: date | None = None) -> None:
    """Register the six tables and four analytical views for SQL queries in this session."""
    for table in CSV_TABLES:
        register_view(fleet.read(table), table.name)
    register_view(fleet.reports, REPORTS.name)

    # Each call registers its own view; high_risk_pumps also registers the health summary it depends on.
    high_risk_pumps(fleet.spark, fleet.folder, as_of)
    failure_risk_prediction(fleet.spark, fleet.folder)
    recent_telemetry(fleet.spark, fleet.folder)


def score_delivery(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load assets, incidents and telemetry into ``output_dir``, and write each pump's failure risk there."""
    delivery = Delivery(spark, csv_dir)
    fleet = Fleet(spark, output_dir)
    run_concurrently(
        spark,
        (
            partial(load_table, delivery, fleet, table)
            for table in (TELEMETRY, ASSETS, INCIDENTS)
        ),
    )
    risk_table = StoredTable(spark, f"{output_dir}/failure_risk")
    risk_table.replace(
        assess_failure_risk(fleet.assets, fleet.incidents, fleet.telemetry)
    )
    return risk_table.read()
