"""Incremental refresh of an existing fleet from a new delivery."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.health.risk import assess_risk_per_pump
from volute.health.summary import with_fault_totals
from volute.ingest.delivery import Delivery
from volute.ingest.loads import apply_report_changes, merge_table
from volute.operators.concurrency import run_concurrently
from volute.plans.setup import publish_views
from volute.search.index import WordIndex
from volute.sources.fleet import Fleet
from volute.sources.schemas import CSV_TABLES, REPORTS


def refresh_fleet(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    report_changes: DataFrame,
    as_of: date | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Merge a delivery and report changes into the fleet in ``data_dir``, and return each pump's old and new risk.

    Also updates the search index and views. Every step is idempotent, so an interrupted job can safely be
    rerun. See ``merge_table`` for ``arrivals``.
    """
    fleet = Fleet(spark, data_dir)
    delivery = Delivery(spark, csv_dir)
    if missing := [
        table.name
        for table in (*CSV_TABLES, REPORTS)
        if not fleet.stored(table).exists()
    ]:
        raise FileNotFoundError(
            f"The fleet at {data_dir} has not been set up: it lacks {missing}"
        )
    previous_risks = assess_risk_per_pump(
        fleet.assets, fleet.incidents, fleet.telemetry
    ).selectExpr(
        "pump_id",
        "failure_risk_score AS previous_score",
        "risk_category AS previous_category",
    )
    merge_tasks = [
        partial(merge_table, delivery, fleet, table, arrivals) for table in CSV_TABLES
    ]
    run_concurrently(
        spark, [partial(_refresh_reports, fleet, report_changes), *merge_tasks]
    )

    refreshed = Fleet(spark, data_dir)
    publish_views(refreshed, as_of)
    risks = with_fault_totals(
        assess_risk_per_pump(
            refreshed.assets, refreshed.incidents, refreshed.telemetry
        ),
        refreshed.faults,
    )
    report_counts = (
        refreshed.read(REPORTS)
        .groupBy("pump_id")
        .agg(F.count("*").alias("report_count"))
    )
    return (
        risks.join(previous_risks, "pump_id", "left")
        .join(report_counts, "pump_id", "left")
        .select(
            *previous_risks.columns,
            "failure_risk_score",
            "risk_category",
            "recommended_action",
            "avg_vibration",
            "total_incidents",
            "total_faults",
            F.coalesce("report_count", F.lit(0)).alias("report_count"),
        )
    )


def _refresh_reports(fleet: Fleet, changes: DataFrame) -> None:
    """Apply report changes, then update the index incrementally if it was current, or rebuild it otherwise."""
    index = WordIndex(fleet.spark, fleet.index_path)
    was_current = index.is_current(fleet)
    resolved_changes = apply_report_changes(changes, fleet)
    if was_current:
        index.put(resolved_changes)
        index.mark_current(fleet)
    else:
        index.rebuild(fleet)
