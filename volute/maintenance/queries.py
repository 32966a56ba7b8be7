"""Predefined failure analysis and maintenance planning queries for the fleet in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.health.risk import filter_incidents_by_impact, assess_risk_per_pump
from volute.maintenance import incidents, planning, reliability
from volute.sources.fleet import REPORTING_DATE, Fleet, filter_by_pump


def pump_incidents(
    spark: SparkSession, data_dir: str, pump_id: str | None = None
) -> DataFrame:
    """Return incidents with their reports, ordered by pump and date, optionally for a single pump."""
    fleet = Fleet(spark, data_dir)
    incidents_with_reports = incidents.join_reports(
        filter_by_pump(fleet.incidents, pump_id), fleet.reports
    )
    return incidents_with_reports.orderBy(
        "pump_id", F.asc_nulls_last("incident_date"), "incident_id", "file_name"
    )


def faults_before_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with a summary of its pump's preceding faults."""
    fleet = Fleet(spark, data_dir)
    return incidents.summarize_preceding_faults(fleet.incidents, fleet.faults)


def fault_code_precursors(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Rank fault codes by lift to separate incident precursors from noise."""
    fleet = Fleet(spark, data_dir)
    return incidents.compute_precursor_stats(
        fleet.incidents, fleet.faults, days
    ).orderBy(F.desc("lift"), "fault_code")


def unreported_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with high or critical patient impact that have no service report."""
    fleet = Fleet(spark, data_dir)
    return incidents.find_incidents_without_reports(
        filter_incidents_by_impact(fleet.incidents).distinct(), fleet.reports
    )


def telemetry_around_incidents(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare telemetry before and after each incident to show warning signs and whether the repair helped."""
    fleet = Fleet(spark, data_dir)
    return incidents.average_readings_around_incidents(
        fleet.incidents, fleet.telemetry, days
    )


def failure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into failure cascades based on the incidents cited in their reports."""
    fleet = Fleet(spark, data_dir)
    return incidents.find_cascades(fleet.incidents, fleet.reports)


def maintenance_history(
    spark: SparkSession, data_dir: str, pump_id: str | None = None
) -> DataFrame:
    """Summarize incident and service history per pump, optionally for a single pump."""
    fleet = Fleet(spark, data_dir)
    return planning.summarize_pump_history(
        *(
            filter_by_pump(table, pump_id)
            for table in (fleet.assets, fleet.incidents, fleet.reports)
        )
    )


def pump_dossier(
    spark: SparkSession, data_dir: str, pump_id: str | None = None
) -> DataFrame:
    """Return a combined timeline of readings and service reports, optionally for a single pump."""
    fleet = Fleet(spark, data_dir)
    return planning.build_timeline(
        filter_by_pump(fleet.telemetry, pump_id), filter_by_pump(fleet.reports, pump_id)
    )


def maintenance_priorities(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pumps to service this month, ranked by risk and scheduled maintenance date."""
    fleet = Fleet(spark, data_dir)
    risks = assess_risk_per_pump(fleet.assets, fleet.incidents, fleet.telemetry)
    return planning.rank_service_priorities(risks, fleet.reports, as_of, k)


def expiring_warranties(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, days: int = 90
) -> DataFrame:
    """Return at-risk pumps whose warranty expires within ``days``, earliest expiry first."""
    fleet = Fleet(spark, data_dir)
    risks = assess_risk_per_pump(fleet.assets, fleet.incidents, fleet.telemetry)
    return planning.find_expiring_warranties(risks, fleet.assets, as_of, days).orderBy(
        "warranty_expiry_date", "pump_id"
    )


def vibration_with_reports(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "bearing",
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return high-vibration pumps with recent reports that mention ``phrase`` ("bearing" by default)."""
    fleet = Fleet(spark, data_dir)
    return planning.find_vibrating_pumps_with_reports(
        fleet.assets, fleet.telemetry, fleet.reports, phrase, as_of
    )


def parts_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spare parts usage per model for inventory planning."""
    fleet = Fleet(spark, data_dir)
    return planning.summarize_parts_usage(fleet.reports, fleet.assets)


def overdue_maintenance(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return late or missed scheduled services, with incident counts for each overdue period."""
    fleet = Fleet(spark, data_dir)
    return reliability.find_overdue_visits(fleet.reports, fleet.incidents, as_of)


def reliability_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's survival curve for the number of days between incidents."""
    fleet = Fleet(spark, data_dir)
    return reliability.compute_survival_curves(fleet.incidents, fleet.assets)
