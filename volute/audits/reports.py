"""Validate service reports against the asset table and the incident log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.health.summary import get_unique_pumps
from volute.operators.joins import skew_aware_join, with_match_flag
from volute.reports import layout
from volute.reports.extraction import with_fields


def find_grounding_problems(
    reports: DataFrame, assets: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return one row per problem that would cause a search by pump or incident to miss or misattribute a report."""
    stated_pump = layout.field(layout.normalize_report_text(), "Pump ID").alias(
        "stated_pump"
    )
    df = reports.select("file_name", "pump_id", "incident_id", stated_pump)
    df = with_match_flag(df, "pump_listed", assets, "pump_id")
    df = with_match_flag(df, "incident_logged", incidents, "incident_id")
    df = with_match_flag(df, "logged_for_pump", incidents, "incident_id", "pump_id")

    has_pump_id = F.col("pump_id").isNotNull()
    has_incident_id = F.col("incident_id").isNotNull()
    conditions = {
        "NO_PUMP": ~has_pump_id,
        "UNKNOWN_PUMP": has_pump_id & ~F.col("pump_listed"),
        "UNKNOWN_INCIDENT": has_incident_id & ~F.col("incident_logged"),
        "OTHER_PUMP": has_pump_id
        & F.col("incident_logged")
        & ~F.col("logged_for_pump"),
        "HEADER_DIFFERS": F.col("stated_pump") != F.col("pump_id"),
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, problem) for problem, condition in conditions.items())
        )
    )
    return df.select(
        "file_name", F.explode(problems).alias("problem"), "pump_id", "incident_id"
    )


def find_warranty_conflicts(reports: DataFrame, assets: DataFrame) -> DataFrame:
    """Return reports whose stated warranty status conflicts with the asset table as of the service date."""
    report_fields = with_fields(reports, "service_date", "warranty_status")
    report_fields = report_fields.withColumnRenamed("warranty_status", "stated_status")
    is_under_warranty = F.col("service_date") <= F.col("warranty_expiry_date")
    actual_status = F.when(is_under_warranty, layout.UNDER_WARRANTY).when(
        ~is_under_warranty, layout.OUT_OF_WARRANTY
    )
    return (
        skew_aware_join(
            report_fields,
            get_unique_pumps(assets, "warranty_expiry_date"),
            "pump_id",
            "inner",
        )
        .select(
            "file_name",
            "pump_id",
            "service_date",
            "warranty_expiry_date",
            "stated_status",
        )
        .withColumn("actual_status", actual_status)
        .filter(F.col("stated_status") != F.col("actual_status"))
    )
