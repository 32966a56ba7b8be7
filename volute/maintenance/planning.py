"""Pump maintenance history and service planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.text import has_phrase
from volute.functions.times import date_or_today
from volute.health.risk import filter_actionable
from volute.health.rules import STANDARD_POLICY, RiskPolicy
from volute.health.summary import (
    get_unique_pumps,
    compute_sensor_means,
    with_warranty_days,
)
from volute.operators.joins import skew_aware_join
from volute.operators.projection import stack
from volute.operators.ranking import top_k, with_rank
from volute.reports.extraction import extract_part_lines, extract_parts, with_fields
from volute.sources.schemas import SENSORS
from volute.sources.scratch import checkpoint


def summarize_pump_history(
    assets: DataFrame, incidents: DataFrame, reports: DataFrame
) -> DataFrame:
    """Summarize incidents, mean time between incidents, reports, labour and parts for each pump in ``assets``."""
    # Consecutive gaps sum to the total date range, so their mean can be computed without sorting.
    mean_gap = F.datediff(F.max("day"), F.min("day")) / (F.count("day") - 1)
    incident_stats = (
        incidents.filter(F.col("incident_id").isNotNull())
        .groupBy("pump_id", "incident_id")
        .agg(F.min("incident_date").alias("day"))
        .groupBy("pump_id")
        .agg(
            F.count("*").alias("incident_count"),
            F.min("day").alias("first_incident_date"),
            F.max("day").alias("last_incident_date"),
            F.when(F.count("day") > 1, mean_gap).alias("mean_days_between"),
        )
    )
    service_stats = (
        with_fields(reports, "service_hours")
        .groupBy("pump_id")
        .agg(
            F.count("*").alias("report_count"),
            F.sum("service_hours").alias("service_hours"),
            F.sum(F.array_size(extract_part_lines())).alias("parts_replaced"),
        )
    )
    joined = (
        get_unique_pumps(assets)
        .join(incident_stats, "pump_id", "left")
        .join(service_stats, "pump_id", "left")
    )
    return joined.fillna(
        0, ["incident_count", "report_count", "service_hours", "parts_replaced"]
    )


def build_timeline(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    """Union readings and reports, giving each entry a chronological ``position`` within its pump.

    Reports are timestamped at the start of their service date. Entries without a timestamp get a null position.
    """
    readings = telemetry.withColumnRenamed("reading_ts", "entry_ts").withColumn(
        "entry_type", F.lit("READING")
    )
    visits = with_fields(reports, "service_date", "service_type").select(
        "pump_id",
        F.col("service_date").cast("timestamp_ntz").alias("entry_ts"),
        F.lit("REPORT").alias("entry_type"),
        "file_name",
        "service_type",
    )
    entries = stack([readings, checkpoint(visits)]).filter(F.col("pump_id").isNotNull())
    return with_rank(entries, "position", "entry_ts", within="pump_id").select(
        "pump_id",
        "entry_ts",
        F.when(F.col("entry_ts").isNotNull(), F.col("position")).alias("position"),
        "entry_type",
        *SENSORS.values(),
        "file_name",
        "service_type",
    )


def rank_service_priorities(
    risks: DataFrame, reports: DataFrame, as_of: date | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pumps to service, ranked by risk score, then by the due date in their latest report."""
    as_of_date = date_or_today(as_of)
    latest_reports = (
        with_fields(reports, "service_date", "next_maintenance")
        .filter(F.col("service_date") <= as_of_date)
        .groupBy("pump_id")
        .agg(
            F.max(F.struct("service_date", "file_name", "next_maintenance")).alias(
                "report"
            )
        )
    )
    due_date = F.col("report.next_maintenance")
    candidates = (
        filter_actionable(risks)
        .join(latest_reports, "pump_id", "left")
        .select(
            "pump_id",
            "failure_risk_score",
            "risk_category",
            "recommended_action",
            F.col("report.file_name").alias("latest_report"),
            due_date.alias("next_maintenance"),
            F.coalesce(due_date <= F.last_day(as_of_date), F.lit(False)).alias(
                "due_this_month"
            ),
        )
    )
    return top_k(
        candidates,
        [F.desc("failure_risk_score"), F.asc_nulls_last("next_maintenance"), "pump_id"],
        k,
    )


def find_expiring_warranties(
    risks: DataFrame, assets: DataFrame, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Return the pumps that need maintenance and whose warranty expires within ``days``."""
    warranties = with_warranty_days(
        get_unique_pumps(assets, "warranty_expiry_date"), as_of
    )
    expiring = warranties.filter(F.col("warranty_days_remaining").between(0, days))
    risk_columns = [
        "model",
        "failure_risk_score",
        "risk_category",
        "recommended_action",
    ]
    return expiring.join(
        filter_actionable(risks).select("pump_id", *risk_columns), "pump_id"
    )


def find_vibrating_pumps_with_reports(
    assets: DataFrame,
    telemetry: DataFrame,
    reports: DataFrame,
    phrase: str,
    as_of: date | None = None,
    days: int = 180,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return high-vibration pumps in ``assets`` that have a report containing ``phrase`` in the last ``days``.

    A pump's vibration is high when its mean exceeds the policy's warning threshold.
    """
    as_of_date = date_or_today(as_of)
    is_recent = F.col("service_date").between(F.date_sub(as_of_date, days), as_of_date)
    matches = (
        with_fields(reports, "service_date")
        .filter(F.when(is_recent, has_phrase(F.col("content"), phrase)))
        .groupBy("pump_id")
        .agg(
            F.count("*").alias("matching_reports"),
            F.max("service_date").alias("last_report_date"),
        )
    )
    means = compute_sensor_means(telemetry, ["vibration"])
    high_vibration_pumps = means.filter(
        F.col("avg_vibration") > policy.warning.vibration_above
    )
    return high_vibration_pumps.join(get_unique_pumps(assets), "pump_id").join(
        matches, "pump_id"
    )


def summarize_parts_usage(reports: DataFrame, assets: DataFrame) -> DataFrame:
    """Count replacements, reports and pumps for each model and part number."""
    per_pump = (
        extract_parts(reports)
        .groupBy("pump_id", "part_number")
        .agg(
            F.count("*").alias("replacements"),
            F.count_distinct("file_name").alias("reports"),
        )
    )
    return (
        skew_aware_join(per_pump, get_unique_pumps(assets, "model"), "pump_id")
        .groupBy("model", "part_number")
        .agg(
            F.sum("replacements").alias("replacements"),
            F.sum("reports").alias("reports"),
            F.count("pump_id").alias("pumps"),
        )
    )
