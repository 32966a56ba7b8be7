"""Predefined metric queries for the fleet in ``data_dir``."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.health.rules import STANDARD_POLICY
from volute.metrics import breakdowns, model
from volute.metrics.requests import evaluate_requests
from volute.metrics.slicing import Filters, select_fact_rows, compute_metrics
from volute.sources import filesystem, schemas
from volute.sources.fleet import Fleet

SENSOR_METRICS = (
    "avg_vibration",
    "max_vibration",
    "avg_flow_rate",
    "min_flow_rate",
    "avg_pressure",
    "avg_chlorine",
)
PUMP_FIELDS = ("model", "latitude", "longitude", "warranty_expiry", "service_age")
READING_FIELDS = ("pump_id", "reading_ts", *PUMP_FIELDS, *schemas.SENSORS)
FAULT_FIELDS = (
    *schemas.FAULTS.columns,
    "fault_description",
    "component",
    "model",
    "service_age",
    "fault_count",
)


def telemetry_metrics(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("model", "reading_date"),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute sensor metrics, by default per pump model and day."""
    return compute_metrics(
        Fleet(spark, data_dir), ["readings", *SENSOR_METRICS], by, filters
    )


def incident_metrics(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("model", "incident_type", "patient_impact"),
    filters: Filters | None = None,
) -> DataFrame:
    """Count logged incidents, by default per model, incident type and patient impact."""
    return compute_metrics(Fleet(spark, data_dir), ["total_incidents"], by, filters)


def fault_metrics(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("model", "component", "fault_description", "reset_method"),
    filters: Filters | None = None,
) -> DataFrame:
    """Count logged faults, by default per model, component, description and reset method."""
    return compute_metrics(Fleet(spark, data_dir), ["total_faults"], by, filters)


def asset_metrics(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("model", "warranty_year"),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute the pump count and mean service age, by default per model and warranty expiry year."""
    return compute_metrics(
        Fleet(spark, data_dir), ["pumps", "avg_service_age"], by, filters
    )


def fleet_metrics(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("latitude", "longitude", "model"),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute sensor, incident, fault and service age metrics in one table, by default per site and model."""
    metrics = [*SENSOR_METRICS, "total_incidents", "total_faults", "avg_service_age"]
    return compute_metrics(Fleet(spark, data_dir), metrics, by, filters)


def metric_requests(
    spark: SparkSession, data_dir: str, requests: str | None = None
) -> DataFrame:
    """Evaluate the metric requests in the JSON file ``requests``, or the four standard requests by default."""
    if requests is None:
        requests_json = (
            files("volute.metrics")
            .joinpath("standard_requests.json")
            .read_text(encoding="utf-8")
        )
    else:
        requests_json = filesystem.read_text(spark, requests)
    return evaluate_requests(Fleet(spark, data_dir), requests_json)


def telemetry_fact_rows(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = READING_FIELDS,
    where: Column | None = None,
) -> DataFrame:
    """Return individual readings with pump attributes, by default only those that breach a warning threshold."""
    if where is None:
        where = STANDARD_POLICY.sensor_warning.passed("vibration", "flow_rate")
    return select_fact_rows(Fleet(spark, data_dir), model.READINGS, fields, where)


def fault_fact_rows(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = FAULT_FIELDS,
    where: Column | None = None,
) -> DataFrame:
    """Return individual faults enriched with fault code details and pump attributes."""
    return select_fact_rows(Fleet(spark, data_dir), model.FAULTS, fields, where)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean flow rate and vibration across all its readings."""
    return compute_metrics(
        Fleet(spark, data_dir), ["avg_flow_rate", "avg_vibration"], by=["model"]
    )


def monthly_incidents_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month and model for charting."""
    counts = compute_metrics(
        Fleet(spark, data_dir), ["total_incidents"], by=["incident_month", "model"]
    )
    return counts.withColumnRenamed("incident_month", "month_start")


def top_vibration_pumps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pumps by mean vibration, with their service age."""
    return breakdowns.get_top_vibration_pumps(Fleet(spark, data_dir), k)


def faults_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault counts per component in descending order."""
    counts = breakdowns.count_faults_by_component(Fleet(spark, data_dir))
    return counts.orderBy(F.desc("fault_count"), "component_impact")


def component_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize component failures per model, including repeat failures on the same pump."""
    return breakdowns.summarize_component_failures(Fleet(spark, data_dir))
