"""Predefined queries on the sensor readings in ``data_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from volute.health.risk import assess_risk_per_pump, with_model_and_age
from volute.sources.fleet import Fleet, register_view
from volute.trends import anomalies, estimates, readings


def recent_telemetry(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Return the latest ``hours`` of readings, enriched with pump model and service age."""
    fleet = Fleet(spark, data_dir)
    lookback = timedelta(hours=hours)
    recent = readings.filter_recent_readings(
        fleet.telemetry_covering(lookback), lookback
    )
    return register_view(with_model_and_age(recent, fleet.assets), "recent_telemetry")


def hourly_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean vibration for each pump."""
    return readings.hourly_vibration(Fleet(spark, data_dir).telemetry)


def telemetry_trend_risk(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each pump's recent sensor trends with its rule-based risk."""
    fleet = Fleet(spark, data_dir)
    lookback = timedelta(days=days)
    risks = assess_risk_per_pump(fleet.assets, fleet.incidents, fleet.telemetry)
    return readings.compute_trend_risk(
        fleet.telemetry_covering(lookback), risks, lookback
    )


def vibration_rise_alerts(
    spark: SparkSession, data_dir: str, rise_percent: int = 15
) -> DataFrame:
    """Return early warnings for days when a pump's vibration is at least ``rise_percent`` above its 30-day baseline."""
    return readings.detect_vibration_rises(
        Fleet(spark, data_dir).telemetry, rise_percent
    )


def sensor_outages(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Return reporting gaps that are much longer than the pump's median gap."""
    return readings.detect_outages(Fleet(spark, data_dir).telemetry, days)


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor values that are outliers for their pump."""
    return anomalies.detect_anomalies(Fleet(spark, data_dir).telemetry)


def sensor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per model and sensor, for comparison with the fixed alarm thresholds."""
    fleet = Fleet(spark, data_dir)
    return estimates.estimate_sensor_percentiles(fleet.telemetry, fleet.assets)


def alarming_pumps_approx(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate daily rolling counts of distinct reporting and alarming pumps."""
    return estimates.estimate_alarming_pumps(Fleet(spark, data_dir).telemetry, days)
