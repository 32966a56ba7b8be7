"""Predefined queries over the service reports in ``data_dir``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from volute.reports import extraction
from volute.sources.fleet import Fleet

FAILURE_PHRASES = {
    "bearing_failure_mentions": "bearing failures",
    "seal_leak_mentions": "seal leaks",
}


def report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's header and footer fields as one typed row."""
    return extraction.fields(Fleet(spark, data_dir).reports)


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per report section, with its heading and body."""
    return extraction.extract_sections(Fleet(spark, data_dir).reports)


def report_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replaced parts listed in each report, with their part numbers."""
    return extraction.extract_parts(Fleet(spark, data_dir).reports).drop("pump_id")


def report_verification_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-service vibration, flow rate and pressure readings."""
    return extraction.extract_verification_readings(Fleet(spark, data_dir).reports)


def maintenance_cost_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of each preventive maintenance job with the estimated emergency repair cost."""
    return extraction.extract_cost_benefit(Fleet(spark, data_dir).reports)


def reports_mentioning(
    spark: SparkSession, data_dir: str, phrases: Mapping[str, str] = FAILURE_PHRASES
) -> DataFrame:
    """The reports that mention given phrases, by default bearing failures or seal leaks."""
    return extraction.count_mentions(Fleet(spark, data_dir).reports, phrases)


def retirement_recommendations(
    spark: SparkSession, data_dir: str, phrase: str = "retirement"
) -> DataFrame:
    """Return the lines in which technicians recommend taking a unit out of service."""
    return extraction.find_recommendations(Fleet(spark, data_dir).reports, phrase)
