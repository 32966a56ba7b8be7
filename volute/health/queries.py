"""Predefined health and risk queries over the fleet tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.health import history, risk, summary
from volute.sources.fleet import REPORTING_DATE, Fleet, register_view


def pump_health_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Summarize warranty, incidents, faults and lifetime sensor means for every registered pump."""
    fleet = Fleet(spark, data_dir)
    health_summary = summary.build_health_summary(
        fleet.assets, fleet.incidents, fleet.faults, fleet.telemetry, as_of
    )
    return register_view(health_summary, "pump_health_summary")


def high_risk_pumps(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return pumps that breach a warning threshold, each with its primary risk factor."""
    return register_view(
        risk.filter_warning_breaches(pump_health_summary(spark, data_dir, as_of)),
        "high_risk_pumps",
    )


def high_risk_by_vibration(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Rank high-risk pumps by mean vibration."""
    return risk.rank_by_vibration(high_risk_pumps(spark, data_dir, as_of))


def failure_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a failure risk score, risk category and recommended action for every registered pump."""
    fleet = Fleet(spark, data_dir)
    risks = risk.assess_failure_risk(fleet.assets, fleet.incidents, fleet.telemetry)
    return register_view(risks, "failure_risk_prediction")


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pumps by failure risk score, highest first."""
    return risk.rank_by_score(failure_risk_prediction(spark, data_dir))


def actionable_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high- and medium-risk pumps that need maintenance, highest score first."""
    risks = risk.filter_actionable(failure_risk_prediction(spark, data_dir))
    return risks.orderBy(F.desc("failure_risk_score"), "pump_id")


def pumps_needing_attention(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return pumps with high service age, repeat incidents or an expired warranty, regardless of telemetry."""
    fleet = Fleet(spark, data_dir)
    return risk.filter_needing_attention(fleet.assets, fleet.incidents, as_of)


def critical_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with high or critical patient impact, newest first, with pump model and age."""
    fleet = Fleet(spark, data_dir)
    serious_incidents = risk.with_model_and_age(
        risk.filter_incidents_by_impact(fleet.incidents), fleet.assets
    )
    return serious_incidents.orderBy(F.desc_nulls_last("incident_date"), "incident_id")


def critical_out_of_warranty(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return out-of-warranty pumps that have had a critical incident."""
    fleet = Fleet(spark, data_dir)
    return risk.critical_out_of_warranty(fleet.assets, fleet.incidents, as_of)


def monthly_risk_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each pump's month-end risk scores from January through the month of ``as_of``."""
    fleet = Fleet(spark, data_dir)
    return history.compute_monthly_risk(
        fleet.assets, fleet.incidents, fleet.telemetry, date(as_of.year, 1, 1), as_of
    )


def risk_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backtest start-of-month risk scores against incidents in the following 30 days."""
    fleet = Fleet(spark, data_dir)
    return history.backtest(
        fleet.assets, fleet.incidents, fleet.telemetry, as_of.replace(day=1)
    )


def service_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate service age with mean vibration, mean flow rate and incident count."""
    fleet = Fleet(spark, data_dir)
    return history.compute_age_correlation(
        fleet.assets, fleet.incidents, fleet.telemetry
    )
