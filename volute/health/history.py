"""Historical risk analysis: score trends and backtests against actual incidents."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.means import sum_mean_states, mean_from_state, tally
from volute.health.risk import assess_risk_per_pump, with_risk_score
from volute.health.rules import STANDARD_POLICY, RiskPolicy
from volute.health.summary import get_unique_pumps

CORRELATED_MEASURES = ("avg_vibration", "avg_flow_rate", "total_incidents")


def compute_monthly_risk(
    assets: DataFrame,
    incidents: DataFrame,
    telemetry: DataFrame,
    first_month: date,
    last_month: date,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute each pump's risk score at every month end, using the history up to that date.

    The logs are scanned once and aggregated by pump and month, then accumulated with running sums.
    """
    first_month_start, last_month_start = (
        F.lit(day.replace(day=1)) for day in (first_month, last_month)
    )

    def get_effective_month_end(event_date: Column) -> Column:
        return F.last_day(F.greatest(event_date, first_month_start)).alias("month_end")

    reading_date = F.col("reading_ts").cast("date")
    monthly_readings = (
        telemetry.filter(reading_date <= F.last_day(last_month_start))
        .groupBy("pump_id", get_effective_month_end(reading_date))
        .agg(
            tally("pump_vibration_rms").alias("vibration"),
            tally("flow_rate_lps").alias("flow_rate"),
        )
    )
    new_incidents = (
        incidents.filter(
            F.col("incident_id").isNotNull()
            & (F.col("incident_date") <= F.last_day(last_month_start))
        )
        .groupBy("pump_id", "incident_id")
        .agg(F.min("incident_date").alias("first_logged"))
        .groupBy("pump_id", get_effective_month_end(F.col("first_logged")))
        .agg(F.count("*").alias("new_incidents"))
    )
    pump_months = (
        get_unique_pumps(assets, "service_age_days")
        .withColumn(
            "month_end",
            F.explode(
                F.sequence(
                    first_month_start, last_month_start, F.expr("INTERVAL 1 MONTH")
                )
            ),
        )
        .withColumn("month_end", F.last_day("month_end"))
        .join(monthly_readings, ["pump_id", "month_end"], "left")
        .join(new_incidents, ["pump_id", "month_end"], "left")
    )
    cumulative_window = (
        Window.partitionBy("pump_id")
        .orderBy("month_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = pump_months.withColumns(
        {
            "avg_vibration": mean_from_state(
                sum_mean_states("vibration", cumulative_window)
            ),
            "avg_flow_rate": mean_from_state(
                sum_mean_states("flow_rate", cumulative_window)
            ),
            "total_incidents": F.coalesce(
                F.sum("new_incidents").over(cumulative_window), F.lit(0)
            ),
        }
    )
    return with_risk_score(measures, policy).select(
        "pump_id",
        "month_end",
        "avg_vibration",
        "total_incidents",
        "failure_risk_score",
        "risk_category",
    )


def backtest(
    assets: DataFrame,
    incidents: DataFrame,
    telemetry: DataFrame,
    cutoff: date,
    horizon_days: int = 30,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score pumps on the history before ``cutoff`` and compute the failure rate per score and category.

    A pump counts as failed if it has an incident in the ``horizon_days`` days starting at ``cutoff``.
    """
    incident_date = F.col("incident_date")
    risks = assess_risk_per_pump(
        assets,
        incidents.filter(incident_date < cutoff),
        telemetry.filter(F.col("reading_ts").cast("date") < cutoff),
        policy,
    )
    failures = (
        incidents.filter(
            (incident_date >= cutoff)
            & (incident_date < cutoff + timedelta(days=horizon_days))
        )
        .select("pump_id", F.lit(True).alias("failed"))
        .distinct()
    )
    return (
        risks.join(failures, "pump_id", "left")
        .groupBy("failure_risk_score", "risk_category")
        .agg(F.count("*").alias("pumps"), F.count("failed").alias("failed_pumps"))
        .withColumn("failure_rate", F.col("failed_pumps") / F.col("pumps"))
    )


def compute_age_correlation(
    assets: DataFrame, incidents: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between service age and each measure, with one observation per pump.

    The correlation is null if either variable is constant, where ``corr`` would raise an error.
    """

    def correlate(measure: str) -> Column:
        both_non_null = (
            F.col("service_age_days").isNotNull() & F.col(measure).isNotNull()
        )
        age, value = (
            F.when(both_non_null, F.col(column))
            for column in ("service_age_days", measure)
        )
        has_variance = (F.min(age) < F.max(age)) & (F.min(value) < F.max(value))
        pearson = F.try_divide(
            F.covar_pop(age, value), F.stddev_pop(age) * F.stddev_pop(value)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(age).alias("pumps"),
            F.when(has_variance, pearson).alias("correlation"),
        )

    results = F.array(*map(correlate, CORRELATED_MEASURES)).alias("results")
    return (
        assess_risk_per_pump(assets, incidents, telemetry)
        .agg(results)
        .select(F.inline("results"))
    )
