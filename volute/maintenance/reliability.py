"""Survival analysis of the time between incidents, and incident counts during overdue maintenance.

Both operate at daily grain per pump or model, which bounds window partition size regardless of log volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.times import date_or_today
from volute.health.rules import SERIOUS_IMPACTS
from volute.health.summary import get_unique_pumps
from volute.operators.joins import skew_aware_join
from volute.operators.projection import stack
from volute.reports.extraction import with_fields
from volute.sources.scratch import checkpoint


def compute_survival_curves(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each model's Kaplan-Meier probability of running ``days`` after an incident without another.

    Intervals still open on the last logged date are right-censored: they count as at risk for their observed duration.
    """
    last_log_date = incidents.agg(F.max("incident_date")).scalar()
    next_incident = F.lead("incident_date").over(
        Window.partitionBy("pump_id").orderBy("incident_date")
    )
    intervals = (
        incidents.select("pump_id", "incident_date")
        .dropna()
        .distinct()
        .withColumn("failed_on", next_incident)
    )
    duration_counts = (
        intervals.join(get_unique_pumps(assets, "model"), "pump_id", "left")
        .withColumn(
            "days", F.datediff(F.coalesce("failed_on", last_log_date), "incident_date")
        )
        .groupBy("model", "days")
        .agg(F.count("*").alias("spells"), F.count("failed_on").alias("failures"))
    )
    model_window = Window.partitionBy("model")
    event_table = duration_counts.withColumn(
        "at_risk", F.sum("spells").over(model_window.orderBy(F.desc("days")))
    ).filter("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        model_window.orderBy("days")
    )
    return event_table.select(
        "model", "days", "at_risk", "failures", survival.alias("survival")
    )


def find_overdue_visits(
    reports: DataFrame, incidents: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return visits whose follow-up was late or is overdue at ``as_of``, with incident counts while overdue."""
    as_of_date = date_or_today(as_of)
    visit_keys = ["pump_id", "service_date"]
    scheduled_date = F.when(
        F.col("next_maintenance") > F.col("service_date"), F.col("next_maintenance")
    )
    overdue_visits = checkpoint(
        with_fields(
            reports.dropna(subset="pump_id"), "service_date", "next_maintenance"
        )
        .filter(F.col("service_date") <= as_of_date)
        .groupBy(*visit_keys)
        .agg(F.min(scheduled_date).alias("due_date"))
        .withColumn(
            "next_visit",
            F.lead("service_date").over(
                Window.partitionBy("pump_id").orderBy("service_date")
            ),
        )
        .withColumn(
            "days_overdue", F.datediff(F.coalesce("next_visit", as_of_date), "due_date")
        )
        .filter(F.col("days_overdue") > 0)
    )

    # A pump's overdue periods do not overlap, so a date can only fall in the most recently started one.
    overdue_period = F.struct(
        "service_date", F.date_add("due_date", "days_overdue").alias("end")
    ).alias("wait")
    period_starts = overdue_visits.select(
        "pump_id", F.date_add("due_date", 1).alias("day"), overdue_period
    )
    incident_days = (
        incidents.select("pump_id", "incident_date")
        .dropna()
        .distinct()
        .withColumn("day", F.col("incident_date"))
    )
    overdue_days = (
        stack([period_starts, incident_days])
        .withColumn(
            "wait", F.max("wait").over(Window.partitionBy("pump_id").orderBy("day"))
        )
        .filter(F.col("incident_date") <= F.col("wait.end"))
        .select("pump_id", "incident_date", "wait.service_date")
    )
    incident_counts = (
        skew_aware_join(
            incidents.dropna(subset="incident_id"),
            overdue_days,
            ["pump_id", "incident_date"],
            "inner",
        )
        .groupBy(*visit_keys, "incident_id")
        .agg(F.max(F.col("patient_impact").isin(*SERIOUS_IMPACTS)).alias("is_grave"))
        .groupBy(*visit_keys)
        .agg(
            F.count("*").alias("incidents"),
            F.count_if("is_grave").alias("grave_incidents"),
        )
    )
    return overdue_visits.join(incident_counts, visit_keys, "left").fillna(
        0, ["incidents", "grave_incidents"]
    )
