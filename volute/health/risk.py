"""Pump risk assessments based on the maintenance policy, and the watch lists derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.health.rules import (
    ACTIONABLE_CATEGORIES,
    SERIOUS_IMPACTS,
    STANDARD_POLICY,
    RiskPolicy,
)
from volute.health.summary import (
    get_unique_pumps,
    deduplicate_register,
    compute_sensor_means,
    with_incident_totals,
    with_warranty_days,
)
from volute.operators.joins import skew_aware_join
from volute.operators.ranking import with_low_cardinality_rank, with_rank
from volute.sources.scratch import checkpoint

RISK_SENSORS = ("vibration", "flow_rate")
RISK_MEASURES = (
    "pump_id",
    "model",
    "service_age_days",
    "avg_vibration",
    "avg_flow_rate",
    "total_incidents",
)


def with_risk_score(
    measures: DataFrame, policy: RiskPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``failure_risk_score`` and ``risk_category``. The category is not derived from the score."""
    return measures.withColumns(
        {
            "failure_risk_score": policy.score.label(),
            "risk_category": policy.category.label(),
        }
    )


def assess_risk(
    measures: DataFrame, policy: RiskPolicy = STANDARD_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the risk measures and any ``keep`` columns, then add the score, category and recommended action."""
    scored = with_risk_score(measures.select(*RISK_MEASURES, *keep), policy)
    return scored.withColumn("recommended_action", policy.action.label())


def _compute_risk_measures(
    pumps: DataFrame, incidents: DataFrame, telemetry: DataFrame
) -> DataFrame:
    sensor_means = compute_sensor_means(telemetry, RISK_SENSORS)
    return skew_aware_join(
        with_incident_totals(pumps, incidents), sensor_means, "pump_id"
    )


def assess_failure_risk(
    assets: DataFrame,
    incidents: DataFrame,
    telemetry: DataFrame,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Assess failure risk for each distinct asset register entry."""
    return assess_risk(
        _compute_risk_measures(deduplicate_register(assets), incidents, telemetry),
        policy,
    )


def assess_risk_per_pump(
    assets: DataFrame,
    incidents: DataFrame,
    telemetry: DataFrame,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one risk assessment per pump, so ``pump_id`` is a unique join key.

    A pump with multiple register entries is assessed at its maximum service age.
    """
    return assess_risk(
        _compute_risk_measures(
            get_unique_pumps(assets, "model", "service_age_days"), incidents, telemetry
        ),
        policy,
    )


def filter_warning_breaches(
    summary: DataFrame, policy: RiskPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return health summary rows that breach any warning threshold, each with its primary ``risk_factor``."""
    return summary.filter(policy.warning.passed()).withColumn(
        "risk_factor", policy.risk_factor.label()
    )


def rank_by_score(risks: DataFrame) -> DataFrame:
    """Add ``risk_rank`` and sort by risk score, descending."""
    ranked = with_low_cardinality_rank(
        checkpoint(risks), "risk_rank", "failure_risk_score"
    )
    return ranked.orderBy(F.desc("failure_risk_score"), "pump_id")


def rank_by_vibration(summary: DataFrame) -> DataFrame:
    """Add ``vibration_rank`` and sort by mean vibration, descending."""
    ranked = with_rank(
        checkpoint(summary), "vibration_rank", "avg_vibration", descending=True
    )
    return ranked.orderBy("vibration_rank", "pump_id")


def filter_actionable(risks: DataFrame) -> DataFrame:
    """Return assessments whose risk category requires maintenance."""
    return risks.filter(F.col("risk_category").isin(*ACTIONABLE_CATEGORIES))


def filter_needing_attention(
    assets: DataFrame,
    incidents: DataFrame,
    as_of: date | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return register entries with high service age, repeat incidents or an expired warranty."""
    pumps = with_incident_totals(
        with_warranty_days(deduplicate_register(assets), as_of), incidents
    )
    return pumps.filter(
        policy.attention.passed() | (F.col("warranty_days_remaining") < 0)
    ).select(
        "pump_id",
        "model",
        "service_age_days",
        "warranty_days_remaining",
        "total_incidents",
    )


def with_model_and_age(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Add model and service age to events, one row per matching register row. Unmatched events are dropped."""
    joined = skew_aware_join(
        events,
        assets.select("pump_id", "model", "service_age_days"),
        "pump_id",
        "inner",
    )
    return joined.select(*events.columns, "model", "service_age_days")


def filter_incidents_by_impact(
    incidents: DataFrame, impacts: Sequence[str] = SERIOUS_IMPACTS
) -> DataFrame:
    """Return incidents whose patient impact exactly matches one of ``impacts``."""
    return incidents.filter(F.col("patient_impact").isin(*impacts))


def critical_out_of_warranty(
    assets: DataFrame, incidents: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return out-of-warranty pumps that have had an incident with critical patient impact."""
    pumps = get_unique_pumps(
        assets, "model", "warranty_expiry_date", "service_age_days"
    )
    out_of_warranty = with_warranty_days(pumps, as_of).filter(
        F.col("warranty_days_remaining") < 0
    )
    critical_pump_ids = (
        filter_incidents_by_impact(incidents, ["CRITICAL"]).select("pump_id").distinct()
    )
    return out_of_warranty.join(critical_pump_ids, "pump_id", "left_semi").select(
        *pumps.columns
    )
