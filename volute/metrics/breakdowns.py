"""Rankings and fault breakdowns that go beyond a single metric-by-dimension query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.health.summary import get_unique_pumps
from volute.metrics.model import FAULTS
from volute.metrics.slicing import select_fact_rows, compute_metrics
from volute.operators.ranking import top_k
from volute.sources.fleet import Fleet


def get_top_vibration_pumps(fleet: Fleet, k: int = 10) -> DataFrame:
    """Return the top ``k`` pumps in the assets table by mean vibration, with peak vibration and service age."""
    vibration_stats = compute_metrics(
        fleet, ["avg_vibration", "max_vibration"], by=["pump_id"]
    )
    known_pumps = vibration_stats.dropna().join(
        get_unique_pumps(fleet.assets, "service_age_days"), "pump_id"
    )
    return top_k(known_pumps, [F.desc("avg_vibration"), "pump_id"], k)


def count_faults_by_component(fleet: Fleet) -> DataFrame:
    """Count faults per component, once per matching ``fault_codes`` row. Unmatched codes are excluded."""
    per_code = compute_metrics(fleet, ["total_faults"], by=["fault_code"])
    enriched = per_code.join(fleet.fault_codes, "fault_code")
    return enriched.groupBy("component_impact").agg(
        F.sum("total_faults").alias("fault_count")
    )


def summarize_component_failures(fleet: Fleet) -> DataFrame:
    """Count faults, affected pumps and pumps with repeat failures for each model and component."""
    faults = select_fact_rows(
        fleet, FAULTS, ["component", "pump_id", "fault_history_id"]
    )
    # A repeat failure requires two distinct IDs, so duplicate rows do not qualify.
    per_pump = faults.groupBy("component", "pump_id").agg(
        F.count("*").alias("faults"),
        (F.min("fault_history_id") < F.max("fault_history_id")).alias("failed_again"),
    )
    return (
        per_pump.join(get_unique_pumps(fleet.assets, "model"), "pump_id", "left")
        .groupBy("model", "component")
        .agg(
            F.sum("faults").alias("faults"),
            F.count("pump_id").alias("pumps_affected"),
            F.count(F.when(F.col("failed_again"), F.col("pump_id"))).alias(
                "repeat_pumps"
            ),
        )
    )
