"""Per-pump aggregates of the asset register, incident and fault logs, and sensor readings.

Each log is pre-aggregated to one row per pump before joining. Joining first would fan out to
incidents x faults x readings rows per pump and cause skew, with all rows for a hot key in one task.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.means import exact_mean
from volute.functions.times import date_or_today
from volute.operators.joins import skew_aware_join, deduplicate_by_key
from volute.sources.schemas import SENSORS

REGISTER_COLUMNS = ("pump_id", "model", "service_age_days", "warranty_expiry_date")


def deduplicate_register(assets: DataFrame) -> DataFrame:
    """Select the register columns and drop exact duplicates. Conflicting entries for a pump are all kept."""
    return assets.select(*REGISTER_COLUMNS).distinct()


def get_unique_pumps(assets: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per registered pump, taking the maximum of each attribute where entries conflict."""
    return deduplicate_by_key(assets.select("pump_id", *attributes), "pump_id")


def compute_sensor_means(
    telemetry: DataFrame, sensors: Iterable[str] = tuple(SENSORS)
) -> DataFrame:
    """Compute each sensor's mean per pump as ``avg_<sensor>``. Also supports streaming DataFrames."""
    mean_exprs = [
        exact_mean(SENSORS[sensor]).alias(f"avg_{sensor}") for sensor in sensors
    ]
    return (
        telemetry.filter(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(*mean_exprs)
    )


def with_warranty_days(pumps: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the warranty days remaining on ``as_of`` (today by default); negative after expiry."""
    days_remaining = F.datediff("warranty_expiry_date", date_or_today(as_of))
    return pumps.withColumn("warranty_days_remaining", days_remaining)


def with_incident_totals(pumps: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add each pump's distinct incident count and latest incident date."""
    totals = incidents.groupBy("pump_id").agg(
        F.count_distinct("incident_id").alias("total_incidents"),
        F.max("incident_date").alias("last_incident_date"),
    )
    return skew_aware_join(pumps, totals, "pump_id").fillna(0, ["total_incidents"])


def with_fault_totals(pumps: DataFrame, faults: DataFrame) -> DataFrame:
    """Add each pump's distinct fault count and latest fault date."""
    totals = faults.groupBy("pump_id").agg(
        F.count_distinct("fault_history_id").alias("total_faults"),
        F.max("fault_date").alias("last_fault_date"),
    )
    return skew_aware_join(pumps, totals, "pump_id").fillna(0, ["total_faults"])


def build_service_records(
    assets: DataFrame,
    incidents: DataFrame,
    faults: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Summarize warranty, incidents and faults per register entry (the health summary without sensor means)."""
    pumps = with_warranty_days(deduplicate_register(assets), as_of)
    return with_fault_totals(with_incident_totals(pumps, incidents), faults).select(
        *REGISTER_COLUMNS,
        "warranty_days_remaining",
        "total_incidents",
        "total_faults",
        "last_incident_date",
        "last_fault_date",
    )


def build_health_summary(
    assets: DataFrame,
    incidents: DataFrame,
    faults: DataFrame,
    telemetry: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Join each register entry's service record with its lifetime sensor means.

    ``as_of`` only sets the reference date for the warranty calculation; it does not filter the history.
    """
    return skew_aware_join(
        build_service_records(assets, incidents, faults, as_of),
        compute_sensor_means(telemetry),
        "pump_id",
    )
