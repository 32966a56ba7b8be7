"""Incident analysis: preceding faults, surrounding telemetry, related reports and cascades.

Logs are pre-aggregated by pump and day before being joined to incidents. This limits each pump to one row
per calendar day regardless of log volume, so incidents are never joined to individual readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.text import INCIDENT_ID
from volute.operators.components import find_component_roots
from volute.operators.joins import skew_aware_join, deduplicate_by_key
from volute.operators.projection import stack
from volute.operators.sizes import repartition_by_row_count
from volute.reports.extraction import with_fields
from volute.sources.schemas import INCIDENTS, SENSORS
from volute.sources.scratch import checkpoint

_INCIDENT_COLUMNS = ["incident_id", "pump_id", "incident_date"]
_PUMP_DAY_KEY = ["pump_id", "incident_date"]


def _get_valid_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.select(*_INCIDENT_COLUMNS).dropna().distinct()


def join_reports(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join incidents to reports on the incident ID in each report's file name."""
    report_fields = ("technician", "service_date", "service_type", "service_hours")
    visits = with_fields(reports, *report_fields).select(
        "incident_id", "file_name", *report_fields
    )
    # A left join can only split skewed partitions on its left side, but either side may have a hot key here.
    matched = incidents.join(visits, "incident_id")
    return stack([matched, find_incidents_without_reports(incidents, reports)]).select(
        *INCIDENTS.columns, "file_name", *report_fields
    )


def find_incidents_without_reports(
    incidents: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the incident rows whose ID does not appear in any report's file name."""
    return skew_aware_join(
        incidents, reports.select("incident_id").distinct(), "incident_id", "left_anti"
    )


def summarize_preceding_faults(
    incidents: DataFrame, faults: DataFrame, days: int = 30
) -> DataFrame:
    """Return each incident with its pump's latest fault and fault count over the preceding ``days``.

    Both include faults raised on the incident date.
    """
    valid_incidents = _get_valid_incidents(incidents)
    events = stack(
        [
            faults.select(
                "pump_id", F.col("fault_date").alias("day"), "fault_date", "fault_code"
            ),
            valid_incidents.select(
                "pump_id", F.col("incident_date").alias("day"), "incident_date"
            ),
        ]
    )
    daily_events = (
        events.dropna(subset=["pump_id", "day"])
        .groupBy("pump_id", "day")
        .agg(
            F.max("incident_date").alias("incident_date"),
            F.count("fault_date").alias("faults"),
            F.max("fault_code").alias("fault_code"),
        )
    )
    day_window = Window.partitionBy("pump_id").orderBy(F.unix_date("day"))
    fault_day = F.when(F.col("faults") > 0, F.struct("day", "fault_code"))
    fault_history = daily_events.select(
        *_PUMP_DAY_KEY,
        F.last(fault_day, ignorenulls=True).over(day_window).alias("last_fault"),
        F.sum("faults").over(day_window.rangeBetween(-days, 0)).alias("recent_faults"),
    )
    return skew_aware_join(valid_incidents, fault_history, _PUMP_DAY_KEY).select(
        *_INCIDENT_COLUMNS,
        F.col("last_fault.day").alias("last_fault_date"),
        F.col("last_fault.fault_code").alias("last_fault_code"),
        F.datediff("incident_date", "last_fault.day").alias("days_since_fault"),
        F.col("recent_faults").alias(f"faults_{days}d"),
    )


def compute_precursor_stats(
    incidents: DataFrame, faults: DataFrame, days: int = 14
) -> DataFrame:
    """Count the pump-days on which each fault code was raised, and how often an incident followed within ``days``.

    Same-day incidents are excluded because the fault either came too late to warn or resulted from the incident.
    Faults whose follow-up window extends past the end of the logs count as ``times_unfinished`` and are excluded
    from ``incident_share``. ``lift`` divides that share by the share across all codes; values well above 1
    indicate real precursors.
    """
    last_log_date = F.greatest(
        incidents.agg(F.max("incident_date")).scalar(),
        faults.agg(F.max("fault_date")).scalar(),
    )
    fault_events = faults.select(
        "pump_id", F.col("fault_date").alias("day"), "fault_code"
    ).dropna()
    incident_events = incidents.select(
        "pump_id", F.col("incident_date").alias("day"), "incident_date"
    ).dropna()
    # Days sort descending with faults ahead of same-day incidents, so a fault's frame holds only later incidents.
    descending_window = Window.partitionBy("pump_id").orderBy(
        F.desc("day"), F.asc_nulls_first("incident_date")
    )
    next_incident = F.min("incident_date").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    code_counts = checkpoint(
        stack([fault_events, incident_events])
        .distinct()
        .withColumn("followed", F.datediff(next_incident, "day") <= days)
        .filter(F.col("fault_code").isNotNull())
        .withColumn("finished", F.date_add("day", days) <= last_log_date)
        .groupBy("fault_code")
        .agg(
            F.count("*").alias("times_raised"),
            F.count_if(~F.col("finished")).alias("times_unfinished"),
            F.count_if(F.col("finished") & F.col("followed")).alias("times_followed"),
        )
    )
    finished_count = F.col("times_raised") - F.col("times_unfinished")
    baseline_share = code_counts.agg(
        F.try_divide(F.sum("times_followed"), F.sum(finished_count))
    ).scalar()
    shares = code_counts.withColumn(
        "incident_share", F.try_divide("times_followed", finished_count)
    )
    return shares.withColumn("lift", F.try_divide("incident_share", baseline_share))


def average_readings_around_incidents(
    incidents: DataFrame, telemetry: DataFrame, days: int = 7
) -> DataFrame:
    """Average vibration and flow over the ``days`` before and after each incident, excluding the incident date."""
    sensors = {"vibration": SENSORS["vibration"], "flow": SENSORS["flow_rate"]}
    periods = {
        "before": F.col("day") < F.col("incident_date"),
        "after": F.col("day") > F.col("incident_date"),
    }

    # Most pumps report at most a few times a day, so the daily aggregate has nearly as many rows as its input.
    estimated_rows = telemetry.count() + incidents.count() * (2 * days + 1)
    join_keys = ["pump_id", "day"]
    readings = repartition_by_row_count(
        telemetry.withColumn("day", F.col("reading_ts").cast("date")),
        estimated_rows,
        *join_keys,
    )
    daily_totals = readings.groupBy(*join_keys).agg(
        F.count("*").alias("readings"),
        *(F.sum(column).alias(f"{sensor}_sum") for sensor, column in sensors.items()),
        *(
            F.count(column).alias(f"{sensor}_count")
            for sensor, column in sensors.items()
        ),
    )
    valid_incidents = _get_valid_incidents(incidents)
    date_range = F.sequence(
        F.date_sub("incident_date", days), F.date_add("incident_date", days)
    )
    window_days = (
        valid_incidents.select(*_PUMP_DAY_KEY)
        .distinct()
        .withColumn("day", F.explode(date_range))
    )

    def sum_for_period(column: str, period: str) -> Column:
        return F.sum(F.when(periods[period], F.col(column)))

    agg_exprs = {
        f"readings_{period}": sum_for_period("readings", period) for period in periods
    } | {
        f"{sensor}_{period}": F.try_divide(
            sum_for_period(f"{sensor}_sum", period),
            sum_for_period(f"{sensor}_count", period),
        )
        for sensor in sensors
        for period in periods
    }
    period_stats = (
        repartition_by_row_count(window_days, estimated_rows, *join_keys)
        .hint("shuffle_hash")
        .join(daily_totals, join_keys)
        .groupBy(*_PUMP_DAY_KEY)
        .agg(*(expression.alias(name) for name, expression in agg_exprs.items()))
    )
    incident_stats = skew_aware_join(
        valid_incidents, period_stats, _PUMP_DAY_KEY
    ).select(*_INCIDENT_COLUMNS, *agg_exprs)
    return incident_stats.fillna(0, ["readings_before", "readings_after"])


def find_cascades(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Group logged incidents into cascades, the connected components of the report citation graph.

    Each cascade is identified by its minimum incident ID. An incident with no edges forms a cascade of size one.
    """
    incident_ids = deduplicate_by_key(incidents.select("incident_id"), "incident_id")
    cited_ids = F.array_distinct(F.regexp_extract_all("content", F.lit(INCIDENT_ID), 0))
    edges = reports.select("incident_id", F.explode(cited_ids).alias("cited_id"))
    edges = edges.filter(F.col("incident_id") != F.col("cited_id"))
    for endpoint in ("incident_id", "cited_id"):
        edges = skew_aware_join(
            edges, incident_ids.toDF(endpoint), endpoint, "left_semi"
        )

    roots = find_component_roots(edges).toDF("incident_id", "cascade_id")
    sizes = roots.groupBy("cascade_id").agg((F.count("*") + 1).alias("cascade_size"))
    members = incident_ids.join(roots, "incident_id", "left")
    members = members.withColumn("cascade_id", F.coalesce("cascade_id", "incident_id"))
    members_with_size = skew_aware_join(members, sizes, "cascade_id").fillna(
        1, ["cascade_size"]
    )
    return members_with_size.select("incident_id", "cascade_id", "cascade_size")
