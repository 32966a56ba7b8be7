"""Weekly aggregates per pump, the shared input to the predictive models.

Weeks are indexed backwards from a cutoff date, so week 0 ends the day before the cutoff. Models train on
earlier weeks, whose labels are known, and score week 0 with the same feature expressions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volute.health.summary import get_unique_pumps
from volute.operators.projection import stack
from volute.sources.schemas import SENSORS

_SENSORS = ("vibration", "flow_rate", "pressure")


def chronological_window() -> WindowSpec:
    return Window.partitionBy("pump_id").orderBy(F.desc("week"))


def build_weekly_history(
    assets_df: DataFrame,
    telemetry_df: DataFrame,
    cutoff: date,
    incidents_df: DataFrame | None = None,
    faults_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per week for each pump in ``assets_df``, from its first event to week 0, with no gaps.

    Each row has a ``readings`` count and the trimmed mean of each sensor. If the logs are provided, it also
    has ``faults`` and ``incidents`` counts, and ``first_incident``, the zero-based day offset of the week's
    earliest incident. Rows with a null date, or dated on or after ``cutoff``, are dropped before aggregation.
    """
    event_dfs = [telemetry_df.withColumn("day", F.col("reading_ts").cast("date"))]
    count_aggs = {"readings": F.count("reading_ts")}
    value_aggs = {sensor: _trimmed_mean(SENSORS[sensor]) for sensor in _SENSORS}
    days_ago = F.datediff(F.lit(cutoff), "day") - 1
    if incidents_df is not None:
        event_dfs.append(incidents_df.withColumn("day", F.col("incident_date")))
        count_aggs["incidents"] = F.count("incident_date")
        value_aggs["first_incident"] = F.min(
            F.when(F.col("incident_date").isNotNull(), 6 - days_ago % 7)
        )
    if faults_df is not None:
        event_dfs.append(faults_df.withColumn("day", F.col("fault_date")))
        count_aggs["faults"] = F.count("fault_date")

    aggregations = count_aggs | value_aggs
    active_weeks_df = (
        stack(event_dfs)
        .filter(F.col("day") < cutoff)
        .groupBy("pump_id", F.floor(days_ago / 7).alias("active"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # Fill gaps by exploding each active week over the empty weeks before the next active one.
    pump_window = Window.partitionBy("pump_id")
    next_active = F.lag("active", default=-1).over(pump_window.orderBy("active"))
    return (
        get_unique_pumps(assets_df, "service_age_days")
        .join(active_weeks_df, "pump_id", "left")
        .fillna(0, ["active"])
        .withColumns(
            {"oldest": F.max("active").over(pump_window), "next_active": next_active}
        )
        .withColumn("week", F.explode(F.sequence("active", F.col("next_active") + 1)))
        .select(
            "pump_id",
            "service_age_days",
            "week",
            (F.col("oldest") - F.col("week")).alias("earlier_weeks"),
            *(
                F.when(F.col("week") == F.col("active"), F.col(name)).alias(name)
                for name in aggregations
            ),
        )
        .fillna(0, list(count_aggs))
    )


def _trimmed_mean(column: str) -> Column:
    """Return the mean excluding the min and max, to ignore a single spike. Fewer than three values are not trimmed."""
    trimmed_mean = F.try_divide(
        F.sum(column) - F.max(column) - F.min(column), F.count(column) - 2
    )
    return F.when(F.count(column) > 2, trimmed_mean).otherwise(F.avg(column))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, treating null as 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(lower)), F.lit(upper)
    )
