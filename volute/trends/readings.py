"""Recent readings, hourly means, trend slopes and vibration spikes.

Lookback windows end at the latest reading in the table rather than at the current time, so results
change only when the data does.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.means import (
    sum_mean_states,
    mean_at_least,
    mean_from_state,
    tally,
)
from volute.functions.times import days_between, hour_start
from volute.operators.sizes import ROWS_PER_TASK, fits_one_task

SLOPE_COLUMNS = {
    "vibration_slope": "pump_vibration_rms",
    "flow_slope": "flow_rate_lps",
    "pressure_slope": "pipe_pressure_psi",
    "chlorine_slope": "chlorine_level_ppm",
}
# Slopes below this magnitude are floating-point noise. Signs are checked after rounding to SLOPE_DECIMALS.
FLAT_SLOPE_TOLERANCE = 1e-9
SLOPE_DECIMALS = 6
# Target rows per range partition. Well below ROWS_PER_TASK, as each task runs a two-phase aggregation and a sort.
_RANGE_READINGS = 150_000


def _window_start(telemetry: DataFrame, lookback: timedelta) -> Column:
    return telemetry.agg(F.max("reading_ts") - F.lit(lookback)).scalar()


def filter_recent_readings(
    telemetry: DataFrame, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return the readings within ``lookback`` of the latest reading."""
    return telemetry.filter(F.col("reading_ts") >= _window_start(telemetry, lookback))


def hourly_vibration(telemetry: DataFrame) -> DataFrame:
    """Compute each pump's mean vibration for every hour with a reading, sorted by pump and hour with nulls last.

    Range partitioning lets the aggregation and sort share one shuffle, whereas aggregating first needs two.
    It is skipped if the table is small, aggregation would halve it, or a pump-hour group is too large for one task.
    """
    sort_keys = F.asc_nulls_last("pump_id"), F.asc_nulls_last("hour_start")
    readings = telemetry.select(
        "pump_id",
        "pump_vibration_rms",
        hour_start(F.col("reading_ts")).alias("hour_start"),
    )
    if not fits_one_task(telemetry):
        row_count, group_count, max_group_size = _estimate_group_sizes(readings)
        if row_count < 2 * group_count and max_group_size < ROWS_PER_TASK:
            readings = readings.repartitionByRange(
                math.ceil(row_count / _RANGE_READINGS), *sort_keys
            )
    hourly_means = readings.groupBy("pump_id", "hour_start").agg(
        F.avg("pump_vibration_rms").alias("avg_vibration")
    )
    return hourly_means.orderBy(*sort_keys)


def _estimate_group_sizes(readings: DataFrame) -> list[int]:
    """Return the row count, the approximate pump-hour group count, and an approximate upper bound on group size."""
    row_count = F.count("*").alias("count")
    pump_count = F.approx_count_distinct("pump_id").alias("pumps")
    # This aggregate stays small: at most one row per calendar hour.
    hourly_counts = readings.groupBy("hour_start").agg(row_count, pump_count)
    sizes = hourly_counts.agg(
        F.sum("count"), F.sum("pumps"), F.max(F.col("count") - F.col("pumps"))
    ).first()
    return [size or 0 for size in sizes]


def compute_sensor_slopes(
    telemetry: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the least-squares slope (change per day) for each pump and sensor over the ``lookback`` window."""
    recent = telemetry.withColumn(
        "day", days_between(_window_start(telemetry, lookback), F.col("reading_ts"))
    ).filter(F.col("reading_ts") >= _window_start(telemetry, lookback))

    def fit_slope(column: str) -> Column:
        reading_day = F.when(F.col(column).isNotNull(), F.col("day"))
        raw_slope = F.regr_slope(column, "day")
        slope = F.when(F.abs(raw_slope) < FLAT_SLOPE_TOLERANCE, 0.0).otherwise(
            raw_slope
        )
        return F.when(F.min(reading_day) < F.max(reading_day), slope)

    return recent.groupBy("pump_id").agg(
        *(fit_slope(column).alias(name) for name, column in SLOPE_COLUMNS.items())
    )


def compute_trend_risk(
    telemetry: DataFrame, risks: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Join sensor slopes to ``risks``, flagging a pump as ``degrading`` if vibration rises while flow falls."""
    vibration_rising = F.round("vibration_slope", SLOPE_DECIMALS) > 0
    flow_falling = F.round("flow_slope", SLOPE_DECIMALS) < 0
    return risks.join(
        compute_sensor_slopes(telemetry, lookback), "pump_id", "left"
    ).select(
        "pump_id",
        *SLOPE_COLUMNS,
        F.coalesce(vibration_rising & flow_falling, F.lit(False)).alias("degrading"),
        "failure_risk_score",
        "risk_category",
    )


def detect_outages(
    telemetry: DataFrame, min_days: int = 3, gap_multiplier: int = 3
) -> DataFrame:
    """Return reporting gaps longer than both ``min_days`` and ``gap_multiplier`` times the pump's median gap.

    A gap runs from one reporting day's last reading to the next one's first. Comparing with the median avoids
    flagging a pump that only reports weekly. A pump with a single reporting day has no median gap.
    An ongoing gap has a null ``resumed_at`` and is measured up to the latest reading in the table.
    """
    daily_bounds = (
        telemetry.dropna(subset=["pump_id", "reading_ts"])
        .groupBy("pump_id", F.col("reading_ts").cast("date"))
        .agg(
            F.min("reading_ts").alias("first_of_day"),
            F.max("reading_ts").alias("silent_since"),
        )
    )
    window = Window.partitionBy("pump_id")
    latest_ts = _window_start(telemetry, timedelta(0))
    return (
        daily_bounds.withColumn(
            "resumed_at", F.lead("first_of_day").over(window.orderBy("silent_since"))
        )
        .withColumn(
            "silent_days",
            days_between(F.col("silent_since"), F.coalesce("resumed_at", latest_ts)),
        )
        .withColumn(
            "usual_days",
            F.median(
                F.when(F.col("resumed_at").isNotNull(), F.col("silent_days"))
            ).over(window),
        )
        .filter(F.col("silent_days") > min_days)
        .filter(
            F.round(
                F.col("silent_days") - gap_multiplier * F.zeroifnull("usual_days"), 9
            )
            > 0
        )
        .select("pump_id", "silent_since", "resumed_at", "silent_days", "usual_days")
    )


def detect_vibration_rises(
    telemetry: DataFrame, rise_percent: int = 15, baseline_days: int = 30
) -> DataFrame:
    """Return the days on which a pump's mean vibration is at least ``rise_percent`` above its trailing baseline.

    Readings are pre-aggregated by pump and day, so the sliding window processes one row per day
    regardless of reporting frequency.
    """
    daily_states = (
        telemetry.dropna(subset=["pump_id", "reading_ts", "pump_vibration_rms"])
        .groupBy("pump_id", F.col("reading_ts").cast("date").alias("reading_date"))
        .agg(tally("pump_vibration_rms").alias("day"))
    )
    window = (
        Window.partitionBy("pump_id")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-baseline_days, -1)
    )
    day_state = F.col("day")
    baseline_state = F.col("baseline")
    return (
        daily_states.withColumn("baseline", sum_mean_states("day", window))
        .filter(
            (mean_from_state(baseline_state) > 0)
            & mean_at_least(day_state, 100 + rise_percent, baseline_state)
        )
        .select(
            "pump_id",
            "reading_date",
            mean_from_state(day_state).alias("day_vibration"),
            mean_from_state(baseline_state).alias("baseline_vibration"),
            (mean_from_state(day_state) / mean_from_state(baseline_state) - 1).alias(
                "rise"
            ),
        )
    )
