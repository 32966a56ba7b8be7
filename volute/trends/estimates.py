"""Approximate fleet-wide metrics using mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.health.rules import STANDARD_POLICY, RiskPolicy
from volute.health.summary import get_unique_pumps
from volute.operators.joins import skew_aware_join
from volute.sources.schemas import SENSORS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
KLL_SIZE = 8_000
_NUM_MERGE_BUCKETS = 256


def _merge_bucket_id() -> Column:
    """Assign each partition a bucket for a two-stage merge, so that no single task has to merge every sketch."""
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")


def estimate_sensor_percentiles(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the non-null value count and approximate ``QUANTILES`` for each model and sensor."""
    sensor_aggs = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(column).alias("readings"),
            F.kll_sketch_agg_double(column, KLL_SIZE).alias("sketch"),
        )
        for sensor, column in SENSORS.items()
    ]
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return (
        skew_aware_join(telemetry, get_unique_pumps(assets, "model"), "pump_id")
        .groupBy("model", _merge_bucket_id())
        .agg(F.array(*sensor_aggs).alias("sensors"))
        .select("model", F.inline("sensors"))
        .filter(F.col("readings") > 0)
        .groupBy("model", "sensor")
        .agg(
            F.sum("readings").alias("readings"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select(
            "model",
            "sensor",
            "readings",
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_alarming_pumps(
    telemetry: DataFrame, days: int = 30, policy: RiskPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate distinct reporting and alarming pumps over the trailing ``days``, for each date with a reading.

    Sketches are built once per day, then merged into every rolling window that includes that day.
    """
    # Hash the ID first, because HLL sketches ignore empty strings.
    pump_hash = F.xxhash64("pump_id")
    is_alarming = policy.sensor_warning.passed(
        SENSORS["vibration"], SENSORS["flow_rate"]
    )
    daily_sketches = (
        telemetry.dropna(subset=["pump_id", "reading_ts"])
        .groupBy(F.col("reading_ts").cast("date").alias("day"), _merge_bucket_id())
        .agg(
            F.hll_sketch_agg(pump_hash, HLL_PRECISION).alias("reporting"),
            F.hll_sketch_agg(F.when(is_alarming, pump_hash), HLL_PRECISION).alias(
                "alarming"
            ),
        )
        .groupBy("day")
        .agg(
            F.hll_union_agg("reporting").alias("reporting"),
            F.hll_union_agg("alarming").alias("alarming"),
        )
    )
    return (
        daily_sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "days_ago").alias("reading_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("reporting")).alias(
                "reporting_pumps"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("alarming")).alias("alarming_pumps"),
            (F.min("days_ago") == 0).alias("has_readings"),
        )
        .filter("has_readings")
        .drop("has_readings")
    )
