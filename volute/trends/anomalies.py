"""Per-pump sensor anomaly detection using the modified z-score (Iglewicz and Hoaglin, 1993)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.ranking import weighted_medians
from volute.operators.sizes import broadcast_or_hint, repartition_by_row_count
from volute.sources.schemas import SENSORS
from volute.sources.scratch import checkpoint, checkpoint_to_parquet

# The upper quartile of the normal distribution, which makes the score comparable to a z-score.
_MAD_SCALE_FACTOR = 0.6745
_MIN_SPREAD = 1e-9
# Target readings per salt bucket. Only pumps with more readings than this are salted.
_SLICE_READINGS = 100_000


def detect_anomalies(telemetry: DataFrame, limit: float = 3.5) -> DataFrame:
    """Return sensor values whose absolute ``score`` exceeds ``limit``, with the pump's median as ``usual_value``.

    The median and the median absolute deviation (MAD) are exact, and are computed from value counts rather than
    individual readings. A sensor with a zero or near-zero MAD has no anomalies.
    """
    readings = telemetry.filter(F.col("pump_id").isNotNull())
    counts = checkpoint_to_parquet(_value_counts(readings))
    medians = _hint_hash_join(
        weighted_medians(counts, "series", "value", "count").toDF("series", "usual")
    )
    deviations = counts.join(medians, "series", "left").withColumn(
        "value", F.abs(F.col("value") - F.col("usual"))
    )
    mads = weighted_medians(
        checkpoint_to_parquet(deviations), "series", "value", "count"
    ).toDF("series", "spread")

    stats = medians.join(mads.filter(F.col("spread") >= _MIN_SPREAD), "series")
    stats_by_sensor = F.map_from_entries(
        F.collect_list(F.struct("series.place", F.struct("usual", "spread")))
    )
    stats = _hint_hash_join(
        stats.groupBy("series.pump_id").agg(stats_by_sensor.alias("norms"))
    )
    scores = []
    for sensor_index, (sensor, column) in enumerate(SENSORS.items()):
        sensor_stats = F.try_element_at("norms", F.lit(sensor_index))
        fields = {
            "sensor": F.lit(sensor),
            "sensor_value": F.col(column),
            "usual_value": sensor_stats["usual"],
            "score": _MAD_SCALE_FACTOR
            * (F.col(column) - sensor_stats["usual"])
            / sensor_stats["spread"],
        }
        scores.append(F.struct(*(expr.alias(name) for name, expr in fields.items())))
    scored = readings.join(stats, "pump_id").select(
        "pump_id", "reading_ts", F.inline(F.array(*scores))
    )
    # Rounding is slow, so apply it only to the few scores that pass the unrounded check.
    return scored.filter(
        (F.abs("score") > limit) & (F.abs(F.round("score", 6)) > limit)
    )


def _value_counts(readings: DataFrame) -> DataFrame:
    """Count occurrences of each ``value`` per ``series`` (pump and sensor) and salt bucket.

    Logs are ordered by time, so values rarely repeat within an input partition. Repartitioning by pump and salt
    first colocates the repeated values.
    """
    bucket_counts = readings.groupBy("pump_id").agg(
        F.ceil(F.count("*") / _SLICE_READINGS).alias("slices")
    )
    salted = readings.join(
        F.broadcast(bucket_counts.filter(F.col("slices") > 1)), "pump_id", "left"
    )
    salted = salted.withColumn(
        "slice", F.pmod(F.xxhash64("reading_ts", *SENSORS.values()), F.col("slices"))
    )
    partitioned = repartition_by_row_count(
        salted, readings.count() * len(SENSORS), "pump_id", "slice"
    )
    values = partitioned.select(
        "pump_id",
        "slice",
        F.posexplode(F.array(*SENSORS.values())).alias("place", "value"),
    )
    counts = values.dropna(subset="value").groupBy(*values.columns).count()
    return counts.select(F.struct("pump_id", "place").alias("series"), "value", "count")


def _hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Checkpoint the lookup table and hint a hash join, since a skewed pump has too many rows to sort in one task."""
    return broadcast_or_hint(checkpoint(lookup), "shuffle_hash")
