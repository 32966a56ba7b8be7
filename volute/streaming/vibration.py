"""Streaming aggregation of vibration history.

Late data can change any past hour or episode, so Spark's streaming state would grow without bound.
The stored table holds the state instead, and each batch reads back only the rows it affects.
"""

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.functions.means import (
    MEAN_STATE_TYPE,
    merge_mean_states,
    mean_from_state,
    tally,
)
from volute.functions.times import hour_start
from volute.health.rules import CRITICAL_VIBRATION
from volute.operators.projection import stack
from volute.operators.sizes import fits_broadcast
from volute.sources.schemas import TELEMETRY
from volute.sources.scratch import checkpoint
from volute.sources.tables import StoredTable
from volute.streaming.job import StreamingJob


class HourlyVibration(StreamingJob):
    """Maintains the hourly mean vibration per pump. Late readings update the hour of their event time."""

    _KEY = ("pump_id", "hour_start")
    _SCHEMA = f"pump_id string, hour_start timestamp_ntz, readings bigint, vibration {MEAN_STATE_TYPE}"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.table = StoredTable(
            spark, path, self._SCHEMA, self._KEY, time="hour_start"
        )

    def initialise(self) -> None:
        self.table.create_if_missing()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=TELEMETRY.key).withColumn(
            "hour_start", hour_start(F.col("reading_ts"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = [
            F.count("*").alias("readings"),
            tally("pump_vibration_rms").alias("vibration"),
        ]
        # Most hours have a single reading, so partial aggregation before the shuffle would only widen the rows.
        batch_totals = (
            batch.repartition(*self._KEY).groupBy(*self._KEY).agg(*aggregations)
        )
        # Persist the totals to disk and reuse them for the key lookup, so the batch is read only once. Re-read small
        # batches instead: Spark does not coalesce cached partitions, and each would become a tiny file.
        keys = (
            batch
            if fits_broadcast(batch)
            else batch_totals.persist(StorageLevel.DISK_ONLY)
        )
        try:
            self.table.upsert(
                self._added_up(batch_totals, self.table.read_keys(keys)), batch_id
            )
        finally:
            batch_totals.unpersist()

    def _added_up(self, batch_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
        previous_state = stored_totals.select(
            *self._KEY, F.struct("readings", "vibration").alias("stored")
        )
        return batch_totals.join(
            previous_state.hint("merge"), list(self._KEY), "left"
        ).select(
            *self._KEY,
            (F.col("readings") + F.coalesce("stored.readings", F.lit(0))).alias(
                "readings"
            ),
            merge_mean_states(F.col("vibration"), F.col("stored.vibration")).alias(
                "vibration"
            ),
        )

    def read(self) -> DataFrame:
        mean = mean_from_state(F.col("vibration")).alias("avg_vibration")
        return self.table.read().select("pump_id", "hour_start", "readings", mean)


class VibrationEpisodes(StreamingJob):
    """Sessionizes readings above ``threshold`` into episodes, with at most ``gap`` between consecutive readings.

    Each episode is one row, and therefore one alert. A late reading may extend an episode or merge two. Episodes are
    keyed by end time, so a batch skips those that ended more than ``gap`` before it and writes only those it affects.
    """

    _KEY = ("pump_id", "ended_at")
    _SCHEMA = "pump_id string, started_at timestamp_ntz, ended_at timestamp_ntz, readings bigint, peak_vibration double"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = CRITICAL_VIBRATION,
        gap: timedelta = timedelta(hours=24),
    ):
        super().__init__(path)
        self.threshold = threshold
        self.gap = gap
        self.table = StoredTable(
            spark,
            path,
            f"{self._SCHEMA}, superseded boolean",
            self._KEY,
            time="ended_at",
        )

    def initialise(self) -> None:
        self.table.create_if_missing()

    def prepare(self, stream: DataFrame) -> DataFrame:
        critical_readings = stream.dropna(subset=TELEMETRY.key).filter(
            F.col("pump_vibration_rms") > self.threshold
        )
        return critical_readings.select(
            "pump_id",
            F.col("reading_ts").alias("started_at"),
            F.col("reading_ts").alias("ended_at"),
            F.lit(1).alias("readings"),
            F.col("pump_vibration_rms").alias("peak_vibration"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Readings in a tumbling window as wide as the gap always share an episode. Pre-aggregating them leaves
        # at most one row per pump and window, regardless of the reporting frequency.
        time_bucket = F.window(
            "started_at", f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        incoming = checkpoint(_merge_episodes(batch.withColumn("spell", time_bucket)))
        start_date = incoming.agg(
            (F.min("started_at") - F.lit(self.gap)).cast("date")
        ).first()[0]
        if start_date is None:
            return
        bounds = incoming.select(
            "pump_id",
            F.col("started_at") - F.lit(self.gap),
            F.col("ended_at") + F.lit(self.gap),
        )
        overlaps = F.expr(
            "pump_id = pump AND ended_at >= earliest AND started_at <= latest"
        )
        recent_episodes = _standing(self.table.read_from(start_date))
        affected = recent_episodes.join(
            bounds.toDF("pump", "earliest", "latest"), overlaps, "left_semi"
        )

        pump_window = Window.partitionBy("pump_id").orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            pump_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = (
            affected.unionByName(incoming)
            .withColumn(
                "after_pause", F.col("started_at") > max_previous_end + F.lit(self.gap)
            )
            .withColumn("spell", F.count_if("after_pause").over(pump_window))
        )
        episodes = checkpoint(_merge_episodes(sessionized))
        superseded = affected.join(episodes, list(self._KEY), "left_anti").withColumn(
            "superseded", F.lit(True)
        )
        self.table.upsert(stack([episodes, superseded]), batch_id)

    def read(self) -> DataFrame:
        return _standing(self.table.read())


def _standing(episodes: DataFrame) -> DataFrame:
    return episodes.filter(F.col("superseded").isNull()).drop("superseded")


def _merge_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Aggregate partial episodes into one row per pump and session key (``spell``)."""
    return (
        partial_episodes.groupBy("pump_id", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak_vibration").alias("peak_vibration"),
        )
        .drop("spell")
    )
