"""Streaming tables with one row per pump. Spark manages their state, which grows with fleet size, not over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.health.risk import RISK_SENSORS, assess_risk
from volute.health.rules import STANDARD_POLICY, RiskPolicy
from volute.health.summary import (
    deduplicate_register,
    compute_sensor_means,
    build_service_records,
    with_incident_totals,
    with_warranty_days,
)
from volute.operators.projection import create_empty_df
from volute.operators.sizes import broadcast_if_small
from volute.sources.schemas import SENSORS, TELEMETRY
from volute.sources.scratch import checkpoint
from volute.sources.tables import StoredTable
from volute.streaming.job import StreamingJob


class _LiveMeans(StreamingJob):
    """Joins the asset register to lifetime sensor means. Each batch upserts only the pumps it contains.

    The register snapshot is refreshed on each start. Means for unregistered pumps are also stored, but are hidden
    from reads until those pumps are registered.
    """

    output_mode = "update"
    sensors = tuple(SENSORS)

    def __init__(self, path: str, assets: DataFrame):
        super().__init__(path)
        self._entries = checkpoint(assets.withColumn("listed", F.lit(True)))
        self._no_means = compute_sensor_means(
            create_empty_df(assets.sparkSession, TELEMETRY.ddl), self.sensors
        )
        schema = self._all_rows(self._no_means).schema.toNullable()
        self.table = StoredTable(
            assets.sparkSession, path, schema.toDDL(), key=["pump_id"]
        )

    def initialise(self) -> None:
        means = (
            self.table.read().select(*self._no_means.columns).distinct()
            if self.table.exists()
            else self._no_means
        )
        self.table.replace(self._all_rows(means.dropna(subset="pump_id")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_sensor_means(stream, self.sensors)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if the whole batch is evaluated, so checkpoint in case the write is skipped.
        self.table.upsert(self._changed_rows(checkpoint(batch)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().filter("listed").drop("listed")

    def _all_rows(self, means: DataFrame) -> DataFrame:
        return self._completed(self._entries.join(means, "pump_id", "full"))

    def _changed_rows(self, means: DataFrame) -> DataFrame:
        """Build the rows to upsert, semi-joining the register first so a small batch shuffles only its own pumps."""
        batch_assets = self._entries.join(
            broadcast_if_small(means.select("pump_id")), "pump_id", "left_semi"
        )
        return self._completed(batch_assets.join(means, "pump_id", "right"))

    def _completed(self, df: DataFrame) -> DataFrame:
        return df


class LiveHealth(_LiveMeans):
    """Updates the health summary as readings arrive. The other input tables are static while the job runs."""

    def __init__(
        self,
        path: str,
        assets: DataFrame,
        incidents: DataFrame,
        faults: DataFrame,
        as_of: date | None = None,
    ):
        self.as_of = as_of
        super().__init__(path, build_service_records(assets, incidents, faults, as_of))

    def read(self) -> DataFrame:
        """Return the summary with warranty days relative to ``as_of``, defaulting to the date at read time."""
        return with_warranty_days(super().read(), self.as_of)


class LiveRisk(_LiveMeans):
    """Updates each pump's risk score, category and recommended action as readings arrive."""

    sensors = RISK_SENSORS

    def __init__(
        self,
        path: str,
        assets: DataFrame,
        incidents: DataFrame,
        policy: RiskPolicy = STANDARD_POLICY,
    ):
        self.policy = policy
        super().__init__(
            path, with_incident_totals(deduplicate_register(assets), incidents)
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        return assess_risk(df, self.policy, keep=["listed"])


class LatestReadings(StreamingJob):
    """Tracks each pump's latest reading. A pump is ``silent`` if it lags the fleet's latest by over ``max_lag``."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, max_lag: timedelta = timedelta(hours=24)
    ):
        super().__init__(path)
        self.patience = max_lag
        self.table = StoredTable(spark, path, TELEMETRY.ddl, key=["pump_id"])

    def initialise(self) -> None:
        self.table.create_if_missing()

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Break timestamp ties by sensor values, so the result does not depend on arrival order.
        latest = F.max(F.struct("reading_ts", *SENSORS.values())).alias("newest")
        return (
            stream.dropna(subset=TELEMETRY.key)
            .groupBy("pump_id")
            .agg(latest)
            .select("pump_id", "newest.*")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write replayed batches again: the upsert is idempotent, and running it lets Spark commit its state.
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        latest_readings = self.table.read()
        cutoff = latest_readings.agg(
            F.max("reading_ts") - F.lit(self.patience)
        ).scalar()
        return latest_readings.withColumn("silent", F.col("reading_ts") < cutoff)
