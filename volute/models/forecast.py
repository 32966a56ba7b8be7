"""Daily vibration forecasts over a horizon of a few weeks.

A single fleet-wide regression predicts the change from a pump's current level: upward trends tend to
continue, and a level far above the pump's recent minimum tends to end in a repair. Pooling lets pumps
with sparse telemetry benefit from those that report frequently.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.models.linear import LinearModel
from volute.models.weeks import clip, chronological_window

# Changes are clipped to this fraction of the current level so that spikes do not dominate the fit.
_MAX_CHANGE = 0.2
_SPIKE_FACTOR = 2


def _with_vibration_level(weekly_df: DataFrame) -> DataFrame:
    pump_window = chronological_window()
    # A trimmed mean needs at least three readings, so skip weeks with fewer if they look like a spike.
    prior_mean = F.avg("vibration").over(
        pump_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spike = (
        (F.col("readings") <= 2)
        & (prior_mean > 0)
        & (F.col("vibration") > _SPIKE_FACTOR * prior_mean)
    )
    return weekly_df.withColumns(
        {
            "level": F.last(
                F.when(is_spike, None).otherwise(F.col("vibration")), ignorenulls=True
            ).over(pump_window),
            "week_before": F.lag("vibration").over(pump_window),
            "month_before": F.avg("vibration").over(pump_window.rowsBetween(-4, -1)),
            "best": F.min("vibration").over(pump_window.rowsBetween(-11, 0)),
            "usual": F.avg("vibration").over(pump_window),
        }
    )


def _build_features() -> dict[str, Column]:
    features = {}
    for baseline in ("week_before", "month_before", "best", "usual"):
        relative_diff = F.try_divide(baseline, "level") - 1
        features |= {
            f"above_{baseline}": -clip(relative_diff, -1, 0),
            f"below_{baseline}": clip(relative_diff, 0, 0.3),
        }
    del features["below_best"]
    return features | {
        f"{name}_per_day": feature * F.col("days_ahead")
        for name, feature in features.items()
    }


class VibrationForecaster:
    """Vibration forecasting model stored at ``path``. Its methods take the output of ``build_weekly_history``."""

    def __init__(self, spark: SparkSession, path: str, horizon_weeks: int = 2):
        self.weights = LinearModel(spark, path)
        self.horizon_weeks = horizon_weeks

    def train(self, weekly_df: DataFrame) -> None:
        # Use each future week's value as the target for the middle day of that week.
        targets = [
            F.struct(
                F.lit(7 * weeks_ahead - 4).alias("days_ahead"),
                F.lead("vibration", weeks_ahead)
                .over(chronological_window())
                .alias("actual"),
            )
            for weeks_ahead in range(1, self.horizon_weeks + 1)
        ]
        train_df = (
            _with_vibration_level(weekly_df)
            .withColumn("outcomes", F.array(*targets))
            .select("*", F.inline("outcomes"))
            .filter(F.col("actual").isNotNull() & (F.col("level") > 0))
            .withColumn(
                "label",
                clip(F.try_divide("actual", "level") - 1, -_MAX_CHANGE, _MAX_CHANGE),
            )
        )
        self.weights.fit(
            LinearRegression(solver="normal", regParam=1e-4),
            train_df,
            _build_features(),
        )

    def predict(self, weekly_df: DataFrame, cutoff: date) -> DataFrame:
        """Return daily forecasts over the horizon, starting at ``cutoff``, for each pump with vibration history."""
        relative_change = clip(
            self.weights.weighted_sum(_build_features()), -_MAX_CHANGE, _MAX_CHANGE
        )
        return (
            _with_vibration_level(weekly_df)
            .filter((F.col("week") == 0) & F.col("level").isNotNull())
            .withColumn(
                "days_ahead",
                F.explode(F.sequence(F.lit(0), F.lit(7 * self.horizon_weeks - 1))),
            )
            .select(
                "pump_id",
                F.date_add(F.lit(cutoff), "days_ahead").alias("forecast_date"),
                F.greatest(F.col("level") * (1 + relative_change), F.lit(0.0)).alias(
                    "forecast_vibration"
                ),
            )
        )
