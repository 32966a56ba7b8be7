"""Models that predict when a pump's next incident will occur, trained on the symptoms preceding past incidents."""

from abc import ABC, abstractmethod

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.models.linear import LinearModel
from volute.models.weeks import clip, chronological_window

# Each pump's first weeks are excluded from training because they have no baseline yet.
WARM_UP_WEEKS = 4
BASELINE_WEEKS = 12


def with_baselines(weekly_df: DataFrame) -> DataFrame:
    """Add rolling and cumulative baseline columns, computed from the current and earlier weeks only."""
    pump_window = chronological_window()
    baseline_window = pump_window.rowsBetween(1 - BASELINE_WEEKS, 0)
    return weekly_df.withColumns(
        {
            "best_vibration": F.min("vibration").over(baseline_window),
            "best_flow_rate": F.max("flow_rate").over(baseline_window),
            "best_pressure": F.max("pressure").over(baseline_window),
            "previous_vibration": F.avg("vibration").over(
                pump_window.rowsBetween(-3, -1)
            ),
            "recent_faults": F.sum("faults").over(pump_window.rowsBetween(-1, 0)),
            **{
                f"usual_{name}": F.avg(name).over(pump_window)
                for name in ("vibration", "readings", "faults", "incidents")
            },
        }
    )


def build_symptom_features() -> dict[str, Column]:
    """Return the feature expressions, keyed by name, to evaluate on the output of ``with_baselines``."""

    def relative_change(
        value_col: str, baseline_col: str, lower: float, upper: float
    ) -> Column:
        return clip(F.try_divide(value_col, baseline_col) - 1, lower, upper)

    symptoms = {
        "vibration_above_best": relative_change("vibration", "best_vibration", 0, 1),
        "vibration_starting_to_rise": relative_change(
            "vibration", "best_vibration", 0, 0.3
        ),
        "vibration_still_rising": relative_change(
            "vibration", "previous_vibration", 0, 0.1
        ),
        "vibration_above_usual": relative_change(
            "vibration", "usual_vibration", -0.5, 1
        ),
        "flow_below_best": -relative_change("flow_rate", "best_flow_rate", -0.2, 0),
        "pressure_below_best": -relative_change("pressure", "best_pressure", -0.06, 0),
        "recent_faults": F.log1p("recent_faults"),
        "extra_readings": F.log1p("readings") - F.log1p("usual_readings"),
    }
    # An incident triggers a repair, so zero out that week's symptoms: they do not predict the next incident.
    repaired = (F.col("incidents") > 0).cast("double")
    return {name: symptom * (1 - repaired) for name, symptom in symptoms.items()} | {
        "just_repaired": repaired,
        "not_reporting": F.col("vibration").isNull().cast("double"),
        "incidents_per_year": F.log1p(F.col("usual_incidents") * 52),
        "faults_per_year": F.log1p(F.col("usual_faults") * 52),
        "usual_vibration": clip(F.col("usual_vibration"), 0, 10),
        "service_years": clip(F.col("service_age_days") / 365, 0, 30),
    }


class _NextIncidentModel(ABC):
    """Base class for logistic models whose label, in [0, 1], is derived from the days until the next incident.

    ``train`` and ``predict`` take the output of ``build_weekly_history``, including incidents and faults.
    """

    def __init__(self, spark: SparkSession, path: str, horizon_days: int):
        self.weights = LinearModel(spark, path)
        self.horizon_days = horizon_days

    def train(self, weekly_df: DataFrame) -> None:
        """Fit on the weeks whose full horizon falls before the cutoff, and save the weights."""
        future_window = (
            Window.partitionBy("pump_id")
            .orderBy("week")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        incident_day = F.col("first_incident") - 7 * (F.col("week") + 1)
        days_to_incident = F.least(
            F.min(incident_day).over(future_window) + 7 * F.col("week"),
            F.lit(self.horizon_days),
        )
        train_df = (
            with_baselines(weekly_df)
            .withColumn("label", self._outcome(days_to_incident))
            .filter(
                (7 * F.col("week") >= self.horizon_days)
                & (F.col("earlier_weeks") >= WARM_UP_WEEKS)
            )
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-5, tol=1e-2, maxIter=12
        )
        self.weights.fit(estimator, train_df, build_symptom_features())

    def predict(self, weekly_df: DataFrame) -> DataFrame:
        """Return one prediction per pump, using its features at the cutoff and the saved weights."""
        prediction = 1 / (
            1 + F.exp(-self.weights.weighted_sum(build_symptom_features()))
        )
        return (
            with_baselines(weekly_df)
            .filter(F.col("week") == 0)
            .select("pump_id", self._report(prediction))
        )

    @abstractmethod
    def _outcome(self, days_to_incident: Column) -> Column:
        """Return the training label for ``days_to_incident``, which is already capped at the horizon."""

    @abstractmethod
    def _report(self, prediction: Column) -> Column:
        """Convert the prediction to the model's output column."""


class FailureModel(_NextIncidentModel):
    """Predicts each pump's ``failure_probability``: the probability of an incident within the horizon."""

    def __init__(self, spark: SparkSession, path: str, horizon_days: int = 30):
        super().__init__(spark, path, horizon_days)

    def _outcome(self, days_to_incident: Column) -> Column:
        return days_to_incident < self.horizon_days

    def _report(self, prediction: Column) -> Column:
        return prediction.alias("failure_probability")


class RemainingLifeModel(_NextIncidentModel):
    """Predicts each pump's expected ``remaining_days`` until its next incident, capped at the horizon."""

    def __init__(self, spark: SparkSession, path: str, horizon_days: int = 90):
        super().__init__(spark, path, horizon_days)

    def _outcome(self, days_to_incident: Column) -> Column:
        return days_to_incident / self.horizon_days

    def _report(self, prediction: Column) -> Column:
        return (prediction * self.horizon_days).alias("remaining_days")
