"""Predefined training jobs for the fleet data in ``data_dir``.

Each job saves its model under ``model_dir`` (a scratch path by default) and then predicts with the saved
model. The default cutoffs hold out the most recent data so that predictions can be evaluated.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.models.conditions import cluster_pumps_by_condition
from volute.models.failure import FailureModel, RemainingLifeModel
from volute.models.failure_types import predict_failure_types
from volute.models.forecast import VibrationForecaster
from volute.models.weeks import build_weekly_history
from volute.operators.concurrency import run_concurrently
from volute.operators.projection import stack
from volute.search.learned import LearnedVectors
from volute.sources.fleet import Fleet
from volute.sources.schemas import REPORT_VECTORS
from volute.sources.scratch import checkpoint, new_scratch_path

SCORING_DATES = (date(2024, 9, 1), date(2024, 10, 1), date(2024, 11, 1))


def _build_checkpointed_history(fleet: Fleet, cutoff: date) -> DataFrame:
    return checkpoint(
        build_weekly_history(
            fleet.assets, fleet.telemetry, cutoff, fleet.incidents, fleet.faults
        )
    )


def failure_model_training(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 11, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on data before ``cutoff`` and predict each pump's incident probability for the next 30 days."""
    weekly_df = _build_checkpointed_history(Fleet(spark, data_dir), cutoff)
    model = FailureModel(spark, model_dir or new_scratch_path(spark, "failure-model"))
    model.train(weekly_df)
    return model.predict(weekly_df)


def failure_model_scoring(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each pump's 30-day incident probability with a saved model, at ``as_of`` or else each of ``SCORING_DATES``.

    The model in ``model_dir`` is not modified. If omitted, a model is trained on data before the first scoring date.
    """
    fleet = Fleet(spark, data_dir)
    scoring_dates = [as_of] if as_of else SCORING_DATES
    histories = dict(
        zip(
            scoring_dates,
            run_concurrently(
                spark,
                [
                    partial(_build_checkpointed_history, fleet, day)
                    for day in scoring_dates
                ],
            ),
        )
    )
    model = FailureModel(spark, model_dir or new_scratch_path(spark, "failure-model"))
    if model_dir is None:
        model.train(histories[scoring_dates[0]])
    scores_df = stack(
        model.predict(weekly_df).withColumn("as_of", F.lit(day))
        for day, weekly_df in histories.items()
    )
    return scores_df.select("pump_id", "as_of", "failure_probability")


def failure_type_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict each pump's most likely incident type, given an incident in the 30 days from ``cutoff``."""
    return predict_failure_types(Fleet(spark, data_dir), cutoff)


def remaining_life_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 9, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the number of days from ``cutoff`` until each pump's next incident, capped at 90."""
    weekly_df = _build_checkpointed_history(Fleet(spark, data_dir), cutoff)
    model = RemainingLifeModel(
        spark, model_dir or new_scratch_path(spark, "life-model")
    )
    model.train(weekly_df)
    return model.predict(weekly_df)


def vibration_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 11, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each pump's daily mean vibration for the 14 days from ``cutoff``."""
    fleet = Fleet(spark, data_dir)
    weekly_df = checkpoint(build_weekly_history(fleet.assets, fleet.telemetry, cutoff))
    model = VibrationForecaster(
        spark, model_dir or new_scratch_path(spark, "forecast-model")
    )
    model.train(weekly_df)
    return model.predict(weekly_df, cutoff)


def pump_condition_clusters(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Cluster pumps with similar sensor readings."""
    fleet = Fleet(spark, data_dir)
    return cluster_pumps_by_condition(fleet.assets, fleet.telemetry, k)


def report_embedding_training(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train semantic search embeddings on the report text and store them as ``report_vectors``."""
    embeddings = LearnedVectors(
        spark, model_dir or new_scratch_path(spark, "text-model")
    ).train(Fleet(spark, data_dir))
    return embeddings.table.read().select(*REPORT_VECTORS.columns)
