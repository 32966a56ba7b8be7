"""Tests for the ML models, evaluated on held-out historical data."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import accuracy
from tests.awkward import generate_edge_case_tables
from tests.build import parse_timestamp, day, make_df, write_fleet
from tests.compare import assert_rows, to_tuples
from volute.models import queries
from volute.models.embeddings import TextEmbedder
from volute.models.failure import FailureModel
from volute.models.weeks import build_weekly_history
from volute.sources.fleet import Fleet
from volute.sources.scratch import checkpoint

CUTOFF = date(2024, 11, 1)


def load_weekly_history(spark, data_dir):
    fleet = Fleet(spark, data_dir)
    return build_weekly_history(
        fleet.assets, fleet.telemetry, CUTOFF, fleet.incidents, fleet.faults
    )


def test_failure_model_is_accurate_and_predicts_identically_after_reload(
    spark, sample_dir, tmp_path
):
    predictions = queries.failure_model_training(
        spark, sample_dir, model_dir=str(tmp_path)
    )
    auc, bias = accuracy.failure_scores(predictions, sample_dir)
    assert auc >= 0.9 and bias <= 0.05
    assert_rows(
        FailureModel(spark, str(tmp_path)).predict(
            load_weekly_history(spark, sample_dir)
        ),
        to_tuples(predictions),
    )


def test_saved_model_scores_later_months_without_retraining(
    spark, sample_dir, tmp_path
):
    queries.failure_model_training(
        spark, sample_dir, queries.SCORING_DATES[0], str(tmp_path)
    )
    model_files = sorted(tmp_path.rglob("*"))
    monthly_scores = checkpoint(queries.failure_model_scoring(spark, sample_dir))
    for as_of in queries.SCORING_DATES:
        auc, bias = accuracy.failure_scores(
            monthly_scores.filter(F.col("as_of") == as_of), sample_dir, as_of
        )
        assert auc >= 0.8 and bias <= 0.1
    november_scores = queries.failure_model_scoring(
        spark, sample_dir, CUTOFF, str(tmp_path)
    )
    assert_rows(
        november_scores, to_tuples(monthly_scores.filter(F.col("as_of") == CUTOFF))
    )
    assert sorted(tmp_path.rglob("*")) == model_files


def test_failure_type_prediction_meets_accuracy_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert (
        accuracy.type_accuracy(
            queries.failure_type_prediction(spark, data_dir), data_dir
        )
        >= 0.6
    )


def test_failure_type_falls_back_to_pre_cutoff_majority_class_without_training_data(
    spark, tmp_path
):
    incidents = [("I", "unlisted", day("2024-10-31"), "LEAK")]
    incidents += [("J", "A", CUTOFF, "FIRE"), ("K", "A", None, "FIRE")] * 2
    data_dir = write_fleet(
        tmp_path, assets=[("A",), ("A",), (None,)], incidents=incidents
    )
    assert_rows(queries.failure_type_prediction(spark, data_dir), [("A", "LEAK")])


def test_remaining_life_estimate_beats_best_constant_baseline(spark, sample_dir):
    assert (
        accuracy.remaining_life_error(
            queries.remaining_life_estimate(spark, sample_dir), sample_dir
        )
        <= 0.6
    )


def test_vibration_forecast_beats_per_pump_mean_baseline(spark, sample_dir):
    assert (
        accuracy.forecast_error(
            queries.vibration_forecast(spark, sample_dir), sample_dir
        )
        <= 0.7
    )


def test_weekly_history_does_not_leak_data_on_or_after_cutoff(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    for name, time_index, cutoff in [
        ("telemetry", 1, parse_timestamp("2024-11-01")),
        ("incidents", 2, CUTOFF),
        ("faults", 3, CUTOFF),
    ]:
        tables[name] = [
            row for row in tables[name] if row[time_index] and row[time_index] < cutoff
        ]
    assert_rows(
        load_weekly_history(spark, awkward_dir),
        to_tuples(load_weekly_history(spark, write_fleet(tmp_path, **tables))),
    )


def test_weekly_history_fills_gaps_and_is_robust_to_single_outlier(spark, tmp_path):
    readings = [
        ("A", parse_timestamp("2024-10-31 23:59"), level) for level in (2.0, 3.0, 40.0)
    ] + [("A", parse_timestamp("2024-10-17"), 1.0)]
    incidents = [("I", "A", day("2024-10-27"))]
    data_dir = write_fleet(
        tmp_path, assets=[("A",), ("B",)], telemetry=readings, incidents=incidents
    )
    weekly_history = load_weekly_history(spark, data_dir).select(
        "pump_id", "week", "readings", "vibration", "first_incident"
    )
    assert_rows(
        weekly_history,
        [
            ("A", 2, 1, 1.0, None),
            ("A", 1, 0, None, None),
            ("A", 0, 3, 3.0, 2),
            ("B", 0, 0, None, None),
        ],
    )


def test_six_years_of_daily_readings_are_bucketed_into_correct_weeks(spark, tmp_path):
    readings = [
        ("A", parse_timestamp("2024-10-31") - timedelta(days=days), 2.0)
        for days in range(7 * 313)
    ]
    weekly_history = load_weekly_history(
        spark, write_fleet(tmp_path, assets=[("A",)], telemetry=readings)
    )
    assert_rows(
        weekly_history.select("week", "readings"), [(week, 7) for week in range(313)]
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, sample_dir):
    converged_fraction, unexplained_variance = accuracy.cluster_scores(
        queries.pump_condition_clusters(spark, sample_dir), sample_dir
    )
    assert converged_fraction >= 0.98 and unexplained_variance <= 0.5


def test_five_distinct_conditions_produce_five_clusters(spark, tmp_path):
    levels = [1.0] * 200 + [1.01, 1.02, 1.03, 30.0]
    readings = [
        (f"P{n}", None, level, 45.0, 110.0, 2.0) for n, level in enumerate(levels)
    ]
    data_dir = write_fleet(
        tmp_path, assets=[row[:1] for row in readings], telemetry=readings
    )
    assert accuracy.cluster_scores(
        queries.pump_condition_clusters(spark, data_dir), data_dir
    ) == pytest.approx((1, 0))


def test_embeddings_group_similar_failures_and_handle_unseen_text(
    spark, sample_dir, tmp_path
):
    vectors = queries.report_embedding_training(
        spark, sample_dir, model_dir=str(tmp_path)
    )
    assert accuracy.embedding_agreement(vectors, sample_dir) >= 0.9

    report = (
        Fleet(spark, sample_dir).reports.join(vectors.dropna(), "file_name").first()
    )
    texts = make_df(
        spark, [(report.content,), ("xylophone 12",), ("?!",), (None,)], text="string"
    )
    embedding = TextEmbedder(spark, str(tmp_path / "word_vectors")).embedding(
        F.col("text")
    )
    report_vector, oov_vector, no_tokens_vector, null_text_vector = (
        vector for (vector,) in to_tuples(texts.select(embedding))
    )
    assert report_vector == report.embedding and np.linalg.norm(
        oov_vector
    ) == pytest.approx(1)
    assert no_tokens_vector is None and null_text_vector is None


def test_embeddings_distinguish_rare_words_in_large_vocabulary(spark, tmp_path):
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrtvwxz", repeat=3)]
    common_texts = [(" ".join(words[start::50]),) for start in range(50)] * 3
    rare_texts = make_df(
        spark, [("impeller cavitation",), ("stator winding burnout",)], content="string"
    )
    embedder = TextEmbedder(spark, str(tmp_path))
    embedder.train(make_df(spark, common_texts, content="string").union(rare_texts))
    (first_vector,), (second_vector,) = to_tuples(
        rare_texts.select(embedder.embedding(F.col("content")))
    )
    assert len(words) > 5_000 and abs(np.dot(first_vector, second_vector)) < 0.9
