"""Tests for metrics by dimension: filtering, request validation and avoiding double counting."""

import pytest
from pyspark.sql import functions as F

from tests.build import parse_timestamp, day, write_fleet
from tests.compare import assert_rows, to_tuples
from volute.metrics import model, queries
from volute.metrics.requests import evaluate_requests
from volute.metrics.slicing import select_fact_rows, compute_metrics
from volute.sources.fleet import Fleet


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    data_dir = write_fleet(
        tmp_path_factory.mktemp("metrics"),
        assets=[("A", "M", 1.0, 1.0, None, 100)] * 3
        + [("B", "M", 1.0, 1.0, None, 300), ("C", "N")],
        telemetry=[("A", parse_timestamp("2024-01-01"), 1.0)] * 3
        + [("B", parse_timestamp("2024-01-02"), 5.0), ("X", None, 9.0)],
        incidents=[("I", "A", day("2024-01-09"), "LEAK", "HIGH")]
        + [("J", "B", None, "LEAK", "LOW")] * 4,
        fault_codes=[("F", "Hot", "MOTOR")] * 2,
        faults=[("1", "A", "F"), ("2", "A", "F"), ("3", "C", "unlisted")],
    )
    return Fleet(spark, data_dir)


def test_metrics_from_multiple_tables_avoid_join_fan_out(fleet):
    result = compute_metrics(
        fleet,
        ["avg_vibration", "total_incidents", "total_faults", "avg_service_age"],
        by=["model"],
    )
    assert_rows(
        result,
        [("M", 2.0, 5, 2, 200.0), ("N", None, 0, 1, None), (None, 9.0, 0, 0, None)],
    )


@pytest.mark.parametrize(
    ("metric", "filters", "expected"),
    [
        ("avg_vibration", {}, 3.4),
        ("avg_vibration", {"model": "M", "vibration": lambda value: value > 1}, 5.0),
        ("readings", {"model": None}, 1),
        ("total_incidents", {"patient_impact": ["HIGH", "CRITICAL"]}, 1),
        (
            "total_faults",
            {"component": "MOTOR", "service_age": lambda age: age < 200},
            2,
        ),
        ("total_faults", {"model": "absent"}, 0),
    ],
)
def test_filters_apply_before_aggregating(fleet, metric, filters, expected):
    assert to_tuples(compute_metrics(fleet, [metric], filters=filters)) == [(expected,)]


@pytest.mark.parametrize(
    "count", ["readings", "total_incidents", "total_faults", "pumps"]
)
def test_counts_grouped_by_all_dimensions_sum_to_total(spark, awkward_dir, count):
    fleet = Fleet(spark, awkward_dir)
    fact_table = model.METRICS[count].subject
    dimensions = sorted(
        {
            name
            for source in (fact_table, *fact_table.related)
            for name in source.dimensions
        }
    )
    assert (
        compute_metrics(fleet, [count], dimensions).agg(F.sum(count)).first()[0]
        == compute_metrics(fleet, [count]).first()[0]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"metrics": ["avg_vibration"], "by": ["incident_type"]},
        {"metrics": ["avg_vibration"], "by": ["vibration"]},
        {"metrics": ["avg_service_age"], "by": ["reading_date"]},
        {"metrics": ["total_faults", "total_incidents"], "by": ["component"]},
        {"metrics": ["total_incidents"], "filters": {"reset_method": "A"}},
        {"metrics": ["happiness"]},
    ],
)
def test_rejects_unknown_metrics_and_unrelated_dimensions(fleet, arguments):
    with pytest.raises(ValueError):
        compute_metrics(fleet, **arguments)


def test_fact_rows_are_not_dropped_or_duplicated(fleet):
    result = select_fact_rows(
        fleet,
        model.INCIDENTS,
        ["incident_month", "model", "incident_count"],
        F.col("pump_id") == "A",
    )
    assert to_tuples(result) == [(day("2024-01-01"), "M", 1)]


def test_components_are_sorted_by_fault_count_descending(spark, sample_dir):
    counts = [
        row.fault_count
        for row in queries.faults_by_component(spark, sample_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_duplicate_fault_is_not_counted_as_repeat_failure(spark, tmp_path):
    faults = [
        ("1", "A", "F"),
        ("1", "A", "F"),
        ("2", "B", "F"),
        ("3", "B", "G"),
        ("4", None, "F"),
        ("5", None, "F"),
    ]
    codes = [("F", None, "MOTOR"), ("F", None, "SEAL"), ("G", None, "SEAL")]
    data_dir = write_fleet(
        tmp_path, assets=[("A", "M"), ("B", "M")], fault_codes=codes, faults=faults
    )
    assert_rows(
        queries.component_failure_patterns(spark, data_dir),
        [("M", "SEAL", 4, 2, 1), (None, "SEAL", 2, 0, 0)],
    )


def test_vibration_ranking_breaks_ties_by_id_and_excludes_unknown_pumps(
    spark, tmp_path
):
    levels = {
        "B": [4.9, 5.2, 4.9],
        "A": [5.0, None],
        "silent": [None],
        "unlisted": [9.0],
    }
    assets = [("A", "M", 0.0, 0.0, None, age) for age in (7, None, 3)] + [
        ("B",),
        ("silent",),
    ]
    readings = [(pump, None, level) for pump in levels for level in levels[pump]]
    result = queries.top_vibration_pumps(
        spark, write_fleet(tmp_path, assets=assets, telemetry=readings)
    )
    assert_rows(result, [(1, "A", 5.0, 5.0, 7), (2, "B", 5.0, 5.2, None)])


@pytest.mark.parametrize(
    "wrong",
    [
        '"by": "incident_type"',
        '"filters": {"component": "SEAL"}',
        '"filters": {"model": {"~": "M"}}',
        '"top": 3',
    ],
)
def test_invalid_request_error_includes_request_name(fleet, wrong):
    with pytest.raises(ValueError, match="'mine'"):
        evaluate_requests(
            fleet, f'{{"mine": {{"metrics": ["avg_vibration"], {wrong}}}}}'
        )
