"""Tests for the health summary and risk rules, using hand-computed expected values."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.build import parse_timestamp, day, write_fleet
from tests.compare import assert_rows, to_tuples
from volute.health import queries
from volute.health.risk import assess_failure_risk
from volute.health.rules import STANDARD_POLICY, ThresholdRules, Thresholds
from volute.health.summary import with_warranty_days
from volute.sources.fleet import Fleet

# Each case is ((vibration, flow, age, incidents), (score, category, first word of the action, risk factor)).
CASES = [
    ((3.5, 42.0, 900, 1), (25, "LOW", "Continue", None)),
    ((3.51, 45.0, 100, 0), (40, "LOW", "Continue", None)),
    ((4.0, 45.0, 100, 0), (40, "LOW", "Continue", None)),
    ((4.01, 45.0, 100, 0), (55, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((4.5, 45.0, 100, 0), (55, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((4.51, 45.0, 100, 0), (70, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((5.0, 45.0, 1300, 0), (70, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((5.01, 30.0, 1200, 0), (70, "HIGH", "Plan", "CRITICAL_VIBRATION")),
    ((5.01, 45.0, 1201, 0), (85, "HIGH", "Plan", "CRITICAL_VIBRATION")),
    ((5.5, 45.0, 1401, 0), (85, "HIGH", "Plan", "CRITICAL_VIBRATION")),
    ((5.51, 45.0, 1400, 0), (85, "HIGH", "Schedule", "CRITICAL_VIBRATION")),
    ((5.51, 45.0, 1401, 3), (95, "HIGH", "Schedule", "CRITICAL_VIBRATION")),
    ((5.51, 45.0, None, 0), (70, "HIGH", "Schedule", "CRITICAL_VIBRATION")),
    ((2.0, 41.99, 100, 0), (25, "LOW", "Continue", "ELEVATED_RISK")),
    ((2.0, 40.0, 100, 0), (25, "LOW", "Continue", "ELEVATED_RISK")),
    ((2.0, 39.99, 100, 0), (25, "LOW", "Inspect", "LOW_FLOW")),
    ((2.0, 45.0, 1100, 0), (40, "LOW", "Continue", None)),
    ((2.0, 45.0, 1101, 0), (55, "MEDIUM", "Continue", None)),
    ((2.0, 45.0, 1200, 0), (55, "MEDIUM", "Continue", None)),
    ((2.0, 45.0, 1300, 0), (55, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((2.0, 45.0, 1301, 0), (70, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((2.0, 45.0, 1400, 0), (70, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((2.0, 45.0, 1401, 3), (70, "HIGH", "Consider", "HIGH_SERVICE_AGE")),
    ((2.0, 45.0, 900, 2), (60, "MEDIUM", "Continue", "ELEVATED_RISK")),
    ((2.0, 45.0, 900, 3), (75, "HIGH", "Evaluate", "REPEAT_FAILURES")),
    ((2.0, 39.0, 901, 3), (40, "HIGH", "Evaluate", "LOW_FLOW")),
    ((None, None, None, 0), (25, "LOW", "Continue", None)),
]


def make_asset_row(pump_id, age=100, expiry=None, model="M"):
    return pump_id, model, 0.0, 0.0, expiry, age


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    inputs_by_pump = {f"P{i}": case[0] for i, case in enumerate(CASES)}
    return write_fleet(
        tmp_path_factory.mktemp("cases"),
        assets=[
            make_asset_row(pump, age) for pump, (_, _, age, _) in inputs_by_pump.items()
        ],
        telemetry=[
            (pump, None, vibration, flow)
            for pump, (vibration, flow, _, _) in inputs_by_pump.items()
        ],
        incidents=[
            (f"{pump}-{n}", pump)
            for pump, (*_, incident_count) in inputs_by_pump.items()
            for n in range(incident_count)
        ],
    )


def test_risk_rules_at_threshold_boundaries(spark, cases_dir):
    factors = {
        row.pump_id: row.risk_factor
        for row in queries.high_risk_pumps(spark, cases_dir).collect()
    }
    result = {
        pump: (score, category, action.split()[0], factors.get(pump))
        for pump, *_, score, category, action in queries.failure_risk_prediction(
            spark, cases_dir
        ).collect()
    }
    assert result == {f"P{i}": case[1] for i, case in enumerate(CASES)}


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.risk_ranking, "failure_risk_score"),
        (queries.actionable_risks, "failure_risk_score"),
        (queries.high_risk_by_vibration, "avg_vibration"),
        (queries.critical_incidents, "incident_date"),
    ],
)
def test_results_are_sorted_descending_with_nulls_last(
    spark, sample_dir, query, column
):
    values = [row[column] for row in query(spark, sample_dir).collect()]
    non_null_values = [value for value in values if value is not None]
    assert values[: len(non_null_values)] == sorted(non_null_values, reverse=True)


def test_mean_equal_to_threshold_does_not_exceed_it(spark, tmp_path):
    readings = [("A", None, value) for value in (4.9, 5.2, 4.9)] + [("B", None, 5.0)]
    data_dir = write_fleet(
        tmp_path, assets=[make_asset_row("A"), make_asset_row("B")], telemetry=readings
    )
    ranked = queries.high_risk_by_vibration(spark, data_dir).select(
        "avg_vibration", "risk_factor", "vibration_rank"
    )
    assert to_tuples(ranked) == [(5.0, "ELEVATED_RISK", 1)] * 2


def test_summary_deduplicates_ids_but_not_readings(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        assets=[make_asset_row("A", expiry=day("2024-01-10"))] * 2
        + [make_asset_row(None)],
        telemetry=[
            ("A", None, 1.0),
            ("A", None, 1.0),
            ("A", None, 4.0),
            ("A",),
            (None, None, 9.0),
        ],
        incidents=[("I1", "A", day("2024-01-01"))] * 2
        + [(None, "A", day("2025-01-01")), ("I2", None)],
        faults=[("F1", "A"), ("F2", "A", None, day("2024-02-02")), ("F3", "unlisted")],
    )
    queries.pump_health_summary(spark, data_dir, as_of=day("2024-01-15"))
    assert_rows(
        spark.sql("SELECT * FROM pump_health_summary"),
        [
            (
                "A",
                "M",
                100,
                day("2024-01-10"),
                -5,
                1,
                2,
                day("2025-01-01"),
                day("2024-02-02"),
                2.0,
                None,
                None,
                None,
            ),
            (None, "M", 100, None, None, 0, 0, None, None, None, None, None, None),
        ],
    )


def test_warranty_expiry_date_is_inclusive(spark, tmp_path):
    assets = [
        make_asset_row("A", expiry=day("2024-06-30")),
        make_asset_row("B", expiry=day("2024-06-29")),
    ]
    data_dir = write_fleet(tmp_path, assets=assets)
    assert to_tuples(
        queries.pumps_needing_attention(spark, data_dir, as_of=day("2024-06-30"))
    ) == [("B", "M", 100, -1, 0)]


def test_warranty_as_of_date_defaults_to_today(spark, tmp_path):
    fleet = Fleet(
        spark,
        write_fleet(
            tmp_path,
            assets=[make_asset_row("A", expiry=date.today() + timedelta(days=50))],
        ),
    )
    assert with_warranty_days(fleet.assets).first().warranty_days_remaining in (
        49,
        50,
        51,
    )


def test_risk_assessment_accepts_custom_policy(spark, cases_dir):
    fleet = Fleet(spark, cases_dir)
    policy = replace(
        STANDARD_POLICY,
        category=ThresholdRules({"DRY": Thresholds(flow_below=35)}, otherwise="FINE"),
    )
    risks = assess_failure_risk(fleet.assets, fleet.incidents, fleet.telemetry, policy)
    assert_rows(
        risks.groupBy("risk_category").count(), [("DRY", 1), ("FINE", len(CASES) - 1)]
    )


def test_monthly_history_is_cumulative_and_forward_fills_empty_months(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        assets=[make_asset_row("A")],
        telemetry=[
            ("A", parse_timestamp("2023-05-01"), 2.0),
            ("A", parse_timestamp("2024-03-31 23:59:59"), 9.0),
            ("A", None, 50.0),
        ],
        incidents=[
            ("I1", "A", day("2024-02-29")),
            ("I1", "A", day("2024-03-01")),
            ("I2", "A", day("2024-05-01")),
        ],
    )
    assert_rows(
        queries.monthly_risk_history(spark, data_dir, as_of=day("2024-04-02")),
        [
            ("A", day("2024-01-31"), 2.0, 0, 25, "LOW"),
            ("A", day("2024-02-29"), 2.0, 1, 25, "LOW"),
            ("A", day("2024-03-31"), 5.5, 1, 70, "HIGH"),
            ("A", day("2024-04-30"), 5.5, 1, 70, "HIGH"),
        ],
    )


def test_correlation_is_null_for_a_constant_measure(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        assets=[make_asset_row(f"P{age}", age) for age in (1, 2, 3)],
        telemetry=[(f"P{age}", None, 0.1, 50.0 - age) for age in (1, 2, 3)],
    )
    expected = [
        ("avg_vibration", 3, None),
        ("avg_flow_rate", 3, -1.0),
        ("total_incidents", 3, None),
    ]
    assert_rows(queries.service_age_correlation(spark, data_dir), expected)


def test_backtest_scores_on_pre_cutoff_data_and_evaluates_on_next_30_days(
    spark, tmp_path
):
    dates = {"A": ["10-30", "10-31", "11-01"], "B": ["10-31", "11-30"], "C": ["12-01"]}
    incidents = [
        (f"{pump}{month_day}", pump, day(f"2024-{month_day}"))
        for pump in dates
        for month_day in dates[pump]
    ]
    readings = [("C", parse_timestamp("2024-11-01"), 9.0), ("C", None, 9.0)]
    assets = [("A",), ("B",), ("C",), ("C",), (None,)]
    data_dir = write_fleet(
        tmp_path,
        assets=assets,
        incidents=[*incidents, ("undated", "B")],
        telemetry=readings,
    )
    assert_rows(
        queries.risk_rule_backtest(spark, data_dir),
        [(60, "MEDIUM", 1, 1, 1.0), (25, "LOW", 2, 1, 0.5)],
    )
