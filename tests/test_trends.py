"""Test window boundaries and approximation error in the telemetry trend queries."""

from datetime import timedelta

from tests import accuracy
from tests.build import parse_timestamp, day, write_fleet
from tests.compare import assert_rows, to_tuples
from volute.trends import queries


def test_recent_telemetry_cutoff_is_inclusive_and_considers_unregistered_pumps(
    spark, tmp_path
):
    times_by_pump = {
        "A": ["2024-03-09 12:00:00", "2024-03-09 11:59:59.999999"],
        "unlisted": ["2024-03-10 12:00"],
    }
    readings = [
        (pump, parse_timestamp(ts))
        for pump, timestamps in times_by_pump.items()
        for ts in timestamps
    ]
    recent = queries.recent_telemetry(
        spark, write_fleet(tmp_path, assets=[("A",)] * 2, telemetry=readings)
    )
    assert (
        to_tuples(recent.select("pump_id", "reading_ts"))
        == [("A", parse_timestamp("2024-03-09 12:00"))] * 2
    )


def test_hourly_vibration_is_sorted_with_nulls_last(spark, awkward_dir):
    keys = [row[:2] for row in to_tuples(queries.hourly_vibration(spark, awkward_dir))]
    assert keys == sorted(
        keys, key=lambda key: [(part is None, str(part)) for part in key]
    )


def test_slopes_require_two_distinct_timestamps(spark, tmp_path):
    readings = [
        ("A", parse_timestamp("2024-06-01"), 2.0, 50.0, 7.0),
        ("A", parse_timestamp("2024-06-01 12:00"), 3.0, 49.0, 7.0, 1.0),
    ]
    readings += [("A", parse_timestamp("2024-04-01"), 40.0)]
    readings += [
        ("B", parse_timestamp("2024-05-20 00:00:00.100"), value / 10)
        for value in range(30)
    ]
    trends = queries.telemetry_trend_risk(
        spark, write_fleet(tmp_path, assets=[("A",), ("B",)], telemetry=readings)
    )
    expected = [("A", 2.0, -2.0, 0.0, None, True), ("B", None, None, None, None, False)]
    assert_rows(trends.drop("failure_risk_score", "risk_category"), expected)


def test_vibration_rise_alert_threshold_is_inclusive(spark, tmp_path):
    baseline = [
        ("2024-01-01", 9.0),
        ("2024-01-02", 1.0),
        ("2024-01-02", 1.0),
        ("2024-01-31", 7.6),
    ]
    readings = [
        (pump, parse_timestamp(ts), value) for pump in "AB" for ts, value in baseline
    ]
    readings += [
        ("A", parse_timestamp("2024-02-01"), 3.68),
        ("B", parse_timestamp("2024-02-01"), 3.679999),
    ]
    alerts = queries.vibration_rise_alerts(
        spark, write_fleet(tmp_path, telemetry=readings)
    )
    assert_rows(
        alerts.filter("reading_date = '2024-02-01'"),
        [("A", day("2024-02-01"), 3.68, 3.2, 0.15)],
    )


def test_ongoing_outage_has_null_end_time(spark, tmp_path):
    def to_ts(day_offset):
        return parse_timestamp("2024-01-01") + timedelta(days=day_offset)

    days = {
        "daily": [0, 1, 2, 3, 6, 7, 11, 12],
        "weekly": [0, 7, 14, 21, 28],
        "once": [2],
        "unlisted": [30],
    }
    outages = queries.sensor_outages(
        spark,
        write_fleet(tmp_path, telemetry=[(p, to_ts(n)) for p in days for n in days[p]]),
    )
    expected = [
        ("daily", to_ts(7), to_ts(11), 4.0, 1.0),
        ("daily", to_ts(12), None, 18.0, 1.0),
    ]
    assert_rows(outages, [*expected, ("once", to_ts(2), None, 28.0, None)])


def test_anomalies_use_per_pump_baseline(spark, tmp_path):
    readings = [
        ("A", None, value, 45.0)
        for value in (1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 20.0, 20.0, None)
    ]
    readings += [("B", None, value) for value in (19.0, 20.0, 21.0)] + [
        (None, None, 99.0),
        ("A", None, None, 0.0),
    ]
    anomalies = queries.sensor_anomalies(
        spark, write_fleet(tmp_path, telemetry=readings)
    )
    assert_rows(
        anomalies, [("A", None, "vibration", 20.0, 3.5, 0.6745 * 16.5 / 1.5)] * 2
    )


def test_approximate_percentiles_are_within_rank_error_tolerance(
    spark, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        assert (
            accuracy.max_rank_error(
                queries.sensor_percentiles_approx(spark, data_dir), data_dir
            )
            <= 0.002
        )


def test_approximate_pump_counts_are_within_tolerance_at_low_and_high_cardinality(
    spark, awkward_dir, tmp_path
):
    readings = [
        (f"P{n}", parse_timestamp(f"2024-{1 + n % 3:02}-{1 + n % 28:02}"), n % 11)
        for n in range(120_000)
    ]
    for data_dir in (awkward_dir, write_fleet(tmp_path, telemetry=readings)):
        assert (
            accuracy.max_count_error(
                queries.alarming_pumps_approx(spark, data_dir), data_dir
            )
            <= 0.05
        )
