"""Tests for failure analysis and maintenance planning at time window boundaries."""

import pytest

from tests.build import parse_timestamp, day, make_report_rows, write_fleet
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from volute.catalog import QUERIES
from volute.definitions import load_definition
from volute.maintenance import queries


@pytest.mark.parametrize(
    "name", ["pump_incidents", "maintenance_history", "pump_dossier"]
)
def test_single_pump_query_matches_filtered_full_result(spark, sample_dir, name):
    statement = f"SELECT * FROM ({load_definition(name)}) WHERE pump_id = 'PUMP_003'"
    assert assert_matches_sql(
        QUERIES[name](spark, sample_dir, pump_id="PUMP_003"), statement, sample_dir
    )


def test_30_day_fault_lookback_includes_both_bounds(spark, tmp_path):
    codes_by_date = {
        "2024-01-01": "OLD",
        "2024-01-02": "Z",
        "2024-02-01": None,
        "2024-02-02": "LATER",
    }
    data_dir = write_fleet(
        tmp_path,
        incidents=[("I", "A", day("2024-02-01"))] * 2
        + [("J", "A", day("2023-01-01")), ("K", "A", day("2024-12-02"))],
        faults=[
            ("F", "A", code, day(fault_date))
            for fault_date, code in codes_by_date.items()
        ],
    )
    assert_rows(
        queries.faults_before_incidents(spark, data_dir).drop(
            "pump_id", "incident_date"
        ),
        [
            ("I", day("2024-02-01"), None, 0, 2),
            ("J", None, None, None, 0),
            ("K", day("2024-02-02"), "LATER", 304, 0),
        ],
    )


def test_before_and_after_windows_exclude_incident_date(spark, tmp_path):
    levels = {
        "02 23:59": 99.0,
        "03 00:00": 4.0,
        "09 23:59": 6.0,
        "10 12:00": 99.0,
        "17 23:59": None,
        "18 00:00": 99.0,
    }
    readings = [
        ("A", parse_timestamp(f"2024-03-{day_time}"), level)
        for day_time, level in levels.items()
    ]
    data_dir = write_fleet(
        tmp_path, incidents=[("I", "A", day("2024-03-10"))], telemetry=readings
    )
    expected = [("I", "A", day("2024-03-10"), 2, 1, 5.0, None, None, None)]
    assert_rows(queries.telemetry_around_incidents(spark, data_dir), expected)


def test_cascades_ignore_references_to_unlogged_incidents(spark, tmp_path):
    reports = {
        "INC_9": "after INC_10 and INC_7",
        "INC_2": "like INC_9",
        "INC_3": "INC_7, INC_3 and INC_100",
    }
    incidents = [(f"INC_{number}",) for number in (2, 3, 9, 10)]
    cascades = queries.failure_cascades(
        spark,
        write_fleet(tmp_path, incidents=incidents, reports=make_report_rows(reports)),
    )
    assert_rows(
        cascades,
        [
            *((f"INC_{number}", "INC_10", 3) for number in (2, 9, 10)),
            ("INC_3", "INC_3", 1),
        ],
    )


def test_precursor_rates_require_later_incident_and_complete_follow_up_window(
    spark, tmp_path
):
    dates_by_code = {
        "WARNS": ["01-17", "01-30", "01-30"],
        "NOISE": ["01-16", "01-31", "02-16"],
        "NEW": ["02-17", "03-01"],
    }
    faults = [
        ("F", "A", code, day(f"2024-{month_day}"))
        for code in dates_by_code
        for month_day in dates_by_code[code]
    ]
    data_dir = write_fleet(
        tmp_path, incidents=[("I", "A", day("2024-01-31"))], faults=faults
    )
    expected = [
        ("WARNS", 2, 0, 2, 1.0, 2.5),
        ("NOISE", 3, 0, 0, 0.0, 0.0),
        ("NEW", 2, 2, 0, None, None),
    ]
    assert_rows(queries.fault_code_precursors(spark, data_dir), expected)


def test_incident_counts_as_reported_only_by_report_file_name(spark, tmp_path):
    impacts = [
        ("INC_1", "HIGH"),
        ("INC_2", "CRITICAL"),
        ("INC_2", "CRITICAL"),
        ("INC_3", "High"),
        (None, "HIGH"),
    ]
    incidents = [(incident, "A", None, None, impact) for incident, impact in impacts]
    reports = make_report_rows({"INC_1": "", "INC_22": "about INC_2", "routine": ""})
    result = queries.unreported_incidents(
        spark, write_fleet(tmp_path, incidents=incidents, reports=reports)
    )
    assert_rows(result, [incidents[1], incidents[4]])


def test_expiring_warranties_include_today_through_day_90(spark, tmp_path):
    expiries = {
        "gone": "2024-11-14",
        "today": "2024-11-15",
        "last": "2025-02-13",
        "later": "2025-02-14",
    }
    assets = [
        (pump, "M", 0.0, 0.0, day(expiry), 1500) for pump, expiry in expiries.items()
    ]
    assets += [
        ("later", "M", 0.0, 0.0, day("2024-12-01"), 1500),
        ("young", "M", 0.0, 0.0, day("2024-12-01"), 5),
    ]
    result = queries.expiring_warranties(spark, write_fleet(tmp_path, assets=assets))
    assert to_tuples(result.select("pump_id", "warranty_days_remaining")) == [
        ("today", 0),
        ("last", 90),
    ]


def make_service_report(service_date, due_date=""):
    """Return the text of a synthetic service report."""
    return f"Service Date: {service_date}\nNew BEARINGS.\nNext Scheduled Maintenance: {due_date}"


def test_priorities_are_sorted_by_score_then_latest_report_due_date(spark, tmp_path):
    ages = {
        "PUMP_1": 1500,
        "PUMP_2": 1500,
        "PUMP_3": 1500,
        "PUMP_4": 1150,
        "PUMP_5": 10,
    }
    reports = {
        "PUMP_2 a": make_service_report("2024-11-15", "2024-11-16"),
        "PUMP_2 b": make_service_report("2024-11-15", "2024-12-01"),
        "PUMP_3 a": make_service_report("2024-01-01", "2024-11-30"),
        "PUMP_3 not yet": make_service_report("2024-11-16", "2025-06-01"),
        "PUMP_4 a": make_service_report("2024-01-01", "2024-02-01"),
    }
    assets = [(pump, "M", 0.0, 0.0, None, age) for pump, age in ages.items()]
    result = queries.maintenance_priorities(
        spark, write_fleet(tmp_path, assets=assets, reports=make_report_rows(reports))
    )
    expected = [
        (1, "PUMP_3 a", True),
        (2, "PUMP_2 b", False),
        (3, None, False),
        (4, "PUMP_4 a", True),
    ]
    assert_rows(result.select("position", "latest_report", "due_this_month"), expected)


def test_bearing_reports_count_only_within_180_days_and_above_vibration_threshold(
    spark, tmp_path
):
    reports = {
        f"PUMP_1 {month_day}": make_service_report(f"2024-{month_day}")
        for month_day in ("05-18", "05-19", "11-15", "11-16")
    }
    reports |= {
        "PUMP_1 other word": "Service Date: 2024-06-01\noverbearing",
        "PUMP_2": make_service_report("2024-06-01"),
    }
    readings = [
        ("PUMP_1", None, 4.01),
        *(("PUMP_2", None, level) for level in (3.9, 4.2, 3.9)),
    ]
    assets = [("PUMP_1",), ("PUMP_2",)] * 2
    data_dir = write_fleet(
        tmp_path, assets=assets, telemetry=readings, reports=make_report_rows(reports)
    )
    assert_rows(
        queries.vibration_with_reports(spark, data_dir),
        [("PUMP_1", 4.01, 2, day("2024-11-15"))],
    )


def test_parts_usage_counts_lines_reports_and_pumps(spark, tmp_path):
    report_text = "PARTS REPLACED:\n- Seal (Part #: S-1)"
    reports = {
        "PUMP_1 a": report_text + "\n- Seal (Part #: S-1)",
        "PUMP_1 b": report_text,
        "PUMP_7": report_text,
        "no pump": report_text,
    }
    data_dir = write_fleet(
        tmp_path,
        assets=[("PUMP_1", "M"), ("PUMP_1", "N")],
        reports=make_report_rows(reports),
    )
    assert_rows(
        queries.parts_usage_by_model(spark, data_dir),
        [("N", "S-1", 3, 2, 1), (None, "S-1", 2, 2, 1)],
    )


def test_overdue_maintenance_counts_incidents_after_due_date_through_next_service(
    spark, tmp_path
):
    reports = {
        "PUMP_1 a": make_service_report("2024-01-01", "2024-02-01"),
        "PUMP_1 later date": make_service_report("2024-01-01", "2024-09-01"),
        "PUMP_1 same day": make_service_report("2024-01-01", "2024-01-01"),
        "PUMP_1 b": make_service_report("2024-02-11", "2024-03-01"),
        "PUMP_1 on time": make_service_report("2024-03-01", "2024-11-14"),
        "PUMP_1 not yet": make_service_report("2024-11-16"),
    }
    log_entries = [
        ("1", "02-01", "HIGH"),
        ("2", "02-02", "LOW"),
        ("2", "02-03", "HIGH"),
    ]
    log_entries += [("3", "02-11", None), ("4", "02-12", "HIGH")]
    incidents = [
        (incident, "PUMP_1", day(f"2024-{month_day}"), None, impact)
        for incident, month_day, impact in log_entries
    ]
    result = queries.overdue_maintenance(
        spark,
        write_fleet(tmp_path, incidents=incidents, reports=make_report_rows(reports)),
    )
    expected = [
        (day("2024-02-01"), day("2024-02-11"), 10, 2, 1),
        (day("2024-11-14"), None, 1, 0, 0),
    ]
    assert_rows(result.drop("pump_id", "service_date"), expected)


def test_censored_intervals_stay_at_risk_for_their_observed_duration(spark, tmp_path):
    incident_days = [
        ("A", 1),
        ("A", 1),
        ("A", 4),
        ("A", 14),
        ("B", 11),
        (None, 21),
        ("unlisted", 1),
        ("unlisted", 21),
    ]
    incidents = [
        ("I", pump, day(f"2024-01-{day_of_month:02}"))
        for pump, day_of_month in incident_days
    ]
    data_dir = write_fleet(
        tmp_path, assets=[("A", "M"), ("B", "M")], incidents=incidents
    )
    result = queries.reliability_curves(spark, data_dir)
    assert_rows(
        result, [("M", 3, 4, 1, 0.75), ("M", 10, 2, 1, 0.375), (None, 20, 1, 1, 0.0)]
    )
