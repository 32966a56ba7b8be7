"""Test key and report audits against hand-computed expected rows, using synthetic reports."""

from pyspark.sql import functions as F

from tests.build import parse_timestamp, day, make_report_rows, write_fleet
from tests.compare import assert_rows
from volute.audits import queries


def test_orphan_keys_uses_exact_matching_and_ignores_nulls(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        assets=[("A",), ("A",), (None,)],
        fault_codes=[("F",), (None,)],
        telemetry=[("A",), ("a",), ("a",), ("A ",), (None,)],
        incidents=[("I", "B"), ("J", None)],
        faults=[("1", "B", "G"), ("2", "A", "F"), ("3", "A", None)],
    )
    expected = [
        ("TELEMETRY_TO_PUMP", "a", 2),
        ("TELEMETRY_TO_PUMP", "A ", 1),
        ("INCIDENT_TO_PUMP", "B", 1),
    ]
    assert_rows(
        queries.orphan_keys(spark, data_dir),
        [*expected, ("FAULT_TO_PUMP", "B", 1), ("FAULT_TO_CODE", "G", 1)],
    )


def test_distinguishes_exact_duplicates_conflicts_and_null_keys(spark, tmp_path):
    noon = parse_timestamp("2024-03-10 12:00")
    data_dir = write_fleet(
        tmp_path,
        telemetry=[
            ("A", noon, 1.0, None),
            ("A", noon, None, 1.0),
            ("A", noon, 1.0),
            ("A", None),
            ("B", noon),
        ],
        assets=[("A", "M"), ("A", "M"), ("a", "M"), (None, "M"), (None, "N")],
    )
    expected = [
        ("pump_telemetry", "A", noon, 3, 2),
        ("pump_telemetry", "A", None, 1, 1),
        ("asset_master", "A", None, 2, 1),
        ("asset_master", None, None, 2, 2),
    ]
    assert_rows(queries.duplicate_keys(spark, data_dir), expected)


def test_hash_collisions_are_not_reported_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda first_col, *other_cols: F.coalesce(F.length(first_col), F.lit(1)),
    )
    noon = parse_timestamp("2024-03-10 12:00")
    readings = [
        ("A", noon, 1.0),
        ("A", noon, 2.0),
        ("A", parse_timestamp("2024-03-11")),
        ("B", noon),
        ("", noon),
        (None, noon),
    ]
    result_df = queries.duplicate_keys(spark, write_fleet(tmp_path, telemetry=readings))
    assert_rows(result_df.drop("table_name"), [("A", noon, 2, 2), (None, noon, 1, 1)])


def test_report_grounding_audit_detects_each_problem_type(spark, tmp_path):
    reports = {
        "PUMP_1_INC_1": "Pump ID:  PUMP_1 \r\nPump ID: PUMP_9",
        "PUMP_2_INC_1": "Pump ID:",
        "PUMP_3": "",
        "pump_1_INC_1": "Pump ID: PUMP_1",
        "PUMP_7_INC_1": "Pump ID: PUMP_1",
        "PUMP_1_INC_8": "",
    }
    data_dir = write_fleet(
        tmp_path,
        assets=[("PUMP_1",), ("PUMP_1",), ("PUMP_2",), ("PUMP_3",)],
        incidents=[("INC_1", "PUMP_1"), ("INC_1", "PUMP_2"), ("INC_1", None)],
        reports=make_report_rows(reports),
    )
    expected = [
        ("PUMP_7_INC_1", problem)
        for problem in ("UNKNOWN_PUMP", "OTHER_PUMP", "HEADER_DIFFERS")
    ]
    expected += [("pump_1_INC_1", "NO_PUMP"), ("PUMP_1_INC_8", "UNKNOWN_INCIDENT")]
    assert_rows(
        queries.report_grounding_audit(spark, data_dir).select("file_name", "problem"),
        expected,
    )


def test_warranty_audit_uses_latest_expiry_as_inclusive_end_date(spark, tmp_path):
    def make_report(service_date, status):
        return f"Service Date: {service_date}\nWarranty Status: {status} WARRANTY (to 2030-01-01)"

    reports = {
        "PUMP_1 last day": make_report("2024-06-30", "OUT OF"),
        "PUMP_1 day after": make_report("2024-07-01", "UNDER"),
        "PUMP_1 right": make_report("2024-06-30", "UNDER"),
        "PUMP_1 undated": make_report("soon", "UNDER"),
        "PUMP_2 no expiry": make_report("2024-06-30", "UNDER"),
    }
    expiries = [
        ("PUMP_1", day("2024-01-01")),
        ("PUMP_1", day("2024-06-30")),
        ("PUMP_1", None),
        ("PUMP_2", None),
    ]
    assets = [(pump_id, None, None, None, expiry) for pump_id, expiry in expiries]
    result_df = queries.warranty_status_audit(
        spark, write_fleet(tmp_path, assets=assets, reports=make_report_rows(reports))
    )
    expected = [
        ("PUMP_1 last day", "UNDER WARRANTY"),
        ("PUMP_1 day after", "OUT OF WARRANTY"),
    ]
    assert_rows(result_df.select("file_name", "actual_status"), expected)
