"""Test extraction using a synthetic report that covers all the formatting edge cases."""

from decimal import Decimal

import pytest

from tests.build import parse_timestamp, day, make_report_rows, write_fleet
from tests.compare import assert_rows
from volute.reports import queries

NAME = "site/R_PUMP_7_INC_12.txt"
REPORT = """SERVICE RECORD
Report ID: R-1
Pump ID: PUMP_8
Service Date:  2024-05-02 (night shift)
Technician: Zoë O'Neil
Service Type:

EXECUTIVE SUMMARY:
Two BEARING
failures since INC_3.

Follow-up:
no seal-leak.
PARTS REPLACED:
- Seal (large) (Part #: S-1) from stock
- Grease
RECOMMENDATIONS:
- Do not retire it yet
POST-SERVICE VERIFICATION:
- Vibration at the far end: not taken
- Vibration RMS: 2.5 MM/S (good)
- Pressure: 110 psi
COST-BENEFIT ANALYSIS:
- Planned maintenance cost: $3,200.50 (quoted)
- Estimated emergency repair cost: $3,000
- Spare (Part #: NOT-FITTED)
Total Service Time: 4.5 hours (two fitters)
Next Scheduled Maintenance: 2024-02-30
Warranty Status: OUT OF WARRANTY (since May)
RECOMMENDATIONS:

  - **Budget for RETIREMENT**
Report Filed: 2024-03-10 02:30:00
Retirement banner
PARTS REPLACED:""".replace("\n", "\r\n")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_fleet(
        tmp_path_factory.mktemp("reports"),
        reports=make_report_rows({NAME: REPORT, "empty": ""}),
    )


def test_extracts_fields(spark, data_dir):
    header = ("PUMP_7", "INC_12", "R-1", day("2024-05-02"), "Zoë O'Neil", None)
    footer = (4.5, None, "OUT OF WARRANTY", parse_timestamp("2024-03-10 02:30"))
    assert_rows(
        queries.report_fields(spark, data_dir),
        [(NAME, *header, *footer), ("empty", *[None] * 10)],
    )


def test_extracts_sections(spark, data_dir):
    sections = {
        position: section
        for _, position, *section in queries.report_sections(spark, data_dir).collect()
    }
    assert len(sections) == 7
    assert sections[1] == [
        "EXECUTIVE SUMMARY",
        "Two BEARING\nfailures since INC_3.\n\nFollow-up:\nno seal-leak.",
    ]
    assert sections[6] == ["RECOMMENDATIONS", "- **Budget for RETIREMENT**"]
    assert sections[7] == ["PARTS REPLACED", ""]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.report_parts, (1, "Seal (large)", "S-1")),
        (queries.report_verification_readings, (2.5, None, 110.0)),
        (
            queries.maintenance_cost_benefit,
            ("PUMP_7", Decimal("3200.50"), Decimal("3000"), Decimal("-200.50")),
        ),
        (queries.reports_mentioning, (1, 1)),
        (
            queries.retirement_recommendations,
            (32, "PUMP_7", "- **Budget for RETIREMENT**"),
        ),
    ],
)
def test_extraction_query_returns_expected_row(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), [(NAME, *expected)])


def test_long_report_is_not_truncated(spark, tmp_path):
    text = (
        "RECOMMENDATIONS:\n"
        + "- keep watching\n" * 50_000
        + "- retirement\nPARTS REPLACED:\n- Nut (Part #: N)"
    )
    data_dir = write_fleet(tmp_path, reports=make_report_rows({"long": text}))
    assert_rows(
        queries.retirement_recommendations(spark, data_dir),
        [("long", 50_002, None, "- retirement")],
    )
    assert_rows(queries.report_parts(spark, data_dir), [("long", 1, "Nut", "N")])
