"""Test query execution: scans, shuffles, and fallbacks for inputs too large to broadcast."""

import re

import pytest

from tests.build import get_executed_plan, settings
from tests.compare import assert_matches_sql
from volute.audits.keys import broken_keys
from volute.catalog import QUERIES
from volute.definitions import load_definition
from volute.health.summary import compute_sensor_means
from volute.sources.fleet import Fleet
from volute.sources.schemas import TELEMETRY
from volute.streaming.pumps import LiveRisk

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "200",
}


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    ["fleet_metrics", "fault_metrics", "telemetry_metrics", "pump_health_summary"],
)
def test_results_match_sql_with_auto_broadcast_disabled(spark, awkward_dir, name):
    with settings(spark, LARGE_TABLE_CONF):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), load_definition(name), awkward_dir
        )


def test_risk_query_scans_telemetry_once_and_prunes_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["failure_risk_prediction"](spark, awkward_dir))
    (scan,) = find_table_scans("pump_telemetry", plan)
    assert scan.endswith(
        "struct<pump_id:string,pump_vibration_rms:double,flow_rate_lps:double>"
    )
    assert not re.search("Expand|SortAggregate|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "options", "table", "pushed"),
    [
        ("critical_incidents", {}, "incident_log", "In(patient_impact"),
        (
            "telemetry_fact_rows",
            {},
            "pump_telemetry",
            "GreaterThan(pump_vibration_rms,4.0)",
        ),
        (
            "pump_dossier",
            {"pump_id": "PUMP_1"},
            "pump_telemetry",
            "EqualTo(pump_id,PUMP_1)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(
    spark, awkward_dir, name, options, table, pushed
):
    scans = find_table_scans(
        table, get_executed_plan(QUERIES[name](spark, awkward_dir, **options))
    )
    assert scans and all(pushed in scan for scan in scans)


def test_filter_on_extracted_values_does_not_repeat_extraction(spark, awkward_dir):
    assert (
        get_executed_plan(QUERIES["reports_mentioning"](spark, awkward_dir)).count(
            "lower("
        )
        == 1
    )


def test_full_rows_are_shuffled_only_for_key_violations(spark, awkward_dir):
    plan = get_executed_plan(
        broken_keys(Fleet(spark, awkward_dir).telemetry, TELEMETRY)
    )
    assert (
        plan.rindex("Exchange hashpartitioning")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_duplicate_keys_avoids_sort_with_auto_broadcast_disabled(
    spark, awkward_dir, empty_dir
):
    with settings(spark, LARGE_TABLE_CONF):
        for data_dir in (awkward_dir, empty_dir):
            result_df = QUERIES["duplicate_keys"](spark, data_dir)
            assert "Sort" not in get_executed_plan(result_df)
            assert_matches_sql(result_df, load_definition("duplicate_keys"), data_dir)


def test_micro_batch_shuffles_and_upserts_only_affected_pumps(
    spark, sample_dir, tmp_path, monkeypatch
):
    fleet, upserted_dfs = Fleet(spark, sample_dir), []
    job = LiveRisk(str(tmp_path), fleet.assets, fleet.incidents)
    monkeypatch.setattr(
        job.table, "upsert", lambda rows, batch_id: upserted_dfs.append(rows)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        job.apply(
            compute_sensor_means(
                fleet.telemetry.filter("pump_id = 'PUMP_003'"), job.sensors
            ),
            0,
        )
        assert re.search(
            r"Exchange.*\n.*BroadcastHashJoin.*LeftSemi",
            get_executed_plan(upserted_dfs[0]),
        )
    assert {row.pump_id for row in upserted_dfs[0].collect()} == {"PUMP_003"}
