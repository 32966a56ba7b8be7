"""Test the CLI end to end, from synthetic input files to query results."""

import pytest

from tests.build import parse_timestamp, write_files, write_fleet, write_table
from tests.compare import assert_rows, to_tuples
from volute.cli import main
from volute.ingest.loads import load_reports
from volute.plans.setup import score_delivery
from volute.search.vector_index import VectorIndex
from volute.sources.schemas import REPORT_CHANGES, REPORT_VECTORS, TELEMETRY

DELIVERY = {
    "asset_master/a.csv": "h\nPUMP_1,M,0,0,2025-01-31,1500\nPUMP_2,M,0,0,,10\n",
    "pump_telemetry/a.csv": "h\nPUMP_1,2024-12-01 10:00:00,6,45,,\nPUMP_2,2024-12-03 10:00:00,2,45,,\n",
    "pump_telemetry/refused.csv": "h\nPUMP_2,2024-12-01 10:00:00,40,45,,\ncut off",
    "incident_log/a.csv": "h\nINC_1,PUMP_1,2024-12-02,LEAK,HIGH\n",
    "fault_history/empty.csv": "",
}
REPORTS = {"R_PUMP_1_INC_1.txt": "EXECUTIVE SUMMARY:\nA seal leaks.", "empty.txt": ""}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("setup")
    return (
        write_files(root / "csv", DELIVERY),
        write_files(root / "reports", REPORTS),
        str(root / "fleet"),
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_cli_runs_streaming_jobs(folders, run, tmp_path):
    fleet_dir = str(tmp_path / "fleet")
    assert (
        run(
            "follow", "pump_telemetry", "--delivery", folders[0], "--fleet", fleet_dir
        ).count()
        == 2
    )
    write_table(
        tmp_path / "in" / "a.parquet",
        TELEMETRY,
        [("PUMP_1", parse_timestamp("2024-12-01"), 6.5)],
    )
    episodes = run(
        "live", "episodes", "--readings", str(tmp_path / "in"), "--fleet", fleet_dir
    )
    assert to_tuples(episodes) == [
        ("PUMP_1", parse_timestamp("2024-12-01"), parse_timestamp("2024-12-01"), 1, 6.5)
    ]


def test_cli_reads_metric_requests_from_file(run, tmp_path):
    fleet_dir = write_fleet(
        tmp_path,
        assets=[("A", "M", 1.5), ("B", "M", 9.0), ("C", None, 2.0), ("D", "N")],
    )
    requests_json = '{"south": {"metrics": ["pumps"], "by": "model", "filters": {"latitude": {"<": 5}}}}'
    (tmp_path / "asks.json").write_text(requests_json)
    actual = run(
        "query",
        "metric_requests",
        "--fleet",
        fleet_dir,
        "--requests",
        str(tmp_path / "asks.json"),
    )
    assert_rows(actual, [("south", "M", "pumps", 1.0), ("south", None, "pumps", 1.0)])


def test_cli_applies_changes_to_indexes(folders, run, tmp_path):
    vector = [1.0] * 32
    write_table(
        tmp_path / "changes" / "a.parquet",
        REPORT_CHANGES,
        [(1, "empty.txt", None, "REMOVE")],
    )
    write_table(
        tmp_path / "vectors" / "a.parquet",
        REPORT_VECTORS,
        [(name, vector) for name in REPORTS],
    )
    common_args = (
        "--changes",
        str(tmp_path / "changes"),
        "--fleet",
        str(tmp_path / "fleet"),
    )
    for source, source_dir in {
        "reports": folders[1],
        "vectors": str(tmp_path / "vectors"),
    }.items():
        indexed = run(f"follow-{source}", f"--{source}", source_dir, *common_args)
        assert to_tuples(indexed.select("file_name")) == [("R_PUMP_1_INC_1.txt",)]


def test_scores_delivery_end_to_end(spark, folders, tmp_path):
    risks = score_delivery(spark, folders[0], str(tmp_path))
    assert_rows(
        risks.select("pump_id", "failure_risk_score"), [("PUMP_1", 95), ("PUMP_2", 25)]
    )


def test_cli_lists_queries_and_rejects_unsupported_options(capsys):
    main(["list"])
    assert "risk_ranking" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "risk_ranking", "--fleet", "anywhere", "--pump-id", "PUMP_1"])
    assert "does not take --pump-id" in capsys.readouterr().err
