"""Test that streaming results match batch results despite late data, restarts and mid-batch failures."""

import random
import time
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.build import parse_timestamp, day, make_df, write_files, write_table
from tests.compare import assert_rows, to_tuples
from volute.health.risk import assess_failure_risk
from volute.health.summary import build_health_summary
from volute.ingest.delivery import Delivery
from volute.search import meaning
from volute.search.vector_index import VectorIndex
from volute.sources import folders, tables
from volute.sources.fleet import REPORTING_DATE, Fleet
from volute.sources.schemas import (
    ASSETS,
    REPORT_CHANGES,
    REPORT_VECTORS,
    SEARCH_REQUESTS,
    TELEMETRY,
)
from volute.sources.tables import StoredTable
from volute.streaming.files import CsvIngest
from volute.streaming.indexes import VectorIndexUpdater
from volute.streaming.pumps import LatestReadings, LiveHealth, LiveRisk
from volute.streaming.vibration import HourlyVibration, VibrationEpisodes

READINGS = generate_edge_case_tables()["telemetry"]
KEYED_READINGS = sorted(
    (row for row in READINGS if None not in row[:2]), key=lambda row: row[:2]
)


@pytest.fixture(autouse=True)
def early_folding(monkeypatch):
    """Lower the compaction threshold so that every stream in this module triggers compaction."""
    monkeypatch.setattr(tables, "FOLD_AT", 2)


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that fails a job right after its next write, before Spark commits the micro-batch."""

    def run_with_failure(job):
        original_add = StoredTable._add

        def write_then_fail(*args):
            original_add(*args)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StoredTable, "_add", write_then_fail)
            job()

    return run_with_failure


@pytest.fixture
def feed(spark, tmp_path, crashing):
    """Return a runner that streams three files to a job, crashing on the second and restarting for the third."""

    def run_batches(job_factory, batches, table=TELEMETRY):
        def process_batch(batch_index):
            write_table(
                tmp_path / "in" / f"{batch_index}.parquet", table, batches[batch_index]
            )
            stream = folders.stream_parquet(
                spark, str(tmp_path / "in"), table.ddl, files_per_batch=1
            )
            return job_factory(str(tmp_path / "out")).catch_up(stream)

        process_batch(0)
        crashing(lambda: process_batch(1))
        return process_batch(2)

    return run_batches


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


def test_live_health_matches_batch_summary(spark, awkward_dir, feed):
    fleet = Fleet(spark, awkward_dir)
    static_dfs = fleet.assets, fleet.incidents, fleet.faults
    actual = feed(
        lambda path: LiveHealth(path, *static_dfs, REPORTING_DATE),
        split_into_thirds(READINGS),
    )
    assert_rows(
        actual,
        to_tuples(build_health_summary(*static_dfs, fleet.telemetry, REPORTING_DATE)),
    )


def test_restart_uses_updated_reporting_date_and_assets(spark, empty_dir, tmp_path):
    write_table(
        tmp_path / "in" / "a.parquet", TELEMETRY, [("A", None, 1.0), ("B", None, 2.0)]
    )
    fleet = Fleet(spark, empty_dir)
    for pump_ids, as_of in (("AC", day("2024-11-15")), ("ABD", day("2024-12-15"))):
        assets = make_df(
            spark,
            [(pump, "M", 0.0, 0.0, day("2024-12-01")) for pump in pump_ids],
            **ASSETS.types,
        )
        job = LiveHealth(
            str(tmp_path / "out"), assets, fleet.incidents, fleet.faults, as_of
        )
        actual = job.catch_up(
            folders.stream_parquet(spark, str(tmp_path / "in"), TELEMETRY.ddl)
        )
    expected = [("A", -14, 1.0), ("B", -14, 2.0), ("D", -14, None)]
    assert_rows(
        actual.select("pump_id", "warranty_days_remaining", "avg_vibration"), expected
    )


def test_live_risk_matches_batch_assessment(spark, awkward_dir, feed):
    fleet = Fleet(spark, awkward_dir)
    actual = feed(
        lambda path: LiveRisk(path, fleet.assets, fleet.incidents),
        split_into_thirds(READINGS),
    )
    assert_rows(
        actual,
        to_tuples(assess_failure_risk(fleet.assets, fleet.incidents, fleet.telemetry)),
    )


def test_keeps_latest_reading_per_pump_and_flags_silent_pumps(spark, feed):
    noon = parse_timestamp("2024-03-09 12:00")
    next_noon = parse_timestamp("2024-03-10 12:00")
    batches = [
        [("A", next_noon, None, 9.0), ("B", noon, 1.0), ("C", None, 1.0)],
        [
            ("A", next_noon, 1.0, None),
            ("D", noon - timedelta(microseconds=1)),
            (None, parse_timestamp("2030-01-01")),
        ],
        [("A", noon, 7.0, 7.0)],
    ]
    latest_df = feed(lambda path: LatestReadings(spark, path), batches)
    latest_df = latest_df.select(
        "pump_id", "pump_vibration_rms", "flow_rate_lps", "silent"
    )
    assert_rows(
        latest_df,
        [("A", 1.0, None, False), ("B", 1.0, None, False), ("D", None, None, True)],
    )


def test_late_readings_update_hourly_aggregates(spark, feed):
    expected = []
    for key, rows in groupby(
        KEYED_READINGS,
        lambda row: (row[0], row[1].replace(minute=0, second=0, microsecond=0)),
    ):
        values = [row[2] for row in rows]
        non_null = [value for value in values if value is not None]
        expected.append(
            (*key, len(values), sum(non_null) / len(non_null) if non_null else None)
        )
    assert_rows(
        feed(lambda path: HourlyVibration(spark, path), split_into_thirds(READINGS)),
        expected,
    )


def test_late_readings_extend_and_merge_episodes(spark, feed):
    rng = random.Random(1)
    start = parse_timestamp("2024-03-01 02:30")
    readings = [
        (
            rng.choice("ABC"),
            start
            + timedelta(hours=12 * rng.randrange(120), microseconds=rng.randrange(2)),
            vibration,
        )
        for vibration in rng.choices([5.0, 5.01, 8.5, None], k=400)
    ]
    episodes = []
    for pump, ts, vibration in sorted(row for row in readings if (row[2] or 0) > 5):
        previous = episodes[-1] if episodes else (None,)
        if previous[0] == pump and ts - previous[2] <= timedelta(hours=24):
            episodes[-1] = (
                pump,
                previous[1],
                ts,
                previous[3] + 1,
                max(previous[4], vibration),
            )
        else:
            episodes.append((pump, ts, ts, 1, vibration))
    assert_rows(
        feed(
            lambda path: VibrationEpisodes(spark, path),
            split_into_thirds(readings + [("A", None, 9.0)]),
        ),
        episodes,
    )


def test_isolated_reading_writes_only_one_episode(spark, tmp_path):
    job = VibrationEpisodes(spark, str(tmp_path))
    start = parse_timestamp("2024-01-01")
    job.initialise()
    for batch_id, days in enumerate([range(0, 400, 4), [202]]):
        readings = make_df(
            spark,
            [("A", start + timedelta(days=n), 9.0) for n in days],
            **TELEMETRY.types,
        )
        job.apply(job.prepare(readings), batch_id)
    assert sorted(
        spark.read.parquet(path).count() for path in job.table.obsolete_paths()
    ) == [1, 100]
    assert job.read().count() == 101


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, crashing):
    job = CsvIngest(Fleet(spark, str(tmp_path / "fleet")), TELEMETRY)

    def ingest_files(files):
        input_dir = write_files(
            tmp_path / "in",
            {f"pump_telemetry/{name}": text for name, text in files.items()},
        )
        return job.catch_up(Delivery(spark, input_dir).inbox(TELEMETRY))

    ingest_files({"a.csv": "h\nA,,1,,,\nA,,1,,,"})
    # The second data row of bad.csv is deliberately truncated.
    crashing(
        lambda: ingest_files({"bad.csv": "h\nB,,1,,,\nB,", "_b [1].csv": "h\nC,,2,,,"})
    )
    actual = ingest_files({"_é/.a (resent).csv": "h\nA,,1,,,"}).select(
        "pump_id", "source_file"
    )
    expected = [
        ("A", "a.csv"),
        ("A", "a.csv"),
        ("C", "_b [1].csv"),
        ("A", "_é/.a (resent).csv"),
    ]
    assert_rows(actual, [(pump, f"pump_telemetry/{name}") for pump, name in expected])
    assert to_tuples(job.quarantine.read().select("file_path", "line_number")) == [
        ("pump_telemetry/bad.csv", 3)
    ]


def test_vector_index_recovers_from_crash_and_applies_inserts_and_deletes(
    spark, tmp_path, feed
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 32))[rng.integers(12, size=620)] + rng.normal(
        0, 0.3, (620, 32)
    )
    vectors = [
        (f"R{n}_PUMP_{n % 40}", point.tolist()) for n, point in enumerate(points[:600])
    ]
    index = VectorIndex(spark, str(tmp_path / "index"), cell_size=8)
    feed(
        lambda path: VectorIndexUpdater(index),
        [vectors[:40], vectors[40:500], vectors[500:]],
        REPORT_VECTORS,
    )

    changes = [
        (1000 + n, name, None, "REMOVE") for n, (name, _) in enumerate(vectors[:200])
    ]
    changes += [
        (n if n < 100 else 2000 + n, name, None, "PUT")
        for n, (name, _) in enumerate(vectors[:200])
    ]
    for batch_index, batch in enumerate([changes[:250], changes[250:]]):
        write_table(
            tmp_path / "changes" / f"{batch_index}.parquet", REPORT_CHANGES, batch
        )
    stream = folders.stream_parquet(
        spark, str(tmp_path / "changes"), REPORT_CHANGES.ddl, files_per_batch=1
    )
    assert VectorIndexUpdater(index, "changes-only").catch_up(stream).count() == 500

    rows = [
        (n, None, f"PUMP_{n}" if n % 2 else None, None, point.tolist())
        for n, point in enumerate(points[600:])
    ]
    requests = make_df(spark, rows, **SEARCH_REQUESTS.types)
    exact_hits = meaning.search(
        make_df(spark, vectors[100:], **REPORT_VECTORS.types), requests
    )
    results = index.search_filtered(requests), exact_hits
    actual, expected = (
        set(to_tuples(hits.select("request_id", "file_name"))) for hits in results
    )
    assert len(actual) == 200 and len(actual & expected) >= 190
