"""Tests for task memory, shuffles and storage layout at scale. All reports and readings are synthetic."""

import re
from itertools import groupby
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.build import (
    parse_timestamp,
    day,
    get_executed_plan,
    make_df,
    settings,
    write_files,
    write_fleet,
    write_table,
)
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from volute.catalog import QUERIES
from volute.definitions import load_definition
from volute.ingest import loads
from volute.ingest.delivery import Delivery
from volute.maintenance import incidents
from volute.models import embeddings
from volute.sources import folders, schemas
from volute.sources.fleet import Fleet
from volute.sources.tables import StoredTable
from volute.streaming.vibration import HourlyVibration
from volute.trends import anomalies


def put(index, texts):
    index.put(
        make_df(
            index.spark, list(texts.items()), file_name="string", content="string"
        ).coalesce(1)
    )


def count_report_name_runs(path, folder="commit=*"):
    """Count the runs of consecutive equal file_name values in each postings file."""
    files = sorted(path.glob(f"postings/{folder}/*.parquet"))
    return [
        len(list(groupby(pq.ParquetFile(file).read()["file_name"].to_pylist())))
        for file in files
    ]


def test_sliced_medians_for_skewed_pump_are_exact_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "_SLICE_READINGS", 10)
    levels = [1.0, 2.0, 3.0] * 15 + [12.0]
    rows = [
        ("A", parse_timestamp(f"2024-03-01 00:{minute:02}"), level)
        for minute, level in enumerate(levels)
    ]
    telemetry = make_df(
        spark,
        [*rows, *(("B", None, level) for level in (4.0, 5.0, 25.0))],
        **schemas.TELEMETRY.types,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = anomalies.detect_anomalies(telemetry).drop("reading_ts")
        assert "Sort" not in get_executed_plan(result)
        assert_rows(
            result,
            [
                ("A", "vibration", 12.0, 2.0, 6.745),
                ("B", "vibration", 25.0, 5.0, 13.49),
            ],
        )


def test_telemetry_around_incidents_repartitions_both_join_sides_by_pump_and_day(
    spark, awkward_dir
):
    result = QUERIES["telemetry_around_incidents"](spark, awkward_dir)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(pump_id#\d+, day#.*REPARTITION_BY_NUM",
                get_executed_plan(result),
            )
        )
        == 2
    )
    assert_matches_sql(
        result, load_definition("telemetry_around_incidents"), awkward_dir
    )


def test_batch_of_long_texts_is_tokenized_in_chunks(spark, monkeypatch):
    split_spy = Mock(wraps=embeddings.pc.split_pattern)
    monkeypatch.setattr(embeddings.pc, "split_pattern", split_spy)
    monkeypatch.setattr(
        embeddings.F, "arrow_udf", lambda result_type: lambda func: func
    )
    monkeypatch.setattr(embeddings, "spaced_terms", lambda texts: texts)
    texts = pa.array([" seal leak " * 5_000, None, " noise ", ""] * 50)
    buckets = embeddings._hash_terms(texts).to_pylist()
    assert buckets == buckets[:4] * 50 and [
        len(text_buckets) for text_buckets in buckets[:4]
    ] == [2, 0, 1, 0]
    assert (
        max(call.args[0].nbytes for call in split_spy.call_args_list) < texts.nbytes / 5
    )


def test_updated_hourly_aggregates_are_read_with_one_shuffle(spark, tmp_path):
    job = HourlyVibration(spark, str(tmp_path))
    hour = parse_timestamp("2024-03-01 10:00")
    job.initialise()
    batches = [
        [("A", 1.5), ("B", None), ("C", 2.0), ("E", 1.0)],
        [("A", 2.5), ("B", 3.0), ("C", None), ("D", None)],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id, batch in enumerate(batches):
            readings = make_df(
                spark,
                [(pump, hour, level) for pump, level in batch],
                **schemas.TELEMETRY.types,
            )
            job.apply(job.prepare(readings), batch_id)
        result = job.read().drop("hour_start")
        assert get_executed_plan(result).count("Exchange") == 1
        assert_rows(
            result,
            [
                ("A", 2, 2.0),
                ("B", 2, 3.0),
                ("C", 2, 2.0),
                ("D", 1, None),
                ("E", 1, 1.0),
            ],
        )


@pytest.mark.parametrize(
    ("threshold", "later_reads"), [("-1", 1), ("1", 1), ("10m", 3)]
)
def test_only_small_micro_batches_are_scanned_more_than_once(
    spark, tmp_path, threshold, later_reads
):
    hour = parse_timestamp("2024-03-10 02:00")
    earlier_hour = parse_timestamp("2024-01-05 23:00")
    batches = [
        [
            ("A", hour, 1.0),
            ("A", hour, 1.0),
            ("B", hour, None),
            ("C", earlier_hour, 5.0),
            (None, hour, 9.0),
        ],
        [
            ("A", parse_timestamp("2024-03-10 02:59"), 4.0),
            ("B", hour, None),
            ("", earlier_hour, 2.0),
            ("A", None, 9.0),
        ],
        [("A", None, 9.0)],
        [("C", earlier_hour, 6.0), ("A", hour, None)],
    ]
    job = HourlyVibration(spark, str(tmp_path / "out"))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    scan_counts = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch_id, batch in enumerate(batches):
            write_table(
                tmp_path / "in" / f"{batch_id}.parquet", schemas.TELEMETRY, batch
            )
            query = job.start(
                folders.stream_parquet(
                    spark, str(tmp_path / "in"), schemas.TELEMETRY.ddl
                )
            )
            query.awaitTermination()
            scan_counts.append(
                sum(progress.numInputRows for progress in query.recentProgress)
                / len(batch)
            )
    expected = [
        ("A", hour, 4, 2.0),
        ("B", hour, 2, None),
        ("C", earlier_hour, 2, 5.5),
        ("", earlier_hour, 1, 2.0),
    ]
    assert_rows(job.read(), expected)
    assert scan_counts[0] == 1 and max(scan_counts[1:]) == later_reads
    assert set(get_cached_rdds()) <= cached_before


def get_hourly_means_and_plan(spark, data_dir):
    """Return the hourly means and executed plan, with the input treated as a large table."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = QUERIES["hourly_vibration"](spark, data_dir)
        assert_matches_sql(result, load_definition("hourly_vibration"), data_dir)
        return to_tuples(result), get_executed_plan(result)


@pytest.mark.parametrize(("range_readings", "ranges"), [(15, 2), (6, 5)])
def test_sparse_hours_are_aggregated_and_sorted_with_one_shuffle(
    spark, tmp_path, monkeypatch, range_readings, ranges
):
    monkeypatch.setattr("volute.trends.readings._RANGE_READINGS", range_readings)
    hours = [
        parse_timestamp("1969-12-31 23:00"),
        parse_timestamp("2024-03-10 02:00"),
        parse_timestamp("2024-03-10 03:00"),
        None,
    ]
    keys = [(pump, hour) for pump in ("", "A", "A ", "B", "a", None) for hour in hours]
    readings = [
        (pump, hour and hour.replace(minute=30), None if pump == "B" else 1.5)
        for pump, hour in keys
    ]
    duplicate_key_rows = [
        *readings[:3],
        ("A", hours[1], 4.5),
        ("a", hours[2], None),
        (None, None, 2.5),
    ]
    result, plan = get_hourly_means_and_plan(
        spark, write_fleet(tmp_path, telemetry=duplicate_key_rows + readings[::-1])
    )
    assert [row[:2] for row in result] == keys
    assert plan.count("Exchange") == 1 and f"NULLS LAST, {ranges})" in plan


@pytest.mark.parametrize(
    "pumps",
    ["AAABBB", "AAAAAAAABCDEFGHIJKLMNOPQRSTU"],
    ids=["dense", "one crowded hour"],
)
def test_dense_or_skewed_hours_are_partially_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, pumps
):
    monkeypatch.setattr("volute.trends.readings.ROWS_PER_TASK", 5)
    readings = [
        (pump, parse_timestamp("2024-03-01").replace(day=ord(pump) - 64), 2.0)
        for pump in pumps
    ]
    _, plan = get_hourly_means_and_plan(
        spark, write_fleet(tmp_path, telemetry=readings)
    )
    assert plan.rindex("Exchange") < plan.index("partial_avg")


def test_hourly_vibration_returns_no_rows_for_empty_files(spark, empty_dir):
    assert get_hourly_means_and_plan(spark, empty_dir)[0] == []


def test_faults_match_next_incident_without_exploding_date_range(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=incidents.checkpoint)
    monkeypatch.setattr(incidents, "checkpoint", checkpoint_spy)
    incident_log = make_df(
        spark,
        [("A", day("2024-03-20")), ("B", day("2024-06-01"))],
        pump_id="string",
        incident_date="date",
    )
    faults = [
        ("A", day(f"2024-03-{day_of_month:02}"), f"F{day_of_month}")
        for day_of_month in (5, 6, 6, 19, 20, 21)
    ]
    result = incidents.compute_precursor_stats(
        incident_log,
        make_df(
            spark, faults, pump_id="string", fault_date="date", fault_code="string"
        ),
    )
    assert "Generate" not in get_executed_plan(checkpoint_spy.call_args.args[0])
    expected = [("F5", 1, 0), ("F6", 1, 1), ("F19", 1, 1), ("F20", 1, 0), ("F21", 1, 0)]
    assert_rows(result.select("fault_code", "times_raised", "times_followed"), expected)


def make_time_series_table(spark, path, **options):
    return StoredTable(
        spark,
        str(path),
        "time timestamp_ntz, value bigint",
        ["time"],
        time="time",
        **options,
    )


def make_daily_df(spark, value, *days):
    rows = [
        (day_of_month and parse_timestamp(f"2024-03-{day_of_month:02} 02:30"), value)
        for day_of_month in days
    ]
    return make_df(spark, rows, time="timestamp_ntz", value="bigint").coalesce(1)


def test_replace_sorts_by_day_within_each_file(spark, tmp_path):
    table = make_time_series_table(spark, tmp_path, file_rows=3)
    df = make_daily_df(spark, 1, 12, 10, 11, 9, None, 9, 2, 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        table.replace(df)
    files = [
        pq.ParquetFile(file).read()
        for file in sorted(tmp_path.glob("commit=*/*.parquet"))
    ]
    days = [
        [stored_day and stored_day.day for stored_day in file["stored_day"].to_pylist()]
        for file in files
    ]
    assert days == [[10, 11, 12], [None, 9, 9], [1, 2]]
    assert_rows(table.read(), [tuple(row) for row in df.collect()])


def test_read_joins_only_upserts_and_overlapping_days(spark, tmp_path, monkeypatch):
    table = make_time_series_table(spark, tmp_path)
    table.replace(make_daily_df(spark, 1, 1, 2, 3, None))
    table.upsert(make_daily_df(spark, 2, 2, 4, 5))
    table.upsert(make_daily_df(spark, 3, 5, 6, 7))
    table.append(make_daily_df(spark, 4, 2, None))
    join_spy = Mock(wraps=table._not_displaced)
    monkeypatch.setattr(table, "_not_displaced", join_spy)
    expected = [
        (1, 1),
        (3, 1),
        (None, 1),
        (2, 2),
        (4, 2),
        (5, 3),
        (6, 3),
        (7, 3),
        (2, 4),
        (None, 4),
    ]
    assert_rows(table.read().selectExpr("day(time)", "value"), expected)
    existing, upserts = (
        side.selectExpr("day(time)", "value") for side in join_spy.call_args.args
    )
    assert_rows(existing, [(2, 1), (3, 1), (2, 2), (4, 2), (5, 2)])
    assert_rows(upserts, [(2, 2), (4, 2), (5, 2), (5, 3)])


def test_merge_shuffles_source_records_once(spark, tmp_path):
    readings = {
        "a": {"A": 1},
        "b": {"A": 2, "B": 2},
        "untimed": {"B": 3, "C": 3},
        "refused": {"C": 4, "D": "high"},
    }
    files = {
        f"pump_telemetry/{name}": "h\n"
        + "".join(f"{pump},2024-03-01 10:00:00,{levels[pump]},,,\n" for pump in levels)
        for name, levels in readings.items()
    }
    mtimes = [
        ("a", "01:00"),
        ("a", "03:10"),
        ("b", "02:30"),
        ("refused", "04:00"),
        ("refused", "04:00"),
    ]
    mtimes = [
        (f"pump_telemetry/{name}", parse_timestamp(f"2024-03-10 {time}"))
        for name, time in mtimes
    ]
    arrivals = make_df(spark, mtimes, file_path="string", last_modified="timestamp_ntz")
    delivery = Delivery(spark, write_files(tmp_path / "in", files))
    fleet = Fleet(spark, str(tmp_path / "fleet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        merged = loads.merge_table(delivery, fleet, schemas.TELEMETRY, arrivals)
        assert_rows(
            fleet.telemetry.select("pump_id", "pump_vibration_rms"),
            [("A", 1.0), ("B", 2.0), ("C", 3.0)],
        )
        assert_rows(
            merged.refused.select("file_path", "line_number"),
            [("pump_telemetry/refused", 3)],
        )
        assert len(re.findall(r"\bExchange", get_executed_plan(merged.rows))) == 1


def test_inbox_packs_new_files_into_full_batches(spark, tmp_path):
    folder = write_files(tmp_path / "in", {f"R{i}": "" for i in range(25)})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folders.Inbox(spark, folder, files_per_batch=10).note_arrivals(
            str(tmp_path / "ledger")
        )
    assert sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("ledger/*.parquet")
    ) == [5, 10, 10]
