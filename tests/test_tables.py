"""Test stored tables and scratch directory configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.build import parse_timestamp, get_executed_plan, make_df
from tests.compare import assert_rows
from volute.sources import filesystem, tables
from volute.sources.scratch import get_shared_folder
from volute.sources.tables import StoredTable


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AT", 2)
    return StoredTable(
        spark, str(tmp_path / "é [x] table"), "key string, value bigint", ["key"]
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, list(pairs), key="string", value="bigint")


def test_read_raises_until_table_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing()
    assert_rows(table.read(), [])


def test_table_can_be_overwritten_from_its_own_snapshot(table, rows):
    table.replace(rows(("a", 1)))
    snapshot = table.read()
    table.replace(snapshot.withColumn("value", F.col("value") + 1))
    assert_rows(table.read(), [("a", 2)])
    assert_rows(snapshot, [("a", 1)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("key").cast("long"))
        )
    # Simulate a killed write, which leaves orphan files that no table version references.
    rows(("half", 0)).write.parquet(f"{table.path}/commit=00000002-killed")
    assert_rows(table.read(), [("a", 1)])
    table.append(rows(("b", 2)))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 2), ("c", 2), (None, 2)))
    table.append(rows(("a", 3)))
    table.upsert(rows(("c", 4), ("c", 5)))
    assert_rows(
        table.read(),
        [("a", 2), ("a", 3), ("b", 1), ("b", 1), ("c", 4), ("c", 5), (None, 1)],
    )


def test_upserts_are_compacted_and_replayed_batches_are_skipped(table, rows):
    for batch_id in range(3):
        table.upsert(rows((f"k{batch_id}", batch_id), ("last", batch_id)), batch_id)
    table.upsert(rows(("last", 99)), batch_id=2)
    table.append(rows(("last", 99)), batch_id=1)
    assert_rows(table.read(), [("k0", 0), ("k1", 1), ("k2", 2), ("last", 2)])
    assert (
        len(list(Path(table.path).glob("commit=*"))) - len(table.obsolete_paths()) == 2
    )


def test_compaction_limits_active_commits_without_rewriting_base_commit(
    table, rows, monkeypatch
):
    table.replace(rows(("old", 0), ("corrected", 0)))
    (base_commit,) = Path(table.path).glob("commit=*")
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "matching")
        for i in range(4):
            table.upsert(
                rows(("corrected", i)).select("key")
                if i == 3
                else rows(("corrected", i))
            )
            table.append(rows(("new", i)))
    active = {str(path) for path in Path(table.path).glob("commit=*")} - {
        path[5:] for path in table.obsolete_paths()
    }
    assert len(active) == 2 and str(base_commit) in active
    assert_rows(
        table.read(), [("old", 0), ("corrected", None), *(("new", i) for i in range(4))]
    )


def test_time_series_table_supports_date_filter_pushdown_and_key_lookup(
    spark, tmp_path
):
    def make_readings(*rows):
        return make_df(
            spark,
            [(ts and parse_timestamp(ts), value) for ts, value in rows],
            time="timestamp_ntz",
            value="bigint",
        )

    table = StoredTable(
        spark, str(tmp_path), "time timestamp_ntz, value bigint", ["time"], time="time"
    )
    table.replace(
        make_readings(
            ("2024-03-08 23:59", 1),
            ("2024-03-09", 1),
            ("2024-03-10 02:30", 1),
            (None, 1),
        )
    )
    table.upsert(make_readings(("2024-03-09", 2)))
    assert_rows(
        table.read_last_days(1),
        [(parse_timestamp("2024-03-09"), 2), (parse_timestamp("2024-03-10 02:30"), 1)],
    )
    assert "GreaterThanOrEqual(stored_day," in get_executed_plan(
        table.read_last_days(1)
    )
    assert_rows(table.read().select("value"), [(1,), (2,), (1,), (1,)])
    bypass_plan, anti_join_plan = get_executed_plan(table.read()).split("LeftAnti", 1)
    assert (
        "LessThan(stored_day," in bypass_plan
        and "GreaterThanOrEqual(stored_day," in anti_join_plan
    )
    assert_rows(
        table.read_keys(make_readings(("2024-03-09", 0), ("2024-03-10", 0), (None, 0))),
        [(parse_timestamp("2024-03-09"), 2)],
    )


def session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints(master, None))
