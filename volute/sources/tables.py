"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new folder and is committed once a numbered version file lists that folder::

    pump_telemetry/commit=00000002-5f1c09ab/
    pump_telemetry/_versions/00000002.json

An interrupted write therefore leaves the table unchanged, and replayed micro-batches are detected. The cost of an
append or upsert is proportional to its own rows. Recent commits are periodically compacted, so the commit count
grows logarithmically with the number of writes; data from the last overwrite is never rewritten.

Nothing is deleted: ``obsolete_paths`` lists what a retention job may remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volute.functions.lists import isin_large_list
from volute.operators.joins import skew_aware_join
from volute.operators.projection import create_empty_df
from volute.operators.sizes import (
    ROWS_PER_TASK,
    broadcast_or_hint,
    fits_broadcast,
    sort_in_runs,
)
from volute.sources import filesystem
from volute.sources.scratch import checkpoint

# Compaction threshold: this many commits at one level are merged into a single commit at the next level.
FOLD_AT = 16
_DAY = "stored_day"
_DISPLACES = "stored_displaces"
_OUTDATED = "stored_outdated"


class _Commit(NamedTuple):
    folder: str
    has_upserts: bool
    # Number of times the commit's rows have been compacted; None for an overwrite.
    level: int | None

    @property
    def number(self) -> int:
        return int(self.folder.removeprefix("commit=").partition("-")[0])


class _Version(NamedTuple):
    number: int = 0
    commits: Sequence[_Commit] = ()
    batch_id: int = -1
    origin: str | None = None


class StoredTable:
    """A versioned Parquet table at ``path``.

    If ``schema`` is given, missing columns are filled with nulls. ``key`` is required to write or read upserts.
    For keys with many rows, ``key_rows`` can be a SQL predicate matching at least one row per key in each write;
    reads then use only those rows to find superseded keys. ``file_rows`` caps the rows per file, if nonzero.

    Spark supports Parquet data skipping on dates but not on ``timestamp_ntz``. If ``time`` names a key column
    of that type, its date is also stored and used to sort each file, which keeps short date-range reads cheap.
    Other tables can set a sort column with ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        time: str | None = None,
        order: str | None = None,
        key_rows: str | None = None,
        file_rows: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.time = time
        self.order = _DAY if time else order
        self.key_rows = key_rows
        self.file_rows = file_rows

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self._version_file(1))

    def create_if_missing(self) -> None:
        """Create an empty table if none exists. Requires a schema."""
        if not self.exists():
            self._publish(_Version(1))

    def state(self) -> str:
        """Return a version token that changes with every write."""
        version = self._version()
        return " ".join(
            [str(version.number), *(commit.folder for commit in version.commits[-1:])]
        )

    def origin(self) -> str | None:
        """Return the identifier of the source data, as last recorded by ``set_origin``."""
        return self._version().origin

    def set_origin(self, origin: str | None) -> None:
        version = self._version()
        self._publish(version._replace(number=version.number + 1, origin=origin))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(lambda rows: rows)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys``, which is evaluated up to twice."""
        if not self._version().commits:
            return self.read()
        date_filter, count = F.lit(True), None
        if self.time:
            # Safe to collect: there is only one row per distinct date.
            daily_counts = dict(
                keys.groupBy(F.col(self.time).cast("date")).count().collect()
            )
            date_filter, count = isin_large_list(_DAY, filter(None, daily_counts)), sum(
                daily_counts.values()
            )
        lookup_keys = broadcast_or_hint(keys.select(*self.key), "merge", count)
        return self._read(
            lambda rows: rows.filter(date_filter)
            .join(lookup_keys, self.key, "left_semi")
            .select(*rows.columns)
        )

    def read_from(self, start_date: date | Column) -> DataFrame:
        """Read the rows of a time series dated on or after ``start_date``."""
        return self._read(lambda rows: rows.filter(F.col(_DAY) >= start_date))

    def read_last_days(self, days: int) -> DataFrame:
        """Read the rows for the latest stored date and the given number of days before it."""
        rows = self._scan(self._version().commits, self.schema)
        return self.read_from(rows.agg(F.date_sub(F.max(_DAY), days)).scalar())

    def replace(self, rows: DataFrame) -> None:
        version = self._version()
        write = self._write_history if self.time else self._write
        commit = _Commit(write(self._fitted(rows), version.number + 1), False, None)
        self._publish(_Version(version.number + 1, [commit], version.batch_id))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._add(self._fitted(rows), False, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert the given rows, replacing all existing rows with the same key.

        Rows with a null key column are dropped, because a later upsert could never match them.
        """
        self._require_key()
        valid_rows = self._fitted(rows).dropna(subset=self.key)
        self._add(
            valid_rows.withColumn(_DISPLACES, F.expr(self.key_rows or "true")),
            True,
            batch_id,
        )

    def obsolete_paths(self) -> list[str]:
        """List overwritten, compacted or uncommitted folders, which new readers do not need."""
        active_folders = {commit.folder for commit in self._version().commits}
        folders = filesystem.matching(self.spark, self.path, "commit=*")
        return [
            path for path in folders if path.rpartition("/")[2] not in active_folders
        ]

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(f"Upserts need a key, and none is given for {self.path}")

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _version(self) -> _Version:
        number = filesystem.find_last_sequence_number(self.spark, self._version_file)
        if not number:
            return _Version()
        version = _Version(
            **json.loads(filesystem.read_text(self.spark, self._version_file(number)))
        )
        return version._replace(
            commits=[_Commit(*commit) for commit in version.commits]
        )

    def _publish(self, version: _Version) -> None:
        filesystem.create_text_atomically(
            self.spark,
            self._version_file(version.number),
            json.dumps(version._asdict()),
        )

    def _add(self, rows: DataFrame, has_upserts: bool, batch_id: int | None) -> None:
        number, commits, last_batch_id, origin = self._version()
        if batch_id is not None and batch_id <= last_batch_id:
            return
        commits = [*commits, _Commit(self._write(rows, number + 1), has_upserts, 0)]
        while [commit.level for commit in commits[-FOLD_AT:]] == [
            commits[-1].level
        ] * FOLD_AT:
            commits[-FOLD_AT:] = [self._folded(commits[-FOLD_AT:], number + 1)]
        self._publish(
            _Version(
                number + 1,
                commits,
                last_batch_id if batch_id is None else batch_id,
                origin,
            )
        )

    def _folded(self, commits: Sequence[_Commit], number: int) -> _Commit:
        # Infer the schema from the files, since other writers may have written additional columns.
        rows = self._standing(commits, lambda df: df, schema=None)
        # Avoid shuffling keys with many rows, which compress well only while stored together.
        output_rows = (
            rows
            if self.key_rows
            else rows.hint("rebalance", *filter(None, [self.order]))
        )
        folder = self._write(output_rows, number)
        return _Commit(
            folder, any(commit.has_upserts for commit in commits), commits[-1].level + 1
        )

    def _read(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        version = self._version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._standing(version.commits, key_filter, self.schema).drop(
            _DAY, _DISPLACES
        )

    def _standing(
        self,
        commits: Sequence[_Commit],
        key_filter: Callable[[DataFrame], DataFrame],
        schema: str | None,
    ) -> DataFrame:
        """Return rows not superseded by a later upsert. ``key_filter`` must keep all or none of a key's rows."""
        rows = key_filter(self._scan(commits, schema))
        upsert_commits = [commit for commit in commits[1:] if commit.has_upserts]
        if not upsert_commits:
            return rows.drop("commit")
        self._require_key()
        if self.key_rows:
            outdated = (
                self._with_outdated(rows.filter(self.key_rows))
                .filter(_OUTDATED)
                .select(*self.key, "commit")
            )
            outdated = broadcast_or_hint(checkpoint(outdated), "shuffle_hash")
            return (
                rows.join(outdated, outdated.columns, "left_anti")
                .select(*rows.columns)
                .drop("commit")
            )
        upserted_rows = self._scan(upsert_commits, schema)
        if (
            self.time
            and all(commit.has_upserts for commit in commits)
            and not fits_broadcast(upserted_rows)
        ):
            # An upsert-only time series would need a self-join. A window gives the same result in one shuffle.
            return (
                self._with_outdated(rows)
                .filter(~F.col(_OUTDATED))
                .drop(_OUTDATED, "commit")
            )
        updates = key_filter(upserted_rows.filter(_DISPLACES))
        if not (self.time and commits[0].level is None):
            return self._not_displaced(rows, updates)
        # Updates to bulk-loaded history are mostly recent, so skip the join for dates before the earliest update.
        # Also exclude rows from the last upsert onward, which nothing supersedes, and update keys for new dates.
        is_final = F.col("commit") >= upsert_commits[-1].number
        older_rows = rows.filter(~is_final)
        start_date = updates.agg(F.coalesce(F.min(_DAY), F.lit(date.max))).scalar()
        end_date = older_rows.agg(F.coalesce(F.max(_DAY), F.lit(date.max))).scalar()
        corrections = updates.filter(F.col(_DAY) <= end_date)
        out_of_range = older_rows.filter(
            (F.col(_DAY) < start_date) | F.col(_DAY).isNull()
        )
        unaffected = out_of_range.unionByName(rows.filter(is_final)).drop("commit")
        return unaffected.unionByName(
            self._not_displaced(
                older_rows.filter(F.col(_DAY) >= start_date), corrections
            )
        )

    def _with_outdated(self, rows: DataFrame) -> DataFrame:
        """Flag rows superseded by a later upsert of the same key within ``rows``."""
        latest_commit = F.max(F.when(F.col(_DISPLACES), F.col("commit"))).over(
            Window.partitionBy(*self.key)
        )
        return rows.withColumn(
            _OUTDATED, (F.col("commit") < latest_commit).eqNullSafe(True)
        )

    def _not_displaced(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        latest = updates.groupBy(*self.key).agg(F.max("commit").alias("commit"))
        same_key = [
            F.col(f"stored.{column}") == F.col(f"newest.{column}")
            for column in self.key
        ]
        is_outdated = [*same_key, F.col("stored.commit") < F.col("newest.commit")]
        return skew_aware_join(
            rows.alias("stored"), latest.alias("newest"), is_outdated, "left_anti"
        ).drop("commit")

    def _scan(self, commits: Sequence[_Commit], schema: str | None) -> DataFrame:
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        if schema:
            read_schema = f"{schema}, {_DAY} date, {_DISPLACES} boolean, commit string"
            if not commits:
                return create_empty_df(self.spark, read_schema)
            reader = reader.schema(read_schema)
        rows = reader.parquet(
            *(
                filesystem.escape_glob(f"{self.path}/{commit.folder}")
                for commit in commits
            )
        )
        return rows.withColumn(
            "commit", F.substring_index("commit", "-", 1).cast("long")
        )

    def _fitted(self, rows: DataFrame) -> DataFrame:
        if self.schema:
            rows = rows.to(StructType.fromDDL(self.schema).toNullable())
        return (
            rows.withColumn(_DAY, F.col(self.time).cast("date")) if self.time else rows
        )

    def _write(self, rows: DataFrame, number: int) -> str:
        sorted_rows = rows.sortWithinPartitions(self.order) if self.order else rows
        return self._write_files(sorted_rows, number, self.file_rows)

    def _write_history(self, rows: DataFrame, number: int) -> str:
        """Write a time series, sorting one file at a time, as a task's compressed input may far exceed its memory."""
        file_rows = self.file_rows or ROWS_PER_TASK
        return self._write_files(sort_in_runs(rows, _DAY, file_rows), number, file_rows)

    def _write_files(self, rows: DataFrame, number: int, file_rows: int) -> str:
        folder = f"commit={number:08d}-{uuid.uuid4().hex[:8]}"
        writer = (
            rows.write.option("maxRecordsPerFile", file_rows)
            if file_rows
            else rows.write
        )
        writer.parquet(f"{self.path}/{folder}")
        return folder
