"""Helpers for building small test tables and data directories."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from volute.sources import schemas
from volute.sources.schemas import TableSchema

TABLES = {
    "telemetry": schemas.TELEMETRY,
    "assets": schemas.ASSETS,
    "incidents": schemas.INCIDENTS,
    "fault_codes": schemas.FAULT_CODES,
    "faults": schemas.FAULTS,
    "reports": schemas.REPORT_FILES,
    "changes": schemas.REPORT_CHANGES,
    "vectors": schemas.REPORT_VECTORS,
    "requests": schemas.SEARCH_REQUESTS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def make_arrow_table(column_types: dict[str, str], rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    return pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(column_types, rows), TableSchema("rows", column_types, ()).ddl
    )


def write_table(path: Path, schema: TableSchema, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema.types, rows), path)


def write_fleet(directory: Path, **rows: list[tuple]) -> str:
    """Write every fleet table as Parquet and return the directory path. Omitted tables are written empty."""
    assert set(rows) <= set(TABLES)
    for name, schema in TABLES.items():
        write_table(directory / f"{schema.name}.parquet", schema, rows.get(name, []))
    return str(directory)


def make_report_rows(reports: dict[str, str]) -> list[tuple]:
    return [
        (name, parse_timestamp("2024-12-01"), text) for name, text in reports.items()
    ]


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("\n+- == Initial Plan ==")[0]
        )
