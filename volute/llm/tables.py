"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.sources.scratch import new_scratch_path

# A broadcast table of this many 64-bit keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_text().alias("text"))


def get_field_ddl(df: DataFrame, column: str) -> str:
    """Return a column's name and type as a DDL schema fragment."""
    return f"`{column}` {df.schema[column].dataType.simpleString()}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage and read it back, so that it survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialised key table and add a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a Parquet table and add each row's zero-based ``position`` in write order.

    Spark does not guarantee file read order. A position is the row's index in its file plus the row count of all
    earlier files, so only the per-file counts are sorted. It is null if ``df`` is not read directly from files.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.select(*columns, F.lit(None).cast("long").alias("position"))
    row_counts = (
        df.select(file_metadata["file_path"].alias("path")).groupBy("path").count()
    )
    # Part numbers are only padded to five digits, so order by path length first.
    row_offset = F.sum("count").over(Window.orderBy(F.length("path"), "path")) - F.col(
        "count"
    )
    file_offsets = stored(
        row_counts.select(F.xxhash64("path").alias("file"), row_offset.alias("before")),
        "files",
    )
    indexed_df = df.select(
        F.struct(*columns),
        F.xxhash64(file_metadata["file_path"]),
        file_metadata["row_index"],
    )
    indexed_df = indexed_df.toDF("row", "file", "number").join(
        broadcast_keys_if_small(file_offsets), "file"
    )
    return indexed_df.select(
        "row.*", (F.col("before") + F.col("number")).alias("position")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``. All rows are returned if ``df`` is within the limit."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return df.filter(hash_bucket < max_rows).orderBy(hash_bucket, key).limit(max_rows)


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of how many elements it has."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], fields_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{fields_ddl}>>"))
    )
