"""Row counts and checks for primary and foreign key constraints, which the tables declare but do not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.projection import stack
from volute.operators.sizes import checkpoint_for_join
from volute.sources.schemas import TableSchema


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the uppercase name and row count of each table."""
    return stack(
        df.agg(F.lit(name.upper()).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return foreign keys in ``child`` that are missing from ``parent``, with row counts. Null keys are ignored."""
    key_counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "missing_key")


def broken_keys(rows: DataFrame, table: TableSchema) -> DataFrame:
    """Return keys that are duplicated or contain a null.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    has_null = F.array_contains(
        F.array(*(F.col(column).isNull() for column in table.key)), True
    )
    key_hash = F.xxhash64(*table.key)
    # Find candidate violations by key hash. A key containing a null counts twice, as even one occurrence is invalid.
    hash_counts = rows.groupBy(key_hash.alias("key_hash")).agg(
        F.sum(F.when(has_null, 2).otherwise(1)).alias("uses")
    )
    # If there are too many candidates to broadcast, use a shuffle hash join to avoid sorting the full table.
    candidates = checkpoint_for_join(
        hash_counts.filter(F.col("uses") > 1).select("key_hash"),
        otherwise="shuffle_hash",
    )
    candidate_rows = rows.join(candidates, key_hash == F.col("key_hash"), "left_semi")
    row_counts = candidate_rows.groupBy(*table.columns).agg(
        F.count("*").alias("copies")
    )
    keys = row_counts.groupBy(*table.key).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    # Filter out false positives caused by hash collisions.
    return keys.filter((F.col("row_count") > 1) | has_null).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key[0]).alias("key_value"),
        (F.col(table.time) if table.time else F.lit(None))
        .cast("timestamp_ntz")
        .alias("key_ts"),
        "row_count",
        "distinct_rows",
    )
