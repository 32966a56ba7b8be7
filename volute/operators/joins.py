"""Helpers for joining large, skewed tables to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.operators.sizes import fits_broadcast


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to ``lookup_df``.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles, and AQE splits
    skewed partitions across tasks, but only if both sides come directly from an exchange. A lookup
    table just aggregated on the join key does not, so a rebalance hint adds that exchange.
    """
    if not fits_broadcast(lookup_df):
        lookup_df = lookup_df.hint("rebalance")
    return df.join(lookup_df, [on] if isinstance(on, str) else list(on), how)


def find_hot_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys that would fill more than half a shuffle partition, so at most two keys per partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.groupBy(key_col).agg(F.count("*").alias("_rows"))
    return counts_df.filter(
        F.col("_rows") * 2 * num_partitions > counts_df.agg(F.sum("_rows")).scalar()
    ).select(key_col)


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per non-null key, taking the maximum of each other column, to prevent join fan-out."""
    max_aggs = [
        F.max(column).alias(column) for column in df.columns if column != key_col
    ]
    non_null_df = df.filter(F.col(key_col).isNotNull())
    return (
        non_null_df.groupBy(key_col).agg(*max_aggs)
        if max_aggs
        else non_null_df.distinct()
    )


def with_match_flag(
    df: DataFrame, flag_col: str, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row has a match in ``lookup_df`` on ``join_keys``."""
    lookup_keys_df = (
        lookup_df.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_aware_join(df, lookup_keys_df, join_keys).fillna(False, [flag_col])
