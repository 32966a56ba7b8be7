"""Top-k and ranking operators that avoid sorting an entire table or hot group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volute.operators.joins import find_hot_keys
from volute.operators.sizes import repartition_by_row_count
from volute.sources.scratch import checkpoint

# Compare scores at six decimal places so floating-point error cannot reorder tied rows.
SCORE_SCALE = 1_000_000


def score_desc_order(score_col: str, tie_break_col: str) -> list[Column]:
    """Return the sort order for search results: score descending, then ``tie_break_col`` ascending."""
    return [F.rint(F.col(score_col) * SCORE_SCALE).desc(), F.asc(tie_break_col)]


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based ``position``."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_k_per_group(
    rows: DataFrame, group: str | list[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit map-side, so large groups are reduced before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def with_rank(
    rows: DataFrame,
    name: str,
    by: str,
    *,
    within: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add a SQL ``rank()`` column: 1 plus the number of rows that sort earlier, with nulls last.

    If ``within`` is set, each group is ranked separately. Regular groups use a window function; hot groups
    and global rankings are range-partitioned across tasks. ``rows`` is read several times, so
    checkpoint it first if it is expensive to compute.
    """
    order = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    if within is None:
        return _rank_by_ranges(rows, name, [], by, order)
    regular_df, hot_df = _split_hot_groups(rows, within)
    window_rank = F.rank().over(Window.partitionBy(within).orderBy(order)).cast("long")
    return regular_df.withColumn(name, window_rank).unionByName(
        _rank_by_ranges(hot_df, name, [within], by, order)
    )


def weighted_medians(
    rows: DataFrame, group: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median``, using ``count_col`` as a frequency weight.

    ``rows`` is read several times.
    """
    regular_df, hot_df = _split_hot_groups(
        rows.select(group, value_col, F.col(count_col).alias("_rows")), group
    )
    regular_df = repartition_by_row_count(regular_df, rows.count(), group)
    group_window = Window.partitionBy(group)
    rank = 1 + _count_preceding_rows(group_window.orderBy(value_col))
    regular_df = regular_df.withColumns(
        {"_rank": rank, "_all": F.sum("_rows").over(group_window)}
    )
    totals = F.broadcast(hot_df.groupBy(group).agg(F.sum("_rows").alias("_all")))
    hot_df = _join_column_null_safe(
        _rank_by_ranges(
            hot_df, "_rank", [group], value_col, F.asc(value_col), F.sum("_rows")
        ),
        totals,
        [group],
        "_all",
    )
    median_ranks = F.ceil(F.col("_all") / 2), F.floor(F.col("_all") / 2) + 1
    lower, upper = (
        F.max(F.when(F.col("_rank") <= median_rank, F.col(value_col)))
        for median_rank in median_ranks
    )
    return (
        regular_df.unionByName(hot_df)
        .groupBy(group)
        .agg(((lower + upper) / 2).alias("median"))
    )


def with_low_cardinality_rank(rows: DataFrame, name: str, value_col: str) -> DataFrame:
    """Add a descending rank like ``with_rank``, optimized for a low-cardinality column."""
    value_counts = rows.groupBy(value_col).agg(F.count("*").alias("_rows"))
    ranks = value_counts.withColumn(
        name, 1 + _count_preceding_rows(Window.orderBy(F.desc_nulls_last(value_col)))
    )
    return _join_column_null_safe(rows, F.broadcast(ranks), [value_col], name)


def _split_hot_groups(rows: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    hot_keys = F.broadcast(checkpoint(find_hot_keys(rows, group)).toDF("_hot"))
    is_hot = F.col(group).eqNullSafe(F.col("_hot"))
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def _rank_by_ranges(
    rows: DataFrame,
    name: str,
    group: list[str],
    by: str,
    order: Column,
    count_expr: Column | None = None,
) -> DataFrame:
    """Rank rows by counting each distinct value and range-partitioning the values evenly.

    A value's rank is its rank within its partition plus the row counts of all preceding partitions.
    """
    value_counts = rows.groupBy(*group, by).agg(
        (F.count("*") if count_expr is None else count_expr).alias("_rows")
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    value_counts = checkpoint(
        value_counts.repartitionByRange(*group, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = value_counts.groupBy(*group, "_range").agg(F.sum("_rows").alias("_rows"))
    offsets = totals.withColumn(
        "_offset", _count_preceding_rows(Window.partitionBy(*group).orderBy("_range"))
    )
    # The offsets are safe to broadcast: one row per shuffle partition plus one per hot group.
    with_offsets = _join_column_null_safe(
        value_counts, F.broadcast(offsets), [*group, "_range"], "_offset"
    )
    rank = (
        1
        + F.col("_offset")
        + _count_preceding_rows(Window.partitionBy("_range", *group).orderBy(order))
    )
    return _join_column_null_safe(
        rows, with_offsets.withColumn(name, rank), [by, *group], name
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_rows")


def _join_column_null_safe(
    rows: DataFrame, source: DataFrame, join_keys: Sequence[str], column: str
) -> DataFrame:
    """Add one column from ``source`` using a null-safe left join."""
    conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"source.{key}")) for key in join_keys
    ]
    return (
        rows.alias("rows")
        .join(source.alias("source"), conditions, "left")
        .select("rows.*", f"source.{column}")
    )
