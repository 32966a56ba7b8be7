"""Exact nearest neighbours by cosine similarity.

Queries have the columns ``query_id`` and ``vector``; items have ``item_id`` and ``vector``. Each task
multiplies a bounded block of queries by a bounded block of items and returns only the top ``k`` per
query, so the cross join is never materialized. Results have ``query_id``, any query columns named
in ``keep``, ``item_id``, ``similarity`` and ``position``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from volute.operators.joins import skew_aware_join
from volute.operators.ranking import SCORE_SCALE, score_desc_order, top_k_per_group

# Maximum rows per side that a task holds in memory at once; also the broadcast row limit.
BLOCK_ROWS = 8_192
_MAX_PRODUCT_ELEMENTS = 1 << 20


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    group: str | None = None,
    keep: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest items for each query.

    If ``group`` is set, each query searches only the groups it has a row for. Queries that fit in one block
    are broadcast, so the items are scanned without a shuffle. Otherwise, fall back to ``nearest_in_blocks``.
    """
    queries, items = _prepare_inputs(queries, items, group, keep)
    query_block = queries.limit(block_rows + 1).toArrow()
    if query_block.num_rows > block_rows:
        return nearest_in_blocks(queries, items, k, "_group", keep, block_rows)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        _split_by_group(query_block)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key, group_items in _split_by_group(
                pa.Table.from_batches([batch])
            ).items():
                yield from _top_k_in_block(
                    broadcast_queries.value[group_key], group_items, k, keep
                ).to_batches()

    if query_block.num_rows == 0:
        items = items.limit(0)
    elif group is not None:
        items = items.join(F.broadcast(queries.select("_group")), "_group", "left_semi")
    return _merge_top_k(
        items.mapInArrow(search_partition, _result_schema(queries, items, keep)), k
    )


def nearest_of_few(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    group: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest items for each query, broadcasting the items if they fit in one block.

    Intended for large query sets. Each query must belong to a single group.
    """
    queries, items = _prepare_inputs(queries, items, group, keep)
    item_block = items.limit(BLOCK_ROWS + 1).toArrow()
    if item_block.num_rows > BLOCK_ROWS:
        return nearest_in_blocks(queries, items, k, "_group", keep)
    broadcast_items = queries.sparkSession.sparkContext.broadcast(
        _split_by_group(item_block)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key, group_queries in _split_by_group(
                pa.Table.from_batches([batch])
            ).items():
                if group_key in broadcast_items.value:
                    yield from _top_k_in_block(
                        group_queries, broadcast_items.value[group_key], k, keep
                    ).to_batches()

    return queries.mapInArrow(search_partition, _result_schema(queries, items, keep))


def nearest_in_blocks(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    group: str,
    keep: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``nearest`` when both sides are too large to broadcast. Each input is read twice.

    A group with more than ``block_rows`` rows on either side is split into blocks, and each
    (query block, item block) pair is processed independently.
    """
    queries, items = _prepare_inputs(queries, items, group, keep)
    tagged_keys = queries.select("_group", F.lit(True).alias("is_query")).union(
        items.select("_group", F.lit(False))
    )
    block_counts = tagged_keys.groupBy("_group").agg(
        F.ceil(F.count_if("is_query") / block_rows).alias("_query_blocks"),
        F.ceil(F.count_if(~F.col("is_query")) / block_rows).alias("_item_blocks"),
    )
    block_counts = block_counts.filter(
        (F.col("_query_blocks") > 0) & (F.col("_item_blocks") > 0)
    )

    def hash_block_id(id_col: str, num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.col(num_blocks_col))

    def explode_block_ids(num_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(num_blocks_col) - 1))

    def group_by_block_pair(
        df: DataFrame, query_block_id: Column, item_block_id: Column
    ):
        block_cols = {"_query_block": query_block_id, "_item_block": item_block_id}
        replicated = (
            skew_aware_join(df, block_counts, "_group", "inner")
            .withColumns(block_cols)
            .select(*df.columns, *block_cols)
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return replicated.toDF(*replicated.columns).groupBy("_group", *block_cols)

    def search_block_pair(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, item_block, k, keep)

    grouped_queries = group_by_block_pair(
        queries,
        hash_block_id("query_id", "_query_blocks"),
        explode_block_ids("_item_blocks"),
    )
    grouped_items = group_by_block_pair(
        items,
        explode_block_ids("_query_blocks"),
        hash_block_id("item_id", "_item_blocks"),
    )
    return _merge_top_k(
        grouped_queries.cogroup(grouped_items).applyInArrow(
            search_block_pair, _result_schema(queries, items, keep)
        ),
        k,
    )


def _to_normalized_matrix(block: pa.Table) -> np.ndarray:
    """Convert a block's vectors to a matrix with L2-normalized rows."""
    values = block["vector"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(block.num_rows, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _prepare_inputs(
    queries: DataFrame, items: DataFrame, group: str | None, keep: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    group_key = (F.lit(0) if group is None else F.col(group)).alias("_group")
    query_columns = dict.fromkeys(["query_id", "vector", *keep])
    return queries.select(group_key, *query_columns), items.select(
        group_key, "item_id", "vector"
    )


def _result_schema(
    queries: DataFrame, items: DataFrame, keep: Sequence[str]
) -> StructType:
    types = {name: queries.schema[name].dataType for name in ("query_id", *keep)}
    types |= {
        "item_id": items.schema["item_id"].dataType,
        "similarity": DoubleType(),
        "position": IntegerType(),
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates, "query_id", score_desc_order("similarity", "item_id"), k
    )


def _split_by_group(block: pa.Table) -> dict[object, pa.Table]:
    indexed = pa.table({"name": block["_group"], "row": np.arange(block.num_rows)})
    groups = indexed.group_by("name", use_threads=False).aggregate([("row", "list")])
    return {
        key.as_py(): block.take(indices.values)
        for key, indices in zip(groups["name"], groups["row_list"])
    }


def _top_k_in_block(
    queries: pa.Table, items: pa.Table, k: int, keep: Sequence[str]
) -> pa.Table:
    """Return each query's top ``k`` items within one block, ordered as in ``score_desc_order``."""
    items = items.sort_by("item_id")
    k = min(k, items.num_rows)
    top_indices = np.empty((queries.num_rows, k), dtype=np.int64)
    similarity = np.empty((queries.num_rows, k))
    if top_indices.size:
        query_matrix = _to_normalized_matrix(queries)
        item_matrix = _to_normalized_matrix(items)
        tie_break = np.arange(items.num_rows) / items.num_rows
        chunk_size = max(1, _MAX_PRODUCT_ELEMENTS // items.num_rows)
        for start in range(0, queries.num_rows, chunk_size):
            chunk = slice(start, start + chunk_size)
            cosines = query_matrix[chunk] @ item_matrix.T
            sort_keys = tie_break - np.rint(cosines * SCORE_SCALE)
            unsorted_top = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
            top_indices[chunk] = np.take_along_axis(
                unsorted_top,
                np.take_along_axis(sort_keys, unsorted_top, 1).argsort(axis=1),
                1,
            )
            similarity[chunk] = np.take_along_axis(cosines, top_indices[chunk], 1)
    repeated_queries = queries.select(["query_id", *keep]).take(
        np.repeat(np.arange(queries.num_rows), k)
    )
    return pa.table(
        {
            **dict(zip(repeated_queries.column_names, repeated_queries.columns)),
            "item_id": items["item_id"].take(top_indices.ravel()),
            "similarity": similarity.ravel(),
            "position": np.tile(np.arange(1, k + 1, dtype=np.int32), queries.num_rows),
        }
    )
