"""Cluster near-duplicate embeddings using lattice hashing and exact cosine similarity.

Exact duplicates are collapsed first. In each hash table, a distinct vector has one home cell and probes a few nearby.
Only keys are shuffled until the cells with candidate pairs are known. In those cells, queries (vectors probing the
cell) are compared with indexed vectors (those whose home it is) that have a greater id, and a pair is counted only in
the first table where it collides. Oversized cells are split into tiles to spread the work across tasks.
Tasks return a link count and a component root per vector, never the pairs themselves.

Large near-duplicate clusters skip pairwise comparison. By the triangle inequality, vectors within half the threshold
angle of an oversized cell's centroid are all linked to each other. They form a *core* and only need to be counted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import to_list_array
from volute.llm.e8 import LatticeHash
from volute.llm.links import label_components
from volute.llm.tables import stored
from volute.operators.components import find_component_roots
from volute.operators.joins import skew_aware_join
from volute.operators.projection import evaluate_once, create_empty_df

TILE_SIZE = 1_024
_HASH_BATCH_SIZE = 2_048
_LINKS_SCHEMA = "original long, links long, root long"
_CELL_KEYS = ["label", "table", "cell"]


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each integer id in ``(vec_id, embedding, label)``.

    Two vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``component_id`` is the minimum id in the connected component, and that vector is marked ``kept``.

    A vector has no links if its id or label is null, or if it is null, empty, all zeros or contains a null or
    non-finite value. Rows with the same id are deduplicated to the greatest one. Empty input yields empty output.
    """
    by_id = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = by_id.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    digest = F.when(
        _is_valid_embedding_row(),
        F.unhex(F.md5(F.to_json(F.struct("label", "embedding")))),
    )
    rows = stored(rows.withColumn("digest", digest), "vectors")
    distinct = rows.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "label", "embedding"
    )
    distinct = distinct.agg(
        F.min("vec_id").alias("original"), F.count("*").alias("copies")
    )
    hashed = stored(_with_lattice_cells(distinct, hashing, min_cosine), "cells")

    probes = stored(_build_cell_probes(hashed, hashing), "visits")
    cores = _find_cluster_cores(hashed, probes, min_cosine, tile)
    probes_with_core = probes.join(
        cores.select("original", F.col("root").alias("core")), "original", "left"
    )
    links = stored(
        _find_tile_links(
            _tiles(hashed, probes_with_core, hashing, tile), hashing, min_cosine
        ),
        "links",
    ).unionByName(cores)
    link_counts = links.groupBy("original").agg(F.sum("links").alias("links"))
    roots = find_component_roots(links.select("original", "root")).toDF(
        "original", "root"
    )
    digest_groups = hashed.select("digest", "original", "copies").join(
        link_counts, "original", "left"
    )
    component_id = F.coalesce("root", "original", "vec_id")
    return skew_aware_join(
        rows.select("vec_id", "digest"),
        digest_groups.join(roots, "original", "left"),
        "digest",
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding_row() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid_vector = is_finite & F.exists("embedding", lambda x: x != 0)
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid_vector


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two to avoid overflow when squared without rounding."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_lattice_cells(
    vectors: DataFrame, hashing: LatticeHash, min_cosine: float
) -> DataFrame:
    cells_per_vector = hashing.tables * (1 + hashing.probes)

    @F.arrow_udf("array<long>")
    def lattice_cells(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        cells = np.empty((len(embeddings), cells_per_vector), np.int64)
        for dim in np.unique(dims):
            same_dim_rows = np.flatnonzero(dims == dim)
            for rows in np.split(
                same_dim_rows,
                range(_HASH_BATCH_SIZE, len(same_dim_rows), _HASH_BATCH_SIZE),
            ):
                matrix = _rescale_embeddings(embeddings.take(rows))
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                cells[rows] = hashing.cells(unit_vectors, min_cosine).reshape(
                    len(rows), -1
                )
        return to_list_array(
            cells.ravel(), np.arange(len(cells) + 1) * cells_per_vector
        )

    return vectors.withColumn("cells", lattice_cells("embedding"))


def _build_cell_probes(hashed: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return the probes that can form a candidate pair, with a ``home`` flag for a vector's home cell.

    Each cell keeps its maximum-id indexed vector and all probes with a lower id, so the full probe set is shuffled once.
    """
    table = F.floor(F.col("at") / (1 + hashing.probes))
    probe_index = F.col("at") % (1 + hashing.probes)
    probes = hashed.select("*", F.posexplode("cells").alias("at", "cell"))
    probes = probes.select(
        "original",
        "label",
        table.alias("table"),
        "cell",
        (probe_index == 0).alias("home"),
    )
    max_indexed_ids = (
        probes.filter("home").groupBy(*_CELL_KEYS).agg(F.max("original").alias("host"))
    )
    collisions = skew_aware_join(probes, max_indexed_ids, _CELL_KEYS, "inner").filter(
        F.col("original") < F.col("host")
    )
    max_indexed_probe = F.struct(
        F.col("host").alias("original"), F.lit(True).alias("home")
    )
    return collisions.select(
        *_CELL_KEYS, F.inline(F.array(F.struct("original", "home"), max_indexed_probe))
    ).distinct()


def _find_cluster_cores(
    hashed: DataFrame, visits: DataFrame, min_cosine: float, tile: int
) -> DataFrame:
    """Return ``(original, links, root)`` for core vectors, testing each only against the largest cell it probes."""
    oversized_cells = stored(
        visits.groupBy(*_CELL_KEYS).count().filter(F.col("count") > tile), "crowds"
    )
    if oversized_cells.isEmpty():
        return create_empty_df(hashed.sparkSession, _LINKS_SCHEMA)
    largest_cell = F.max(F.struct("count", *_CELL_KEYS)).alias("crowd")
    assignments = (
        skew_aware_join(visits, oversized_cells, _CELL_KEYS, "inner")
        .groupBy("original")
        .agg(largest_cell)
    )
    members = assignments.join(hashed, "original").withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    members = evaluate_once(
        members,
        length=F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x)),
    )
    unit_vector = F.transform("embedding", lambda x: x / F.col("length")).alias("unit")
    members = stored(
        members.select("original", "copies", "crowd", unit_vector), "crowds"
    )

    centroid = vector_to_array(Summarizer.sum(array_to_vector("unit"))).alias("centre")
    centroids = stored(members.groupBy("crowd").agg(centroid), "centres")
    # The margin prevents false positives caused by rounding errors.
    min_dot_product = F.sqrt(_dot("centre", "centre")) * (
        math.cos(math.acos(min_cosine) / 2) + 1e-9
    )
    core_members = skew_aware_join(members, centroids, "crowd").filter(
        _dot("unit", "centre") > min_dot_product
    )
    core_members = stored(core_members.select("original", "copies", "crowd"), "cores")
    core_totals = core_members.groupBy("crowd").agg(
        F.sum("copies").alias("vectors"), F.min("original").alias("root")
    )
    link_count = (F.col("vectors") - F.col("copies")).alias("links")
    return skew_aware_join(core_members, core_totals, "crowd").select(
        "original", link_count, "root"
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _tiles(
    hashed: DataFrame, visits: DataFrame, hashing: LatticeHash, tile: int
) -> DataFrame:
    """Split each cell into rows of ``members``, each with up to about ``tile`` queries and as many indexed vectors.

    Vectors in a cell's largest core are never compared with each other. One grid of tiles pairs the remaining queries
    with all indexed vectors, and a second pairs the core's queries with the indexed vectors outside the core.
    """
    core_counts = visits.groupBy(*_CELL_KEYS, "core").agg(
        F.count("*").alias("visitors"), F.count_if("home").alias("residents")
    )
    largest_core = F.max(
        F.when(F.col("core").isNotNull(), F.struct("visitors", "residents", "core"))
    ).alias("inner")
    cells = core_counts.groupBy(*_CELL_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("visitors", "residents")), largest_core
    )
    n_core_queries = F.zeroifnull("inner.visitors")
    n_core_indexed = F.zeroifnull("inner.residents")
    n_queries = F.col("visitors")
    n_indexed = F.col("residents")
    is_indexed = F.col("home")
    cells = cells.filter(
        (n_queries > F.greatest(n_core_queries, F.lit(1))) & (n_indexed > 0)
    )

    in_core = F.coalesce(F.col("core") == F.col("inner.core"), F.lit(False))
    tile_assignments = F.concat(
        _places(
            0,
            ~in_core,
            is_indexed,
            (n_queries - n_core_queries) / tile,
            n_indexed / tile,
        ),
        _places(
            1,
            in_core,
            is_indexed & ~in_core,
            n_core_queries / tile,
            (n_indexed - n_core_indexed) / tile,
        ),
    )
    payloads = hashed.select("original", "copies", "embedding", "cells")
    enriched_probes = skew_aware_join(visits, cells, _CELL_KEYS, "inner").join(
        payloads, "original"
    )
    earlier_cells = F.slice(
        "cells", 1, (F.col("table") * (1 + hashing.probes)).cast("int")
    ).alias("earlier")
    member = F.struct(
        "original",
        "copies",
        F.coalesce("core", "original"),
        "visits",
        "resides",
        "embedding",
        earlier_cells,
    )
    tiles = enriched_probes.select("*", F.inline(tile_assignments)).groupBy(
        *_CELL_KEYS, "grid", "tile"
    )
    return tiles.agg(F.sort_array(F.collect_list(member)).alias("members")).select(
        "members"
    )


def _places(
    grid: int, visits: Column, is_indexed: Column, rows: Column, columns: Column
) -> Column:
    """Assign a vector to grid tiles: to its whole row as a query, and to its whole column as an indexed vector."""
    rows, columns = F.ceil(rows), F.ceil(columns)
    row = F.pmod(F.xxhash64("original"), rows)
    column = F.pmod(F.xxhash64("original"), columns)
    row_tiles = F.when(
        visits, F.sequence(row * columns, (row + 1) * columns - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        is_indexed, F.sequence(column, rows * columns - 1, columns)
    ).otherwise(F.array())

    def build_assignment(tile: Column) -> Column:
        return F.struct(
            F.lit(grid).alias("grid"),
            tile.alias("tile"),
            (visits & (F.floor(tile / columns) == row)).alias("visits"),
            (is_indexed & (tile % columns == column)).alias("resides"),
        )

    return F.transform(
        F.when(rows * columns > 0, F.array_union(row_tiles, column_tiles)).otherwise(
            F.array()
        ),
        build_assignment,
    )


def _find_tile_links(
    tiles: DataFrame, hashing: LatticeHash, min_cosine: float
) -> DataFrame:
    """Return ``(original, links, root)`` per vector with new links in a tile; ``root`` is the minimum connected id."""

    def find_links(members: pa.StructArray) -> np.ndarray:
        ids, copies, cores, is_query, is_indexed = (
            members.field(i).to_numpy(zero_copy_only=False) for i in range(5)
        )
        matrix = _rescale_embeddings(members.field("embedding"))
        left = np.flatnonzero(is_query)
        right = np.flatnonzero(is_indexed)
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        is_new = (
            (cosines >= min_cosine)
            & (ids[left, None] < ids[right])
            & (cores[left, None] != cores[right])
        )
        earlier_cells = (
            members.field("earlier").flatten().to_numpy().reshape(len(ids), -1)
        )
        for start in range(0, earlier_cells.shape[1], 1 + hashing.probes):
            if not is_new.any():
                break
            for probe in earlier_cells[left, start : start + 1 + hashing.probes].T:
                is_new &= probe[:, None] != earlier_cells[right, start]
        left_matches, right_matches = np.nonzero(is_new)
        left = left[left_matches]
        right = right[right_matches]
        link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        return np.array(
            [
                ids,
                link_counts.astype(np.int64),
                ids[label_components(len(ids), left, right)],
            ]
        )[:, link_counts > 0]

    def find_links_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.hstack(
                [find_links(members.values) for members in batch["members"]]
            )
            yield pa.record_batch(list(links), ["original", "links", "root"])

    return tiles.mapInArrow(find_links_in_batches, _LINKS_SCHEMA)
