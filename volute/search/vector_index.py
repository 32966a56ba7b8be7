"""Persistent approximate nearest neighbour index for semantic search over very large collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.lists import isin_large_list
from volute.functions.vectors import DIMENSIONS
from volute.operators import cells
from volute.operators.joins import skew_aware_join
from volute.search import meaning
from volute.search.keywords import FILTER_COLUMNS, MAX_RESULTS
from volute.sources.changes import APPLIED_SCHEMA, get_effective_changes
from volute.sources.fleet import Fleet
from volute.sources.schemas import REPORT_VECTORS
from volute.sources.scratch import checkpoint, new_scratch_path
from volute.sources.tables import StoredTable

CELL_SIZE = 64
PROBES = 12
# Up to this many cell ids are pushed down to the Parquet scan so it can skip the other cells.
MAX_LISTED_CELLS = 10_000
_SPLIT_IN_PROGRESS = "cells whose members may not have moved yet"


class VectorIndex:
    """Report vectors stored under ``path`` and clustered by tree cell, so a search reads only nearby cells."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: int = DIMENSIONS,
        cell_size: int = CELL_SIZE,
    ):
        self.spark = spark
        self.path = path
        self.dimensions = dimensions
        self.cell_size = cell_size
        self._tree = StoredTable(
            spark, f"{path}/tree", cells.TREE_SCHEMA, order="parent"
        )
        members_schema = "cell bigint, query_id string, vector array<float>"
        self._members = StoredTable(
            spark, f"{path}/members", members_schema, ["query_id"], order="cell"
        )
        self._changes = StoredTable(
            spark, f"{path}/changes", APPLIED_SCHEMA, ["file_name"]
        )

    @classmethod
    def of(cls, fleet: Fleet) -> "VectorIndex":
        """Return the fleet's stored index, or build one in scratch space if it is missing or stale."""
        stored = cls(fleet.spark, fleet.vector_index_path)
        if stored.is_current(fleet):
            return stored
        return cls(fleet.spark, new_scratch_path(fleet.spark, "vector-index")).build(
            fleet.report_vectors
        )

    def exists(self) -> bool:
        return self._members.exists()

    def is_current(self, fleet: Fleet) -> bool:
        """Return whether the fleet's vectors are unchanged since the index was built from them."""
        return self.exists() and self._members.origin() == fleet.state_of(
            REPORT_VECTORS
        )

    def create_if_missing(self) -> None:
        for table in (self._tree, self._changes, self._members):
            table.create_if_missing()

    def rebuild(self, fleet: Fleet) -> "VectorIndex":
        """Rebuild the index from the fleet's current vectors."""
        source_state = fleet.state_of(REPORT_VECTORS)
        self._members.set_origin("a rebuild that has not finished")
        self.build(fleet.read(REPORT_VECTORS))._members.set_origin(source_state)
        return self

    def build(self, vectors: DataFrame) -> "VectorIndex":
        """Build the index from ``vectors``, overwriting its contents. Deleted reports stay deleted."""
        tree, assignments = cells.split_oversized_cells(
            cells.assign_to_root(self._points(vectors)), self.cell_size
        )
        self._changes.create_if_missing()
        self._tree.replace(tree)
        self._members.replace(assignments.repartitionByRange("cell", "query_id"))
        return self

    def put(self, vectors: DataFrame) -> None:
        """Upsert vectors by report and split any cells that become oversized.

        The tree is written first. If the job fails before the members are reassigned, the next call reassigns them.
        """
        tree = self._tree.read()
        points = checkpoint(self._points(vectors))
        if split_in_progress := self._tree.origin() == _SPLIT_IN_PROGRESS:
            parent_cells = tree.select(F.col("parent").alias("cell")).distinct()
            points = (
                self._in_cells(parent_cells)
                .drop("cell")
                .join(points, "query_id", "left_anti")
                .unionByName(points)
            )
        assignments = checkpoint(cells.find_nearest_leaves(points, tree, 1))
        existing_members = self._in_cells(assignments).join(
            assignments, "query_id", "left_anti"
        )
        oversized_cells = checkpoint(
            cells.find_oversized_cells(
                existing_members.unionByName(assignments), self.cell_size
            )
        )
        if not oversized_cells.isEmpty():
            to_reassign = skew_aware_join(
                existing_members, oversized_cells, "cell", "left_semi"
            )
            branches, assignments = cells.split_oversized_cells(
                to_reassign.unionByName(assignments), self.cell_size
            )
            self._tree.set_origin(_SPLIT_IN_PROGRESS)
            self._tree.append(branches)
            split_in_progress = True
        self._members.upsert(assignments.hint("rebalance", "cell"))
        if split_in_progress:
            self._tree.set_origin(None)

    def apply_changes(self, changes: DataFrame) -> None:
        """Soft-delete reports whose latest change is a removal. Vectors are kept, as a later change may undo it."""
        self._changes.upsert(get_effective_changes(changes, self._changes.read()))

    def vectors(self) -> DataFrame:
        """Return ``(file_name, embedding)`` for the indexed reports that are not deleted."""
        return (
            self._present(self._members.read())
            .select("query_id", "vector")
            .toDF(*REPORT_VECTORS.columns)
        )

    def search(
        self, requests: DataFrame, k: int = MAX_RESULTS, probes: int = PROBES
    ) -> DataFrame:
        """Return each request's approximate top ``k`` reports from its ``probes`` nearest cells, ignoring filters."""
        queries = meaning.filter_valid_embeddings(
            requests, self.dimensions
        ).withColumnRenamed("request_id", "query_id")

        def read_members(probed_cells: DataFrame) -> DataFrame:
            return self._present(self._in_cells(probed_cells)).withColumnRenamed(
                "query_id", "item_id"
            )

        neighbours = cells.search(queries, self._tree.read(), read_members, k, probes)
        return meaning.rank_by_similarity(meaning.as_hits(neighbours), k)

    def search_filtered(
        self, requests: DataFrame, k: int = MAX_RESULTS, probes: int = PROBES
    ) -> DataFrame:
        """Like ``search``, but apply each request's pump and incident filters.

        Filtered requests use exact search because the few matching reports may be in any cell.
        """
        is_filtered = F.coalesce(*FILTER_COLUMNS).isNotNull()
        exact_hits = meaning.search(
            self.vectors(), requests.filter(is_filtered), k, self.dimensions
        )
        return self.search(requests.filter(~is_filtered), k, probes).unionByName(
            meaning.rank_by_similarity(exact_hits, k)
        )

    def _points(self, vectors: DataFrame) -> DataFrame:
        return meaning.filter_valid_embeddings(vectors, self.dimensions).select(
            F.col("file_name").alias("query_id"), "vector"
        )

    def _in_cells(self, df: DataFrame) -> DataFrame:
        cell_ids = df.select("cell").distinct()
        cell_rows = cell_ids.take(MAX_LISTED_CELLS + 1)
        if len(cell_rows) > MAX_LISTED_CELLS:
            return skew_aware_join(self._members.read(), cell_ids, "cell", "left_semi")
        return self._members.read().filter(
            isin_large_list("cell", (row.cell for row in cell_rows))
        )

    def _present(self, members: DataFrame) -> DataFrame:
        deleted_ids = (
            self._changes.read()
            .filter("removed")
            .select(F.col("file_name").alias("query_id"))
        )
        return members.join(deleted_ids, "query_id", "left_anti")
