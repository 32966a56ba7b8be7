"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the documents by a path of eight MinHash labels, so a subtree is a contiguous run of rows with a
common prefix. Each region of a tree uses its own depth: the smallest, starting at four, at which it holds at most
``region_size`` documents. The sort uses range partitioning, which spreads even a huge region across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A path is packed into two 64-bit words of four 16-bit labels each: ``stem`` (first half) and ``twig`` (second half).
STEM_DEPTH, FULL_DEPTH = 4, 8
_BATCHES_PER_CHUNK = 32


@dataclass(frozen=True)
class LshForest:
    """An LSH forest. Sets of similarity ``s`` share no stem with probability ``(1 - s**4) ** trees``: 5e-6 at 0.75."""

    trees: int = 32
    region_size: int = 8
    seed: int = 0

    @property
    def signature_length(self) -> int:
        return self.trees * FULL_DEPTH

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return ``(doc_id, other_id, prefix, crowded)`` pairs from ``(doc_id, paths)`` rows with two words per tree.

        A document is paired with those that follow it in its region, which share its ``prefix`` to the region's depth.
        Documents in regions deeper than the stem are flagged ``crowded``: they share a stem with documents they were
        not paired with, all of which are also flagged. Each flagged document also emits a self-pair as a marker.
        """
        entries = signatures.select(
            "doc_id", F.posexplode(_build_tree_paths(self.trees)).alias("tree", "path")
        )
        entries = entries.select("tree", "path.stem", "path.twig", "doc_id")
        sorted_entries = entries.repartitionByRange(
            *entries.columns
        ).sortWithinPartitions(*entries.columns)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
                tree, stem, twig, doc_ids = (
                    column.to_numpy() for column in pa.Table.from_batches(chunk).columns
                )
                yield from self._pair_up(
                    doc_ids, _common_prefix_lengths(tree, stem, twig)
                )

        return sorted_entries.mapInArrow(
            scan_partition, "doc_id long, other_id long, prefix byte, crowded boolean"
        )

    def _pair_up(
        self, doc_ids: np.ndarray, prefix_lengths: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        depths = np.minimum(
            compute_region_depths(prefix_lengths, self.region_size), FULL_DEPTH
        )
        # The first and last stems may continue in another chunk, so their true size is unknown.
        stem_ids = np.cumsum(prefix_lengths[:-1] < STEM_DEPTH)
        is_crowded = (
            (depths > STEM_DEPTH)
            | (stem_ids == stem_ids[0])
            | (stem_ids == stem_ids[-1])
        )

        def build_pairs(
            rows: np.ndarray, offset: int, shared_lengths: np.ndarray
        ) -> pa.RecordBatch:
            pair_ids = {"doc_id": doc_ids[rows], "other_id": doc_ids[rows + offset]}
            return pa.record_batch(
                {**pair_ids, "prefix": shared_lengths, "crowded": is_crowded[rows]}
            )

        yield build_pairs(
            np.flatnonzero(is_crowded), 0, np.zeros(is_crowded.sum(), np.int8)
        )
        rows, shared_lengths = np.arange(len(doc_ids)), np.full(
            len(doc_ids), FULL_DEPTH, np.int8
        )
        for offset in range(1, self.region_size):
            shared_lengths = np.minimum(shared_lengths, prefix_lengths[rows + offset])
            in_region = shared_lengths >= depths[rows]
            rows, shared_lengths = rows[in_region], shared_lengths[in_region]
            yield build_pairs(rows, offset, shared_lengths)


def compute_region_depths(prefix_lengths: np.ndarray, region_size: int) -> np.ndarray:
    """Return each entry's minimum depth, from ``STEM_DEPTH`` up, where at most ``region_size`` entries share its prefix."""
    overflow_depths = sliding_window_view(
        np.pad(prefix_lengths, region_size - 1), region_size
    ).min(axis=1)
    return np.maximum(
        sliding_window_view(overflow_depths, region_size + 1).max(axis=1) + 1,
        STEM_DEPTH,
    )


def _build_tree_paths(n_trees: int) -> Column:
    paths = F.col("paths")
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda tree: F.struct(
            paths[2 * tree].alias("stem"), paths[2 * tree + 1].alias("twig")
        ),
    )


def _common_prefix_lengths(
    tree: np.ndarray, stem: np.ndarray, twig: np.ndarray
) -> np.ndarray:
    """Return each entry's common prefix length with the previous one (0 if shorter than a stem), plus a trailing 0."""
    differing_bits = (twig[1:] ^ twig[:-1]).view(np.uint64)
    twig_prefix_lengths = sum(
        differing_bits >> np.uint64(shift) == 0 for shift in (48, 32, 16, 0)
    )
    same_stem = (tree[1:] == tree[:-1]) & (stem[1:] == stem[:-1])
    return np.pad(np.where(same_stem, STEM_DEPTH + twig_prefix_lengths, 0), 1).astype(
        np.int8
    )
