"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. An LSH forest then generates candidate pairs, which are
verified against the full sets. In dense regions the forest returns only nearest neighbours; ``crowds`` finds the
remaining pairs exactly. Shingle sets are materialised or shuffled only for documents in a candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm import crowds
from volute.llm.batches import to_list_array, split_batches_by_bytes
from volute.llm.forest import LshForest
from volute.llm.links import to_star_edges
from volute.llm.shingles import ShingleSets
from volute.llm.tables import (
    broadcast_keys_if_small,
    stored,
    select_doc_texts,
    sanitize_text,
)
from volute.operators.components import find_component_roots
from volute.operators.joins import skew_aware_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria: the shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75


def find_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, n_rows)`` for each integer id in ``(doc_id, text)``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Texts that
    are null or have no words never match, and long texts are not truncated. The ``n_rows`` rows that share an id
    count as one document, using the text with the highest MD5 if they differ. Rows with a null id are grouped
    together, never match and are kept. Empty input returns an empty DataFrame.
    """
    signatures = stored(_compute_signatures(docs, config, forest), "signatures")
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = stored(_find_exact_duplicates(eligible), "copies")
    deduplicated = eligible.join(
        broadcast_keys_if_small(exact_duplicates.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    neighbours = stored(
        _prune_candidate_pairs(forest.neighbours(deduplicated)), "neighbours"
    )
    shingle_sets = stored(
        _build_candidate_shingle_sets(docs, signatures, neighbours, config), "shingles"
    )

    postings = stored(
        crowds.build_prefix_postings(shingle_sets.filter("crowded"), config.percent),
        "postings",
    )
    candidate_pairs = neighbours.select("doc_id", "other_id").union(
        crowds.generate_hub_pairs(postings)
    )
    roots = find_component_roots(
        _verify_candidate_pairs(candidate_pairs, shingle_sets, config)
    ).toDF("doc_id", "root")
    component_postings = skew_aware_join(postings, roots, "doc_id").withColumn(
        "component", F.coalesce("root", "doc_id")
    )
    missed_edges = stored(
        _verify_candidate_pairs(
            crowds.generate_cross_component_pairs(component_postings),
            shingle_sets,
            config,
        ),
        "links",
    )
    if not missed_edges.isEmpty():
        roots = find_component_roots(roots.union(missed_edges))

    classes = skew_aware_join(
        signatures.select("doc_id", "n_shingles", "n_rows"), exact_duplicates, "doc_id"
    )
    classes = classes.withColumn("original", F.coalesce("original", "doc_id"))
    classes = skew_aware_join(classes, roots.toDF("original", "root"), "original")
    component_id = F.coalesce("root", "original")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return classes.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row per class from ``find_duplicate_classes``, with all columns. Rows with a null id are all kept."""
    classes = find_duplicate_classes(docs, config, forest).filter(
        F.col("doc_id").isNotNull()
    )
    duplicates = stored(
        classes.filter(~F.col("kept") | (F.col("n_rows") > 1)), "duplicates"
    )
    unique_docs = docs.join(
        broadcast_keys_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        broadcast_keys_if_small(repeated_ids), "doc_id", "left_semi"
    ).groupBy("doc_id")
    canonical_rows = versions.agg(
        F.max_by(F.struct("*"), F.md5(sanitize_text())).alias("row")
    )
    return unique_docs.unionByName(canonical_rows.select("row.*"))


def _hash_text_versions(docs: DataFrame) -> DataFrame:
    return select_doc_texts(docs).select(
        F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("version"), "text"
    )


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Compute each id's shingle count, shingle set digest and path in each LSH tree."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = ShingleSets.of(batch["text"], config.words)
            paths = shingle_sets.signatures(forest.signature_length, forest.seed).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": np.diff(shingle_sets.offsets),
                    "digest": shingle_sets.digests(),
                    "paths": to_list_array(
                        paths.ravel(), np.arange(len(paths) + 1) * paths.shape[1]
                    ),
                }
            )

    schema = (
        "doc_id long, version binary, n_shingles long, digest binary, paths array<long>"
    )
    canonical_version = F.max_by(
        F.struct("version", "n_shingles", "digest", "paths"), "version"
    ).alias("chosen")
    by_id = (
        _hash_text_versions(docs)
        .mapInArrow(compute_batch_signatures, schema)
        .groupBy("doc_id")
        .agg(canonical_version, F.count("*").alias("n_rows"))
    )
    return by_id.select("doc_id", "n_rows", "chosen.*")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for each document with the same shingle set as a lower id."""
    duplicate_groups = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = skew_aware_join(
        signatures.select("doc_id", "digest"), duplicate_groups, "digest", "inner"
    )
    return members.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _prune_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Deduplicate pairs in sparse regions; in dense ones, keep each document's nearest neighbour across all trees."""
    sparse_neighbour_id = F.when(~F.col("crowded"), F.col("other_id"))
    nearest_id = F.max(F.struct("prefix", "other_id"))["other_id"].alias("other_id")
    return (
        neighbours.groupBy("doc_id", "crowded", sparse_neighbour_id)
        .agg(nearest_id)
        .select("doc_id", "other_id", "crowded")
    )


def _build_candidate_shingle_sets(
    docs: DataFrame,
    signatures: DataFrame,
    neighbours: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Rescan the texts to build ``(doc_id, crowded, shingles)`` for both documents of each candidate pair."""
    endpoints = neighbours.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id"), "crowded"
    )
    candidates = endpoints.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    candidates = stored(
        candidates.join(signatures.select("doc_id", "version"), "doc_id"), "candidates"
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = ShingleSets.of(batch["text"], config.words)
            yield batch.select(["doc_id", "crowded"]).append_column(
                "shingles", to_list_array(shingle_sets.hashes, shingle_sets.offsets)
            )

    texts = (
        _hash_text_versions(docs)
        .join(broadcast_keys_if_small(candidates), ["doc_id", "version"])
        .drop("version")
        .distinct()
    )
    return texts.mapInArrow(
        shingle_batches, "doc_id long, crowded boolean, shingles array<long>"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity and return edges with the same connectivity as the matching pairs."""
    edges = pairs.select(
        F.least("doc_id", "other_id").alias("low"),
        F.greatest("doc_id", "other_id").alias("high"),
    )
    edges = edges.filter(F.col("low") != F.col("high")).distinct()
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    edges_with_shingles = edges.join(
        shingle_sets.toDF("high", "high_set"), "high"
    ).join(shingle_sets.toDF("low", "low_set"), "low")

    def is_similar(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.sort(
            np.concatenate([left.values.to_numpy(), right.values.to_numpy()]),
            kind="stable",
        )
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= config.percent * (
            len(merged) - intersection_size
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = np.fromiter(
                map(is_similar, batch["low_set"], batch["high_set"]), bool
            )
            star_edges = to_star_edges(
                batch["low"].to_numpy()[is_match], batch["high"].to_numpy()[is_match]
            )
            yield pa.record_batch(list(star_edges), ["doc_id", "other_id"])

    return edges_with_shingles.mapInArrow(verify_batches, "doc_id long, other_id long")
