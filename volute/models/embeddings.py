"""Text embeddings trained only on the reports, using latent semantic analysis (Deerwester et al., 1990).

Each term is hashed to a slot (hash bucket), and each report is represented by the L2-normalised vector of its slots'
inverse document frequencies. The top components are computed by randomised subspace iteration (Halko, Martinsson
and Tropp, 2011): each iteration is a single aggregation over the reports that returns one row per slot. A text's
embedding is the L2-normalised sum of its slot vectors.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.text import spaced_terms
from volute.functions.vectors import DIMENSIONS
from volute.sources.scratch import checkpoint
from volute.sources.tables import StoredTable

# Terms containing digits are identifiers, which have unbounded cardinality. They are hashed to a separate slot
# range so they never collide with words, and are down-weighted.
WORD_SLOTS, NAME_SLOTS = 1 << 18, 1 << 12
_NAME_WEIGHT = 0.1
_PASSES, _SPARE_AXES = 3, 16
# A small quasi-random vector is added to each slot to distinguish texts whose terms the components do not capture.
_QUASI_RANDOM_WEIGHT = 1e-4
_QUANTIZATION_STEP = 2.0**-30
# Spark caps Arrow batches by row count, not row size, and processing text takes many times the input size in memory.
# Batches are therefore processed in chunks of roughly this many bytes or slots.
_CHUNK_SIZE = 1 << 18


class TextEmbedder:
    """Text embedding model backed by a table of slot vectors at ``path``."""

    def __init__(self, spark: SparkSession, path: str, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.table = StoredTable(spark, path, "slot bigint, vector array<double>")

    def train(self, reports: DataFrame) -> None:
        """Fit the slot vectors on all terms in ``reports`` and overwrite the stored model."""
        hashed_df = checkpoint(
            reports.select(_hash_terms(F.col("content")).alias("slots"))
        )
        doc_freqs = (
            hashed_df.select(F.explode("slots").alias("slot"))
            .groupBy("slot")
            .count()
            .toArrow()
            .sort_by("slot")
        )
        slots = doc_freqs["slot"].to_numpy()
        smoothed_doc_count = hashed_df.count() + 1
        weights = np.log(smoothed_doc_count / doc_freqs["count"].to_numpy()) * np.where(
            slots < WORD_SLOTS, 1, _NAME_WEIGHT
        )

        product = np.random.default_rng(0).normal(
            size=(len(slots), self.dimensions + _SPARE_AXES)
        )
        for _ in range(_PASSES):
            basis = np.linalg.qr(product).Q
            product = (
                _multiply_by_gram_matrix(hashed_df, slots, weights, basis)
                / smoothed_doc_count
                if len(slots)
                else basis
            )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        components = (basis @ eigenvectors * np.sqrt(eigenvalues.clip(0)))[:, ::-1][
            :, : self.dimensions
        ]
        # Component signs are arbitrary. This convention orients the first component towards the typical report.
        components = components * np.where(components.sum(axis=0) < 0, -1, 1)
        vectors = np.pad(
            components * weights[:, None],
            ((0, 0), (0, self.dimensions - components.shape[1])),
        )
        model = pa.table(
            {"slot": slots, "vector": pa.array(list(vectors), pa.list_(pa.float64()))}
        )
        self.table.replace(self.table.spark.createDataFrame(model).coalesce(1))

    def embedding(self, text: Column) -> Column:
        """Return the L2-normalised embedding of ``text``, or null if it has no terms."""
        model = self.table.read().toArrow().sort_by("slot")
        dimensions = self.dimensions
        slot_vectors = (
            model["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        # Append a zero row for slots not seen during training.
        model_bc = self.table.spark.sparkContext.broadcast(
            (model["slot"], np.pad(slot_vectors, ((0, 1), (0, 0))))
        )

        def embed_chunk(texts: pa.Array) -> pa.Array:
            known_slots, slot_vectors = model_bc.value
            encoded = texts.flatten().dictionary_encode()
            vectors = slot_vectors[
                pc.index_in(encoded.dictionary, known_slots).fill_null(-1).to_numpy()
            ]
            vectors = vectors + _QUASI_RANDOM_WEIGHT * _quasi_random_vectors(
                encoded.dictionary.to_numpy(), dimensions
            )
            # Multiples of a power of two sum exactly in any order, so identical texts get identical embeddings.
            vectors, codes = (
                np.rint(vectors / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
                encoded.indices.to_numpy(),
            )
            sums = _sum_by_group(
                texts.value_parent_indices().to_numpy(),
                (axis[codes] for axis in vectors.T),
                len(texts),
            )
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            unit_vectors = (sums / np.where(norms > 0, norms, 1)).astype(np.float32)
            return pa.array(
                list(unit_vectors), pa.list_(pa.float32()), mask=norms.ravel() == 0
            )

        @F.arrow_udf("array<float>")
        def embed(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    embed_chunk(chunk)
                    for chunk in _chunk_texts(texts, texts.value_lengths())
                ]
            )

        return embed(_hash_terms(text))


def _chunk_texts(texts: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into consecutive chunks of whole texts whose ``sizes`` sum to roughly ``_CHUNK_SIZE``."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _CHUNK_SIZE
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in pairwise(bounds))


def _hash_terms(text: Column) -> Column:
    """Hash the terms in ``text`` to an array of distinct slots."""

    def hash_chunk(texts: pa.Array) -> pa.Array:
        terms = pc.split_pattern(texts.fill_null(""), " ")
        non_empty = pc.not_equal(terms.values, "")
        encoded = terms.values.filter(non_empty).dictionary_encode()
        doc_ids = terms.value_parent_indices().filter(non_empty)
        hashes = np.array(
            [zlib.crc32(term.encode()) for term in encoded.dictionary.to_pylist()],
            np.int64,
        )
        is_identifier = pc.match_substring_regex(
            encoded.dictionary, r"[\p{N}_]"
        ).to_numpy(zero_copy_only=False)
        term_slots = np.where(
            is_identifier, WORD_SLOTS + hashes % NAME_SLOTS, hashes % WORD_SLOTS
        )
        keys = np.sort(
            doc_ids.to_numpy() << 32 | term_slots[encoded.indices.to_numpy()]
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, (keys & 0xFFFFFFFF).astype(np.int32))

    @F.arrow_udf("array<int>")
    def hash_to_slots(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                hash_chunk(chunk)
                for chunk in _chunk_texts(texts, pc.binary_length(texts))
            ]
        )

    return hash_to_slots(spaced_terms(text))


def _quasi_random_vectors(slots: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate one low-discrepancy point per slot from the fractional parts of multiples of irrational numbers."""
    return np.outer(slots + 1, np.log(np.arange(dimensions) + np.pi)) % 1 - 0.5


def _sum_by_group(
    group_ids: np.ndarray, columns: Iterator[np.ndarray], num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in columns]
    )


def _multiply_by_gram_matrix(
    hashed_df: DataFrame, slots: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where X has one L2-normalised row of weights per text and one column per slot."""
    inputs_bc = hashed_df.sparkSession.sparkContext.broadcast(
        (slots, weights, basis.T.copy())
    )
    axis_cols = [f"axis_{i}" for i in range(basis.shape[1])]

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_slots, slot_weights, basis_vectors = inputs_bc.value
        for chunk in (
            chunk
            for batch in batches
            for chunk in _chunk_texts(batch["slots"], batch["slots"].value_lengths())
        ):
            encoded = chunk.flatten().dictionary_encode()
            doc_ids = chunk.value_parent_indices().to_numpy()
            rows, codes = np.searchsorted(
                known_slots, encoded.dictionary.to_numpy()
            ), encoded.indices.to_numpy().astype(np.int64)
            values = slot_weights[rows][codes]
            values = values / np.sqrt(np.bincount(doc_ids, values**2))[doc_ids]
            projections = (
                np.bincount(doc_ids, basis_vector[rows][codes] * values)
                for basis_vector in basis_vectors
            )
            products = [
                np.bincount(codes, projection[doc_ids] * values).astype(float)
                for projection in projections
            ]
            yield pa.record_batch([rows, *products], ["row", *axis_cols])

    partials_df = hashed_df.mapInArrow(
        compute_partial_products,
        ", ".join(["row bigint", *(f"{name} double" for name in axis_cols)]),
    )
    totals = partials_df.groupBy("row").sum(*axis_cols).toArrow().sort_by("row")
    # Destroy the broadcast, or every Python worker would retain the basis from every iteration.
    inputs_bc.destroy()
    return np.column_stack([column.to_numpy() for column in totals.columns[1:]])
