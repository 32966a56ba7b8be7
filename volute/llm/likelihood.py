"""Score document likelihood under a unigram subword model, marginalised over all segmentations.

The pieces come from an existing, fixed vocabulary. Their weights are initialised from its scores and fitted to a
corpus by expectation maximisation (Kudo, "Subword Regularization", ACL 2018). Pieces never cross word boundaries,
so a document's lattice is the concatenation of its word lattices, followed by an end-of-document token.

A word-level baseline with add-one smoothing is fitted to the same corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_batches_by_bytes,
)
from volute.llm.lattice import Lattice, build_trie, read_pieces
from volute.llm.tables import get_field_ddl, stored, select_doc_texts, sanitize_text
from volute.operators.joins import skew_aware_join

MAX_COMMON_WORDS = 300_000
_COMMON_WORD_BYTES = 64
# Only distinct words are scored or shuffled, and larger slices have fewer distinct words per byte.
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class LatticeModel:
    """Unigram subword model. ``log_weights`` has one entry per ``trie`` piece, then one for end-of-document."""

    trie: Broadcast
    log_weights: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces_path: str,
        passes: int = 2,
        prior_pieces: float = 10_000,
    ) -> "LatticeModel":
        """Count the words in the ``text`` column and fit the piece weights with ``passes`` EM iterations.

        The vocabulary scores act as a prior worth ``prior_pieces`` pseudo-counts. With zero passes or empty input,
        the prior alone determines the weights. Null texts are treated as empty, and duplicate rows are all counted.
        """
        pieces = read_pieces(pieces_path)
        trie = docs.sparkSession.sparkContext.broadcast(build_trie(list(pieces)))
        word_counts = stored(_count_words(docs), "words")
        n_documents = docs.count()
        n_distinct, n_words = word_counts.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()

        prior = np.append(np.array(list(pieces.values())) * prior_pieces, 1)
        counts = prior
        for _ in range(passes):
            counts = prior + np.append(
                _compute_expected_piece_counts(
                    word_counts, trie, np.log(counts / counts.sum())
                ),
                n_documents,
            )
        log_weights = np.log(counts / counts.sum())
        return cls(
            trie,
            log_weights,
            word_counts,
            n_documents,
            n_words + n_documents,
            n_distinct + (n_documents > 0),
        )

    def score(
        self, docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each ``(doc_id, text)`` row.

        ``score`` and ``base_score`` are the model and baseline log10 probabilities. Tokens are the words plus the
        end-of-document token; known tokens are those seen in training. Counts for up to ``max_common_words`` short
        words are broadcast and the rest are joined, so this setting affects only the query plan.

        Null or empty texts contain only the end-of-document token. Long texts and words are not truncated. Each input
        row produces one output row, including duplicates and null ids. Empty input returns an empty DataFrame.
        """
        partial_scores = self._scored_without_rare_words(
            docs, self._commonest(max_common_words)
        )
        # Prepend a null placeholder to carry the document-level stats; the other entries are the rare words.
        words = F.array_prepend("rare", F.lit(None).cast("string"))
        entries = partial_scores.select("*", F.posexplode(words).alias("at", "word"))
        doc_stats = F.struct("n_tokens", "n_known", "log_counts", "score")
        # Salt the placeholder's join key to avoid skew. No word starts with a space, so it never matches.
        salted_word = F.coalesce(
            "word", F.concat(F.lit(" "), F.col("digest").cast("string"))
        ).alias("word")
        entries = entries.select(
            "doc_id",
            "digest",
            salted_word,
            F.when(F.col("at") == 0, doc_stats).alias("own"),
        )
        totals = (
            skew_aware_join(entries, self.word_counts, "word")
            .groupBy("doc_id", "digest")
            .agg(
                *(
                    F.max(f"own.{name}").alias(name)
                    for name in ("n_tokens", "n_known", "log_counts", "score")
                ),
                F.count("own").alias("copies"),
                F.count("n").alias("rare_known"),
                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.col("rare_log_counts") / F.col("copies")
        return totals.select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + rare_known div copies").alias("n_known"),
            (
                log_counts
                - F.col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            F.explode(F.array_repeat("score", F.col("copies").cast("int"))).alias(
                "score"
            ),
        )

    def _commonest(self, limit: int) -> Broadcast:
        """Broadcast frequent short words, using the lowest power-of-two count cutoff that keeps at most ``limit``."""
        short_words = self.word_counts.filter(
            F.octet_length("word") <= _COMMON_WORD_BYTES
        )
        frequency_bucket = F.floor(F.log2("n"))
        min_bucket, remaining = 64, limit
        for bucket, n_words in sorted(
            short_words.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            if n_words > remaining:
                break
            min_bucket = bucket
            remaining = remaining - n_words
        return short_words.sparkSession.sparkContext.broadcast(
            short_words.filter(frequency_bucket >= min_bucket)
            .toArrow()
            .combine_chunks()
        )

    def _scored_without_rare_words(
        self, docs: DataFrame, common_counts: Broadcast
    ) -> DataFrame:
        trie = self.trie
        log_weights = self.log_weights
        n_documents = self.n_documents

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", limit=_SLICE_BYTES):
                words = Words.of(batch["text"])
                doc_indices = offsets_to_parent_indices(words.offsets)

                def sum_by_doc(values: np.ndarray) -> np.ndarray:
                    return np.bincount(doc_indices, values[words.codes], len(batch))

                common_indices = pc.index_in(
                    words.distinct, common_counts.value["word"]
                )
                counts = (
                    common_counts.value["n"]
                    .take(common_indices)
                    .fill_null(0)
                    .to_numpy()
                )
                is_rare = (counts == 0)[words.codes]
                marginals = Lattice(
                    words.distinct, trie.value, log_weights
                ).log_probabilities()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "digest": batch["digest"],
                        "n_tokens": np.diff(words.offsets) + 1,
                        "n_known": sum_by_doc(counts > 0).astype(np.int64)
                        + (n_documents > 0),
                        "log_counts": sum_by_doc(np.log10(counts + 1))
                        + math.log10(n_documents + 1),
                        "score": (sum_by_doc(marginals) + log_weights[-1])
                        / math.log(10),
                        "rare": to_list_array(
                            words.distinct.take(words.codes[is_rare]),
                            sizes_to_offsets(is_rare)[words.offsets],
                        ),
                    }
                )

        stats_ddl = "digest long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
        texts = select_doc_texts(docs).withColumn("digest", F.xxhash64("text"))
        return texts.mapInArrow(
            score_batches, f"{get_field_ddl(docs, 'doc_id')}, {stats_ddl}"
        )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", limit=_SLICE_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _compute_expected_piece_counts(
    word_counts: DataFrame, trie: Broadcast, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the corpus (E-step). Only one value per piece is collected to the driver."""

    def accumulate_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for batch in split_batches_by_bytes(batches, "word"):
            piece_counts += Lattice(
                batch["word"], trie.value, log_weights
            ).expected_counts(batch["n"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        word_counts.mapInArrow(accumulate_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), len(log_weights) - 1
    )
