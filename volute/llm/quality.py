"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Shards of the labelled rows are trained in parallel tasks, and their parameters are averaged after each pass
(McDonald, Hall and Mann, NAACL 2010). Scoring is a single scan with a fixed-size broadcast model.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from volute.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    split_by_size,
    split_batches_by_bytes,
)
from volute.llm.factorisation import Machine
from volute.llm.features import FEATURE_SCHEMA, N_STATISTICS, Features
from volute.llm.tables import (
    bounded_sample,
    broadcast_keys_if_small,
    stored,
    sanitize_text,
)

MAX_TRAINING_ROWS = 24_000
_SHARD_ROWS, _PASSES = 6_000, 3
# Small shards train for several epochs per pass, up to this limit.
_MAX_EPOCHS = 20
# Lower bound on the standard deviation, so that standardisation does not over-amplify near-constant statistics.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class QualityClassifier:
    machine: Machine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Fit a classifier to ``(doc_id, label)`` rows, using the ``text`` and ``metadata`` columns of ``docs``.

        At most ``max_training_rows`` labelled ids are sampled by hash. Numeric metadata is bucketed by order of
        magnitude, and null is its own category. Labels other than 0 or 1, or with a null or unknown id, are ignored.
        Labels are averaged per id and rows are deduplicated. Unless both classes are present, the model predicts
        the smoothed positive rate for every document, which is 0.5 if there are no labels.
        """
        valid_labels = labels.filter(
            F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        sampled = bounded_sample(mean_labels, "doc_id", max_training_rows)
        inputs = docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            _hash_metadata(docs, metadata).alias("metadata"),
        )
        examples = stored(
            _build_training_examples(
                inputs.join(
                    broadcast_keys_if_small(stored(sampled, "labels")), "doc_id"
                )
            ),
            "examples",
        )

        stat_cols = [F.col("statistics")[idx] for idx in range(N_STATISTICS)]
        n_rows, n_positive, means, stddevs = examples.agg(
            F.count("*"),
            F.coalesce(F.sum("label"), F.lit(0.0)),
            *(
                F.array(*(F.coalesce(agg_fn(col), F.lit(0.0)) for col in stat_cols))
                for agg_fn in (F.avg, F.stddev_pop)
            ),
        ).first()
        has_both_classes = 0 < n_positive < n_rows
        log_odds = math.log((n_positive + 1) / (n_rows - n_positive + 1))
        scaling = np.round(means, 6), np.maximum(np.round(stddevs, 6), _MIN_SPREAD)
        model = Machine.untrained(rank if has_both_classes else 0, *scaling, log_odds)
        for pass_idx in range(_PASSES if has_both_classes else 0):
            model = _train_averaged_epoch(
                model, examples, math.ceil(n_rows / _SHARD_ROWS), pass_idx
            )
        return cls(model, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)``, where the score is the probability of label 1.

        Null text is scored as empty, and long texts are not truncated. There is one output row per input row,
        including duplicates and rows with a null id. Empty input gives empty output.
        """
        return docs.select("doc_id", self._probability(docs).alias("score"))

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, keeping all columns."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            astuple(self.machine)
        )

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = Machine(*broadcast_model.value)
            scores = np.empty(len(texts))
            for chunk in split_by_size(byte_lengths(texts), SLICE_BYTES):
                scores[chunk] = model.probabilities(
                    Features.of(texts[chunk], metadata[chunk])
                )
            return pa.array(scores)

        return predict_quality(sanitize_text(), _hash_metadata(docs, self.metadata))


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(name) * F.floor(
                F.log2(1 + F.abs(F.col(name).cast("double")))
            )
        return F.col(name).cast("string")

    return F.array(
        F.lit(0).cast("long"),
        *(F.xxhash64(F.lit(name), to_category(name)) for name in columns),
    )


def _build_training_examples(labelled_docs: DataFrame) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            features = Features.of(batch["text"], batch["metadata"])
            yield pa.record_batch(
                {"key": batch["key"], "label": batch["label"], **features.to_arrow()}
            )

    keyed_docs = labelled_docs.select(
        F.xxhash64("doc_id", "text", "metadata").alias("key"),
        "label",
        "text",
        "metadata",
    )
    return keyed_docs.distinct().mapInArrow(
        extract_features, f"key long, label double, {FEATURE_SCHEMA}"
    )


def _train_averaged_epoch(
    model: Machine, examples: DataFrame, n_shards: int, seed: int
) -> Machine:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(astuple(model))

    def train_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.sort_by("key").combine_chunks().to_batches()
        epochs = min(math.ceil(1.5 * _SHARD_ROWS / len(batch)), _MAX_EPOCHS)
        return pa.table(
            {
                "parameters": [
                    Machine(*broadcast_model.value)
                    .trained(batch, epochs, seed)
                    .parameters.tobytes()
                ]
            }
        )

    sharded = examples.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
        "shard"
    )
    shard_params = sorted(
        row.parameters
        for row in sharded.applyInArrow(train_shard, "parameters binary").collect()
    )
    mean_params = np.mean(
        [np.frombuffer(params, np.float32) for params in shard_params], axis=0
    )
    return replace(model, parameters=mean_params.reshape(model.parameters.shape))
