import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from volute.llm.factorisation import Machine
from volute.llm.features import N_STATISTICS, N_FEATURE_SLOTS, Features
from volute.llm.quality import QualityClassifier
from volute.llm.queries import quality_scores, read_table


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", label="bigint")


def test_linear_time_score_matches_pairwise_sum():
    parameters = np.random.default_rng(1).normal(
        0, 0.2, (N_FEATURE_SLOTS + N_STATISTICS + 1, 4)
    )
    model = replace(
        Machine.untrained(3, np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 0),
        parameters=parameters,
    )
    features = Features.of(
        pa.array(["One two two, THREE!\n4 five."]), pa.array([[0, 77]])
    )
    active_parameters = parameters[
        [*features.slots, *range(N_FEATURE_SLOTS, len(parameters))]
    ]
    terms = (
        active_parameters
        * np.array([*features.values, *features.statistics[0], 1])[:, None]
    )
    logit = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    assert model.probabilities(features) == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_word_metadata_interaction_where_linear_model_fails(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(900):
        word, section = rng.randrange(2), rng.randrange(2)
        text = f"{generate_text(doc_id, 6)} {['cheap', 'proof'][word]}"
        rows.append((doc_id, text, ["shop", "science"][section], word ^ section))
    docs = make_df(
        spark, rows, doc_id="bigint", text="string", section="string", label="bigint"
    )

    def compute_accuracy(rank):
        classifier = QualityClassifier.fit(
            docs, docs.filter("doc_id >= 300"), ["section"], rank, max_training_rows=500
        )
        scores = to_tuples(classifier.score(docs.filter("doc_id < 300")))
        return np.mean([(score >= 0.5) == rows[doc_id][3] for doc_id, score in scores])

    assert compute_accuracy(rank=8) > 0.95 and compute_accuracy(rank=0) < 0.75


def test_held_out_recall_on_sample_corpus(spark, sample_dir):
    scores = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    recalls = dict(
        scores.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert recalls[1] >= 0.99 and recalls[0] >= 0.9


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "label", "score", "metadata", "key"
    )
    docs = docs.withColumn("size", F.length("text") - 5)
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (4, 1),
            (5, 1),
            (5, 0),
            (6, None),
            (7, 3),
            (None, 1),
            (99, 0),
        ],
    )
    classifier = QualityClassifier.fit(docs, labels, ["size"])
    scores = to_tuples(classifier.score(docs))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] < 0.5 < dict(scores)[4]
    accepted_df = classifier.accepted(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert_rows(
        accepted_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.5],
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    classifier = QualityClassifier.fit(docs, make_labels_df(spark, labels))
    assert [score for _, score in to_tuples(classifier.score(docs))] == pytest.approx(
        [share] * 3
    )
    assert (
        classifier.accepted(docs).count() == 3
        and classifier.score(documents(spark, [])).isEmpty()
    )
