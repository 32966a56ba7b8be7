"""Test keyword search, semantic search and the queries built on them, using synthetic reports."""

import math

import numpy as np
import pytest

from tests import accuracy
from tests.build import make_report_rows, write_fleet
from tests.compare import assert_rows, check_fleets_in_parallel, to_tuples
from volute.operators import cells
from volute.search import queries, vector_index
from volute.search.learned import LearnedVectors
from volute.sources.fleet import Fleet


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory):
    """Write report vectors in 20 clusters, where a third are scaled copies of one vector with distinct file names."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 32))[rng.integers(20, size=3030)] + rng.normal(
        0, 0.4, (3030, 32)
    )
    vectors[:1000] = vectors[0] * rng.integers(1, 9, (1000, 1))
    return write_fleet(
        tmp_path_factory.mktemp("copied"),
        vectors=[(f"R{n}", vector.tolist()) for n, vector in enumerate(vectors[:3000])],
        requests=[
            (n, None, None, None, vector.tolist())
            for n, vector in enumerate(vectors[3000:])
        ],
    )


def test_approximate_searches_meet_accuracy_thresholds(
    spark, sample_dir, awkward_dir, copied_dir
):
    def check_accuracy(data_dir):
        assert (
            accuracy.search_recall(
                queries.search_semantic_approx(spark, data_dir), data_dir
            )
            >= 0.95
        )
        assert (
            accuracy.neighbour_accuracy(
                queries.similar_reports(spark, data_dir), data_dir
            )
            >= 0.95
        )

    check_fleets_in_parallel(spark, check_accuracy, sample_dir, awkward_dir, copied_dir)


def test_large_index_search_prunes_most_cells(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 32))[rng.integers(300, size=30_010)] + rng.normal(
        0, 0.4, (30_010, 32)
    )
    requests = [
        (n, None, None, None, point.tolist()) for n, point in enumerate(points[30_000:])
    ]
    vectors = [(f"R{n}", point.tolist()) for n, point in enumerate(points[:30_000])]
    fleet = Fleet(spark, write_fleet(tmp_path, vectors=vectors, requests=requests))
    monkeypatch.setattr(cells, "FAN_OUT", 40)
    index = vector_index.VectorIndex(
        spark, fleet.vector_index_path, cell_size=24
    ).rebuild(fleet)

    original_in_cells, scans = index._in_cells, []
    monkeypatch.setattr(
        index,
        "_in_cells",
        lambda routes: scans.append(original_in_cells(routes)) or scans[-1],
    )
    assert (
        accuracy.search_recall(index.search(fleet.search_requests), fleet.folder)
        >= 0.95
    )
    assert sum(df.count() for df in scans) < 0.2 * len(vectors)


def test_text_search_matches_related_terms_and_reuses_stored_model(spark, tmp_path):
    symptoms = {
        "PUMP_1": "seal leak gland drip puddle",
        "PUMP_2": "bearing noise rumble grease",
        "PUMP_3": "hot motor",
    }
    texts = {f"{pump} {n}": words for pump, words in symptoms.items() for n in range(5)}
    texts |= {
        "PUMP_9 wet": "a puddle under the gland",
        "PUMP_9 loud": "a rumble",
        "PUMP_9 blank": "?!",
    }
    requests = [(1, "Seal leaks", "PUMP_9"), (2, "?!"), (3,)]
    data_dir = write_fleet(tmp_path, reports=make_report_rows(texts), requests=requests)
    options = {"model_dir": str(tmp_path / "model")}
    hits = queries.search_semantic_from_text(spark, data_dir, **options)
    assert_rows(hits.drop("similarity"), [(1, 1, "PUMP_9 wet"), (1, 2, "PUMP_9 loud")])

    model = LearnedVectors(spark, options["model_dir"])
    before = model.embedder.table.state(), model.table.state()
    hits = queries.search_semantic_from_text(
        spark, data_dir, 1, text="bearing noise", pump_id="PUMP_9", **options
    )
    assert (
        hits.first().file_name == "PUMP_9 loud"
        and (model.embedder.table.state(), model.table.state()) == before
    )


def test_text_search_hits_are_relevant_according_to_supplied_vectors(spark, sample_dir):
    assert (
        accuracy.relevant_hit_rate(
            queries.search_semantic_from_text(spark, sample_dir), sample_dir
        )
        >= 0.7
    )


def test_search_returns_all_reports_for_small_corpus(spark, tmp_path):
    vectors = [("a", [1.0] * 32), ("b", [1.0] * 32), ("c", [-1.0] * 32)]
    data_dir = write_fleet(
        tmp_path, vectors=vectors, requests=[(1, None, None, None, [3.0] * 32)]
    )
    assert (
        accuracy.search_recall(
            queries.search_semantic_approx(spark, data_dir), data_dir
        )
        == 1
    )
    assert (
        accuracy.neighbour_accuracy(queries.similar_reports(spark, data_dir), data_dir)
        == 1
    )
