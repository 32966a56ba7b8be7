import math

import numpy as np
import pytest

from tests.build import make_df
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from volute.llm import embedding_duplicates
from volute.llm.e8 import ROOTS, LatticeHash, nearest_points
from volute.llm.embedding_duplicates import find_embedding_duplicates


def make_embeddings_df(spark, rows):
    return make_df(
        spark, rows, vec_id="bigint", embedding="array<float>", label="bigint"
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    nearest = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and (nearest % 2 == nearest[:, :1] % 2).all()
        and (nearest.sum(axis=1) % 4 == 0).all()
    )
    errors = points - nearest / 2
    assert (
        np.linalg.norm(errors[:, None] - ROOTS / 2, axis=2).min(axis=1)
        >= np.linalg.norm(errors, axis=1)
    ).all()


def test_pairs_at_threshold_share_a_cell_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(1)
    first = normalize_rows(rng.normal(size=(5_000, 64)))
    noise = rng.normal(size=(5_000, 64))
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * normalize_rows(
        noise - (noise * first).sum(axis=1, keepdims=True) * first
    )
    probed_cells = LatticeHash().cells(first, 0.98)
    primary_cells = LatticeHash().cells(second, 0.98)[:, :, :1]
    assert (
        (probed_cells == primary_cells).any(axis=(1, 2)).mean()
        >= 0.998
        > (probed_cells[:, :, :1] == primary_cells).any(axis=(1, 2)).mean()
    )
    assert not (probed_cells == np.roll(primary_cells, 1, axis=0)).any()


@pytest.mark.parametrize("tile", [40, 1_024])
def test_neighbour_counts_and_components_match_brute_force(spark, tile):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(150, 32)))[
        np.concatenate([np.zeros(200, int), rng.integers(150, size=400)])
    ]
    matrix = (
        centres + rng.normal(size=centres.shape) * rng.choice([0, 0.01, 0.03], (600, 1))
    ).astype(np.float32)
    labels = rng.choice(2, 600, p=[0.9, 0.1])
    cosines = (
        normalize_rows(matrix.astype(float)) @ normalize_rows(matrix.astype(float)).T
    )
    adjacency, roots = (cosines >= 0.98) & (labels[:, None] == labels), np.arange(600)
    for _ in range(20):
        roots = np.where(adjacency, roots, 600).min(axis=1)
    rows = list(zip(range(600), matrix.tolist(), labels.tolist()))
    expected = [
        (n, int(adjacency[n].sum()) - 1, int(roots[n]), bool(roots[n] == n))
        for n in range(600)
    ]
    assert_rows(
        find_embedding_duplicates(
            make_embeddings_df(spark, rows), hashing=LatticeHash(tables=24), tile=tile
        ),
        expected,
    )


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tiles = []
    make_tiles = embedding_duplicates._tiles
    monkeypatch.setattr(
        embedding_duplicates,
        "_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[-1],
    )
    cluster = rng.normal(size=32) + rng.normal(0, 0.01, (3_000, 32))
    actual = find_embedding_duplicates(
        make_embeddings_df(
            spark, [(n, vector.tolist(), 1) for n, vector in enumerate(cluster)]
        )
    )
    assert_rows(actual, [(n, 2_999, 0, n == 0) for n in range(3_000)])
    assert tiles[0].isEmpty()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors] * 2 + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    duplicates = [(n, [1.0, 2.0], 1) for n in (50, 50, 51)] + [
        (52, [1e-40, 2e-40], 1),
        (53, [1e38, 2e38], 1),
    ]
    high_dim_rows = [(60, [1.0] * 5_000, 1), (61, [2.0] * 5_000, 1)]
    rows = (
        [(n, *row) for n, row in enumerate(singletons)]
        + duplicates
        + high_dim_rows
        + [(None, [1.0, 2.0], 1)]
    )
    expected = [(n, 0, n, True) for n in [*range(len(singletons)), None]] + [
        (n, 3, 50, n == 50) for n in range(50, 54)
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "digest", "cells", "row", "kept"
        )
    )
    assert_rows(actual, [*expected, (60, 1, 60, True), (61, 1, 60, False)])


def test_empty_input_returns_empty_result(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
