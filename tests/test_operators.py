"""Test the generic operators against brute-force results on skewed data."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.build import get_executed_plan, make_df, settings
from tests.compare import assert_rows, to_tuples
from volute.operators import cells
from volute.operators.components import find_component_roots
from volute.operators.concurrency import run_concurrently
from volute.operators.joins import skew_aware_join, deduplicate_by_key
from volute.operators.nearest import nearest, nearest_of_few
from volute.operators.ranking import weighted_medians, with_rank

LARGE_JOB_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_aware_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(90_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("key"),
        F.xxhash64("id").alias("payload"),
    )
    lookup_df = deduplicate_by_key(
        spark.range(5_000).select(F.col("id").alias("key"), "id"), "key"
    )
    with settings(spark, {**LARGE_JOB_CONF, "spark.sql.shuffle.partitions": "40"}):
        totals = skew_aware_join(skewed_df, lookup_df, "key").agg(
            F.count("id"), F.max("payload")
        )
        assert "skew=true" in get_executed_plan(totals)
        assert totals.first()[0] == 90_000


@pytest.mark.parametrize("options", [{}, {"within": "group"}, {"descending": True}])
def test_ranks_are_correct_across_range_partitions(spark, options):
    rng = random.Random(1)
    groups = ["hot"] * 9 + [None] * 5 + list("abcdefghij")
    rows = [
        (rng.choice(groups), rng.choice([7, 7, None, *range(40)])) for _ in range(600)
    ]
    rows += [("hot", 20)] * 300

    def sort_key(value):
        return (
            (1, 0)
            if value is None
            else (0, -value if options.get("descending") else value)
        )

    def compute_rank(group, value):
        group_values = [
            other for key, other in rows if key == group or "within" not in options
        ]
        return 1 + sum(sort_key(other) < sort_key(value) for other in group_values)

    with settings(spark, LARGE_JOB_CONF):
        ranked = with_rank(
            make_df(spark, rows, group="string", value="bigint"),
            "rank",
            "value",
            **options,
        )
        assert_rows(ranked, [(*row, compute_rank(*row)) for row in rows])


def test_weighted_medians_are_exact_on_skewed_groups(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 30 + list("abcdefghij")),
            rng.randrange(90),
            rng.randint(1, 4),
        )
        for _ in range(900)
    ]
    values = {
        group: [v for key, v, count in rows if key == group for _ in range(count)]
        for group, *_ in rows
    }
    with settings(spark, LARGE_JOB_CONF):
        actual = weighted_medians(
            make_df(spark, rows, group="string", value="bigint", n="bigint"),
            "group",
            "value",
            "n",
        )
        assert_rows(
            actual,
            [
                (group, float(np.median(group_values)))
                for group, group_values in values.items()
            ],
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((777, leaf) for leaf in range(500, 800)),
        (5000, 5000),
        (5001, None),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ] * 2

    components = {}
    for a, b in edges:
        if b is not None:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            find_component_roots(make_df(spark, edges, a="bigint", b="bigint")),
            expected,
        )


def make_vectors_df(spark, vectors, id_column):
    rows = [(i, i % 3, vector.tolist()) for i, vector in enumerate(vectors)]
    return make_df(
        spark, rows, **{id_column: "bigint"}, group="bigint", vector="array<float>"
    )


def cosine_similarity_matrix(queries, items):
    left, right = (
        matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
        for matrix in (queries, items)
    )
    return left @ right.T


@pytest.mark.parametrize(
    ("search", "by_group"),
    [
        (nearest, False),
        (nearest_of_few, False),
        (partial(nearest, block_rows=16), False),
        (partial(nearest, group="group"), True),
        (partial(nearest_of_few, group="group"), True),
        (partial(nearest, group="group", block_rows=8), True),
    ],
    ids=[
        "few queries",
        "few items",
        "blocks",
        "groups",
        "few items in groups",
        "groups in blocks",
    ],
)
def test_nearest_neighbour_strategies_match_brute_force(spark, search, by_group):
    rng = np.random.default_rng(3)
    queries, items = (
        rng.normal(size=(count, 4)).astype(np.float32) for count in (40, 90)
    )
    items[60:] = items[0] * 2
    expected = []
    for query, similarities in enumerate(cosine_similarity_matrix(queries, items)):
        candidates = [
            item for item in range(90) if not by_group or item % 3 == query % 3
        ]
        top_k = sorted((-round(similarities[item], 6), item) for item in candidates)[:5]
        expected += [
            (query, item, similarities[item], i + 1)
            for i, (_, item) in enumerate(top_k)
        ]
    assert_rows(
        search(
            make_vectors_df(spark, queries, "query_id"),
            make_vectors_df(spark, items, "item_id"),
            5,
        ),
        expected,
    )


def test_approximate_neighbours_are_accurate_with_multilevel_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "FAN_OUT", 12)
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    points = (centroids + rng.normal(0, 0.3, (3000, 16))).astype(np.float32)
    actual = to_tuples(
        cells.find_approximate_neighbours(
            make_vectors_df(spark, points, "query_id"), 4, cell_size=32
        )
    )
    exact = -np.sort(-cosine_similarity_matrix(points, points))
    assert len(actual) == 3000 * 4
    assert (
        np.mean(
            [
                similarity >= exact[query, rank - 1] - 1e-6
                for query, _, similarity, rank in actual
            ]
        )
        > 0.95
    )


def test_approximate_search_probes_more_cells_when_cells_are_too_small(spark):
    points = np.random.default_rng(5).normal(size=(60, 4)).astype(np.float32)
    actual = cells.find_approximate_neighbours(
        make_vectors_df(spark, points, "query_id"), 10, cell_size=2, probes=1
    )
    assert_rows(
        actual.groupBy("query_id").agg(F.count_distinct("item_id")),
        [(query_id, 10) for query_id in range(60)],
    )


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
