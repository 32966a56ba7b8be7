import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.build import get_executed_plan, make_df, settings
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from volute.llm import pfair
from volute.llm.mixing import (
    build_fixed_shares,
    mix_documents,
    build_schedule,
    compute_tempered_shares,
)
from volute.llm.queries import mixing_schedule


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, "x" * (doc_id % 7), source) for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, doc_id="bigint", text="string", source="string")


def earliest_deadline_first(shares, sizes):
    """Return the source for each slot under sequential EDF scheduling, stopping when the next source is exhausted."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    slot_counts, order = Counter(), []
    while True:
        released = [
            source
            for source in sorted(shares)
            if slot_counts[source] // weights[source] <= len(order)
        ]
        next_source = min(
            released,
            key=lambda source: -(-(slot_counts[source] + 1) // weights[source]),
        )
        if slot_counts[next_source] == sizes[next_source]:
            return order
        slot_counts[next_source] += 1
        order.append(next_source)


@pytest.mark.parametrize(
    "shares",
    [{"a": 7, "b": 2, "c": 2}, {"a": 47, **dict.fromkeys("bcdefghijk", 1), "z": 9}],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, shares):
    sizes = {**dict.fromkeys(shares, 60), "a": 400}
    rows = (
        build_schedule(make_corpus_df(spark, sizes), build_fixed_shares(spark, shares))
        .orderBy("slot")
        .collect()
    )
    selected_rows = [row for row in rows if row.selected]
    assert len(rows) == sum(sizes.values()) and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    assert [(row.slot, row.source) for row in selected_rows] == list(
        enumerate(earliest_deadline_first(shares, sizes))
    )
    slot_counts = Counter()
    period = sum(shares.values())
    for n_slots, row in enumerate(selected_rows, 1):
        slot_counts[row.source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(share * n_slots, period)) < 1
            for name, share in shares.items()
        )


@pytest.mark.parametrize("seed", range(6))
def test_short_frames_match_sequential_schedule(spark, monkeypatch, seed):
    rng = random.Random(seed)
    shares = {
        f"s{n}": rng.choice([1, 2, 3, rng.randint(1, 30), rng.randint(1, 300)])
        for n in range(3 + 5 * seed)
    }
    monkeypatch.setattr(pfair, "FRAME_SLOTS", 1 + seed % 2 * 36)
    period = sum(shares.values())
    schedule_df = pfair.turns(
        build_fixed_shares(spark, shares).toDF("key", "share"), period, period
    )
    assert_rows(
        schedule_df.select("place", "key"),
        list(enumerate(earliest_deadline_first(shares, shares))),
    )


def test_schedule_supports_shares_much_larger_than_corpus_size(spark):
    shares = {"a": 7_000_000_001, "b": 2_000_000_003, "c": 999_999_937}
    sizes = {"a": 2_000, "b": 700, "c": 300}
    selected_df = build_schedule(
        make_corpus_df(spark, sizes), build_fixed_shares(spark, shares)
    ).filter("selected")
    assert_rows(
        selected_df.select("slot", "source"),
        list(enumerate(earliest_deadline_first(shares, sizes))),
    )


@pytest.mark.parametrize("n_sources", [700, 21_000])
def test_many_equal_sized_sources_are_fully_selected(spark, n_sources):
    docs = make_corpus_df(
        spark, {f"s{n}": 42_000 // n_sources for n in range(n_sources)}
    )
    selected_df = build_schedule(docs, *compute_tempered_shares(docs)).filter(
        "selected AND release <= slot AND slot < deadline"
    )
    assert sorted(to_tuples(selected_df.select("slot"))) == [
        (slot,) for slot in range(42_000)
    ]


def test_mix_preserves_slot_order_across_partitionings_without_python_udfs(spark):
    docs = with_conflicting_columns(
        make_corpus_df(spark, {"a": 90, "b": 40}),
        "slot",
        "row",
        "key",
        "draw",
        "selected",
    )
    shares = build_fixed_shares(spark, {"a": 1, "b": 1})
    order = to_tuples(
        build_schedule(docs, shares).filter("selected").orderBy("slot").select("doc_id")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix_documents(docs.repartition(5), shares)
        assert (
            mixed_df.dtypes == docs.dtypes
            and to_tuples(mixed_df.select("doc_id")) == order
            and len(order) == 81
        )
        assert "Python" not in get_executed_plan(mixed_df)


def test_blocks_can_be_measured_in_characters(spark):
    docs = make_corpus_df(spark, {"a": 300, "b": 300})
    mixed_df = mix_documents(
        docs,
        build_fixed_shares(spark, {"a": 3, "b": 1}),
        16,
        size=F.length("text"),
        block_size=50,
    )
    char_counts = dict(
        mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect()
    )
    assert 600 <= char_counts["a"] < 606 and 200 <= char_counts["b"] < 206


def test_tempering_downsamples_large_source_and_keeps_small_sources(spark):
    docs = make_corpus_df(spark, {"hot": 900, "b": 49, "c": 50, None: 1, "d": 0})
    source_counts_df = (
        mix_documents(docs, *compute_tempered_shares(docs)).groupBy("source").count()
    )
    assert_rows(source_counts_df, [("hot", 474), ("b", 49), ("c", 50), (None, 1)])


def test_small_sources_are_fully_selected_in_skewed_corpus(spark):
    sizes = {"hot": 9_000, "b": 2_503, "c": 1_201, "small": 13, "tiny": 3}
    targets = {**sizes, "hot": 4_784}
    docs = make_corpus_df(spark, sizes)
    order = [
        source
        for (source,) in to_tuples(
            mix_documents(docs, *compute_tempered_shares(docs)).select("source")
        )
    ]
    assert Counter(order) == targets
    assert order == earliest_deadline_first(targets, targets)


def test_single_document_source_share_is_not_rounded_to_zero(spark):
    # In floating point, 49 * (1 / 49) is just under 1.
    shares, n_slots = compute_tempered_shares(
        make_corpus_df(spark, {"a": 1, "b": 48, "c": 98}), temperature=1
    )
    assert_rows(shares, [("a", 1), ("b", 48), ("c", 98)])
    assert n_slots == 147


def test_release_and_deadline_do_not_overflow_for_large_periods(spark):
    block = 6_999_999_999
    share = 7_000_000_001
    period = 10_000_000_019
    bounds = (
        bound_fn(F.lit(block), F.lit(share), period)
        for bound_fn in (pfair.release, pfair.deadline)
    )
    assert_rows(
        spark.range(1).select(*bounds),
        [(block * period // share, -(-(block + 1) * period // share))],
    )


def test_scheduling_by_id_prunes_text_column(spark, sample_dir, sample_docs):
    schedule_df = mixing_schedule(spark, sample_dir)
    (scan,) = (
        line
        for line in get_executed_plan(schedule_df).splitlines()
        if "documents.parquet" in line
    )
    assert scan.endswith("struct<doc_id:bigint,source:string>")
    assert (
        schedule_df.filter("release <= slot AND slot < deadline")
        .select("slot")
        .distinct()
        .count()
        == sample_docs.count()
    )


@pytest.mark.parametrize("identity", [["doc_id", "text"], ["doc_id"]])
def test_handles_edge_case_rows_and_shares(spark, identity):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (20, "unlisted", "u"),
        (21, "unwanted", "z"),
    ]
    docs = make_df(spark, rows, doc_id="bigint", text="string", source="string")
    shares = make_df(
        spark,
        [(None, 1), (None, 2), ("z", 0), ("u", None), ("absent", 5)],
        source="string",
        share="bigint",
    )
    schedule_df = build_schedule(docs, shares, identity=identity).select(
        "source", "weight", "slot", "selected"
    )
    unscheduled_rows = [("u", 0.0, None, False), ("z", 0.0, None, False)]
    assert_rows(
        schedule_df,
        [(None, 1.0, slot, True) for slot in range(len(make_edge_case_rows()))]
        + unscheduled_rows,
    )


def test_empty_input_returns_empty_result(spark):
    docs = make_corpus_df(spark, {})
    assert mix_documents(docs, *compute_tempered_shares(docs)).isEmpty()
