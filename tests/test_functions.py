"""Test column expressions against exact arithmetic and hand-picked values."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.build import parse_timestamp, day, make_df
from tests.compare import to_tuples
from volute.functions.literals import parse_leading_literal, parse_literal
from volute.functions.means import sum_mean_states, exact_mean, mean_from_state, tally
from volute.functions.text import count_phrase, count_terms, spaced_terms, terms
from volute.functions.times import days_between, hour_start
from volute.functions.vectors import is_valid_vector


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], value=data_type)
    return [result for (result,) in to_tuples(df.select(column_fn(F.col("value"))))]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(10**9), 10**9), min_size=1), min_size=10, max_size=30
    )
)
def test_means_from_partial_aggregates_round_to_nearest_double(spark, groups):
    rows = [
        (group, n % 3, value / 10**6)
        for group, values in enumerate(groups)
        for n, value in enumerate(values)
    ]
    grouped = make_df(
        spark, rows, group="bigint", part="bigint", value="double"
    ).groupBy("group", "part")
    means_df = (
        grouped.agg(tally("value").alias("tally"))
        .groupBy("group")
        .agg(mean_from_state(sum_mean_states("tally")))
    )
    expected = {
        group: float(Fraction(sum(values), len(values) * 10**6))
        for group, values in enumerate(groups)
    }
    assert dict(to_tuples(means_df)) == expected


@pytest.mark.parametrize(
    "values", [[1 / 3, 2 / 7, 1e-9], [1e200, 3e200], [1e-300, 3e-300], [1e19, 0.5]]
)
def test_exact_mean_preserves_precision_for_long_decimals_and_extreme_values(
    spark, values
):
    mean = (
        make_df(spark, [(value,) for value in values], value="double")
        .agg(exact_mean("value"))
        .first()[0]
    )
    assert mean == pytest.approx(sum(values) / len(values), rel=1e-12, abs=0)


def test_time_functions_are_unaffected_by_dst_gap(spark):
    dst_gap_times = [parse_timestamp("2024-03-10 02:59:59.999999")]
    assert apply(spark, hour_start, dst_gap_times, "timestamp_ntz") == [
        parse_timestamp("2024-03-10 02:00")
    ]
    assert apply(
        spark, hour_start, [parse_timestamp("1969-12-31 23:30"), None], "timestamp_ntz"
    ) == [parse_timestamp("1969-12-31 23:00"), None]
    midnight = F.lit("2024-03-10").cast("timestamp_ntz")
    elapsed_days = apply(
        spark,
        lambda timestamp: days_between(midnight, timestamp),
        dst_gap_times,
        "timestamp_ntz",
    )
    assert elapsed_days == [pytest.approx((3 * 3600 - 1e-6) / 86400, rel=1e-14)]


def test_terms_normalizes_case_and_plurals_and_preserves_ids(spark):
    texts = [
        "Leaks, SUCCESSES; PUMP_003's class s ss",
        "Révisés 40µF\r\nseal-leak",
        "İS",
        "?!",
        "",
        None,
    ]
    expected = [
        ["leak", "success", "pump_003", "s", "class", "s", "ss"],
        ["révisé", "40µf", "seal", "leak"],
    ]
    expected += [["i\u0307"], [], []]
    assert apply(spark, terms, texts) == [*expected, None]
    assert apply(spark, count_terms, texts) == [*map(len, expected), None]


def test_count_phrase_includes_overlapping_matches(spark):
    texts = ["drip drip, drips", "undrip drip", "drip dripping"]
    assert apply(
        spark, lambda text: count_phrase(spaced_terms(text), "Drip-drip"), texts
    ) == [2, 0, 0]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "double",
            {"-1.50": -1.5, "007": 7.0},
            ["1e3", "+1", ".5", "5.", " 1", "1\n", "NaN", "1d", "١"],
        ),
        ("bigint", {"-12": -12}, ["1.0", "9" * 20]),
        (
            "date",
            {"2024-02-29": day("2024-02-29")},
            ["2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30")},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-04-31 00:00:00",
            ],
        ),
    ],
)
def test_parse_literal_accepts_only_strict_format(spark, data_type, good, bad):
    values = apply(spark, lambda text: parse_literal(text, data_type), [*good, *bad])
    assert values == [*good.values(), *[None] * len(bad)]


def test_parse_leading_literal_ignores_trailing_text(spark):
    texts = ["2024-05-01 (moved)", "by 2024-05-01", None]
    assert apply(spark, lambda text: parse_leading_literal(text, "date"), texts) == [
        day("2024-05-01"),
        None,
        None,
    ]


def test_valid_vector_requires_expected_dimension_finite_values_and_nonzero_norm(spark):
    vectors = [
        [0.0, -1.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        None,
    ]
    valid_flags = apply(
        spark, lambda vector: is_valid_vector(vector, 2), vectors, "array<float>"
    )
    assert [bool(flag) for flag in valid_flags] == [True] + [False] * 6
