"""Deterministic means for threshold comparisons.

A floating-point ``avg`` of 4.9, 5.2 and 4.9 is 5.000000000000001, and its last digits depend on
partitioning, so a pump's alarm class could change between runs. A *mean state* (see ``tally``)
avoids this. It splits each value with up to six decimal places into whole units and millionths,
both of which sum exactly in any order, and divides once at the end. Values with more decimal
places are summed as ordinary doubles.

The fields are primitive numeric types, so mean states support code-generated hash aggregation,
can be re-aggregated at a coarser grain and can be stored in streaming state.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MEAN_STATE_TYPE = "struct<units: double, millionths: bigint, count: bigint>"
_MILLION = 1_000_000
_NEAR_TIE_TOLERANCE = 1e-9


def _make_mean_state(units: Column, millionths: Column, count: Column) -> Column:
    return F.struct(
        units.alias("units"), millionths.alias("millionths"), count.alias("count")
    )


def tally(column: str) -> Column:
    """Aggregate a column's non-null values into a mean state holding their exact sum and count."""
    value = F.col(column).cast("double")
    fits_six_decimals = F.rint(value * _MILLION) / _MILLION == value
    units = F.when(fits_six_decimals, F.rint(value)).otherwise(value)
    millionths = F.rint((value - units) * _MILLION).try_cast("long")
    return _make_mean_state(F.sum(units), F.sum(millionths), F.count(value))


def sum_mean_states(column: str, window: WindowSpec | None = None) -> Column:
    """Sum a column of mean states, as an aggregate or over ``window`` if given."""
    sums = [F.sum(F.col(column)[field]) for field in ("units", "millionths", "count")]
    return _make_mean_state(
        *(total if window is None else total.over(window) for total in sums)
    )


def merge_mean_states(left: Column, right: Column) -> Column:
    """Merge two mean states, either of which may be null."""
    field_pairs = (
        (left[field], right[field]) for field in ("units", "millionths", "count")
    )
    return _make_mean_state(*(F.coalesce(a + b, a, b) for a, b in field_pairs))


def mean_from_state(state: Column) -> Column:
    """Compute the mean from a mean state, or null if the state is empty."""
    total = state["units"] * _MILLION + state["millionths"]
    return F.try_divide(total, state["count"].cast("double") * _MILLION)


def exact_mean(column: str) -> Column:
    """Aggregate a column's non-null values into their decimal mean, rounded to the nearest double."""
    return mean_from_state(tally(column))


def mean_at_least(state: Column, percent: int, baseline: Column) -> Column:
    """Check whether the mean of ``state`` is at least ``percent`` % of the mean of ``baseline``.

    The baseline mean must be non-zero. Near ties are resolved with exact integer arithmetic.
    """

    def cross_multiply(left: Column, right: Column, factor: int) -> Column:
        total = left["units"].try_cast("decimal(24,6)") * _MILLION + left["millionths"]
        return F.try_multiply(total.cast("decimal(38,0)"), right["count"] * factor)

    margin = F.try_divide(
        mean_from_state(state) * 100 - mean_from_state(baseline) * percent,
        F.abs(mean_from_state(baseline)),
    )
    exact_comparison = cross_multiply(state, baseline, 100) >= cross_multiply(
        baseline, state, percent
    )
    return F.coalesce(
        F.when(F.abs(margin) < _NEAR_TIE_TOLERANCE, exact_comparison), margin >= 0
    )
