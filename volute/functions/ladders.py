"""CASE WHEN expressions built from ordered rules, where the first match wins."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)
