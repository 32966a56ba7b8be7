"""Declarative metric requests, defined in a file instead of code.

The file is a JSON object with an entry for each request::

    {"serious": {"metrics": ["total_incidents"], "by": "incident_type",
                 "filters": {"patient_impact": ["HIGH", "CRITICAL"], "incident_date": {">=": "2024-07-01"}}}}

A filter is an exact value, a list of allowed values, or an object of comparisons combined with AND.
"""

import json
import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.metrics.slicing import compute_metrics
from volute.operators.projection import stack
from volute.sources.fleet import Fleet

_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "!=": operator.ne,
}


def evaluate_requests(fleet: Fleet, requests_json: str) -> DataFrame:
    """Evaluate JSON metric requests and return ``(request_name, group_value, metric, metric_value)`` rows.

    A request without ``by`` produces a single null group. Raises ``ValueError`` before anything is computed if a
    request is malformed or uses a dimension or filter that one of its metrics has no relationship to.
    """
    requests = json.loads(requests_json)
    if not isinstance(requests, dict) or not requests:
        raise ValueError("The file must hold an object with at least one named request")
    results = []
    for name, request in requests.items():
        try:
            results.append(
                _evaluate_request(fleet, request).select(
                    F.lit(name).alias("request_name"), "*"
                )
            )
        except ValueError as error:
            raise ValueError(f"Request {name!r}: {error}") from error
    return stack(results)


def _evaluate_request(fleet: Fleet, request: Mapping) -> DataFrame:
    if unknown_keys := sorted(set(request) - {"metrics", "by", "filters"}):
        raise ValueError(
            f"only metrics, by and filters can be given, not {unknown_keys}"
        )
    metrics = list(dict.fromkeys(request.get("metrics", ())))
    by = request.get("by")
    filters = {
        field: (
            _build_comparison_predicate(filter_spec)
            if isinstance(filter_spec, dict)
            else filter_spec
        )
        for field, filter_spec in request.get("filters", {}).items()
    }
    metrics_df = compute_metrics(fleet, metrics, [by] if by else [], filters)
    metric_values = F.map_from_arrays(
        F.lit(metrics), F.array(*metrics).cast("array<double>")
    )
    group_value = (F.col(by) if by else F.lit(None)).cast("string").alias("group_value")
    return metrics_df.select(
        group_value, F.explode(metric_values).alias("metric", "metric_value")
    )


def _build_comparison_predicate(
    comparisons: Mapping[str, object],
) -> Callable[[Column], Column]:
    if not comparisons or not set(comparisons) <= set(_COMPARISON_OPERATORS):
        raise ValueError(
            f"comparisons must be chosen from {list(_COMPARISON_OPERATORS)}, not {list(comparisons)}"
        )
    return lambda column: reduce(
        operator.and_,
        (_COMPARISON_OPERATORS[op](column, value) for op, value in comparisons.items()),
    )
