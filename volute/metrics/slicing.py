"""Aggregate metrics by dimension and select the underlying fact rows."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.metrics.model import METRICS, Metric, Subject
from volute.operators.joins import skew_aware_join, deduplicate_by_key
from volute.operators.projection import stack
from volute.operators.sizes import fits_broadcast
from volute.sources.fleet import Fleet

# Maps a dimension or fact name to an exact value, a list of allowed values, or a column predicate.
Filters = Mapping[str, object | list | Callable[[Column], Column]]


def compute_metrics(
    fleet: Fleet,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute the named metrics, grouped by the dimensions in ``by``.

    Filters apply before aggregation. Each fact table is aggregated separately so that join fan-out cannot
    distort another table's metrics. Rows with an unmatched pump or fault code fall in the null group.
    Raises ``ValueError`` for a dimension or filter that one of the metrics has no relationship to.
    """
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(
            f"Metrics must be chosen from {sorted(METRICS)}, not {list(metrics)}"
        )
    metrics_by_subject: dict[Subject, dict[str, Metric]] = {}
    for name in metrics:
        metrics_by_subject.setdefault(METRICS[name].subject, {})[name] = METRICS[name]

    partial_aggregates = stack(
        _start(fleet, subject, subject_metrics, by, filters or {})
        for subject, subject_metrics in metrics_by_subject.items()
    )
    return partial_aggregates.groupBy(*by).agg(
        *(METRICS[name].aggregation.finish(name).alias(name) for name in metrics)
    )


def select_fact_rows(
    fleet: Fleet, subject: Subject, fields: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Select the given facts and dimensions for each of the subject's rows. Joins never drop or duplicate rows.

    ``where`` may reference the subject's own fields and those selected from related subjects.
    """
    _validate_related_fields(subject, fields, lambda source: source.fields)
    df = _join_related_tables(
        _load_subject_table(fleet, subject),
        _load_related_tables(fleet, subject, fields),
    )
    return (df if where is None else df.filter(where)).select(*fields)


def _start(
    fleet: Fleet,
    subject: Subject,
    metrics: Mapping[str, Metric],
    by: Sequence[str],
    filters: Filters,
) -> DataFrame:
    _validate_related_fields(subject, by, lambda source: source.dimensions)
    _validate_related_fields(subject, filters, lambda source: source.fields)
    related_tables = _load_related_tables(fleet, subject, [*by, *filters])
    partial_agg_exprs = [
        metric.aggregation.start(metric.fact).alias(name)
        for name, metric in metrics.items()
    ]
    fact_df = _apply_filters(
        _load_subject_table(fleet, subject), filters, filters.keys() & subject.fields
    )

    def join_and_filter(df: DataFrame) -> DataFrame:
        return _apply_filters(
            _join_related_tables(df, related_tables),
            filters,
            filters.keys() - subject.fields,
        )

    if all(map(fits_broadcast, related_tables.values())):
        return join_and_filter(fact_df).groupBy(*by).agg(*partial_agg_exprs)
    # The join requires a shuffle, so pre-aggregate the facts by join key.
    grain = dict.fromkeys(
        [*(name for name in by if name in subject.fields), *related_tables]
    )
    return join_and_filter(fact_df.groupBy(*grain).agg(*partial_agg_exprs)).select(
        *by, *metrics
    )


def _validate_related_fields(
    subject: Subject,
    names: Iterable[str],
    get_fields: Callable[[Subject], Collection[str]],
) -> None:
    allowed_fields = {
        name for source in (subject, *subject.related) for name in get_fields(source)
    }
    if invalid_fields := sorted(set(names) - allowed_fields):
        raise ValueError(
            f"{subject.table} has no relationship to {invalid_fields}; choose from {sorted(allowed_fields)}"
        )


def _load_related_tables(
    fleet: Fleet, subject: Subject, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the related tables that provide the named fields, indexed by join key."""
    foreign_fields = set(names) - set(subject.fields)
    return {
        related_subject.key: _load_subject_table(fleet, related_subject).select(
            related_subject.key, *required_fields
        )
        for related_subject in subject.related
        if (required_fields := sorted(foreign_fields & set(related_subject.fields)))
    }


def _load_subject_table(fleet: Fleet, subject: Subject) -> DataFrame:
    df = getattr(fleet, subject.table)
    if subject.key:
        df = deduplicate_by_key(df, subject.key)
    return df.select(
        *(F.expr(expression).alias(name) for name, expression in subject.fields.items())
    )


def _join_related_tables(
    df: DataFrame, related_tables: Mapping[str, DataFrame]
) -> DataFrame:
    for join_key, dimension_df in related_tables.items():
        df = skew_aware_join(df, dimension_df, join_key)
    return df


def _apply_filters(df: DataFrame, filters: Filters, names: Iterable[str]) -> DataFrame:
    for name in sorted(names):
        column, filter_spec = F.col(name), filters[name]
        if callable(filter_spec):
            df = df.filter(filter_spec(column))
        elif isinstance(filter_spec, list | tuple | set):
            df = df.filter(column.isin(*filter_spec))
        else:
            df = df.filter(column.eqNullSafe(filter_spec))
    return df
