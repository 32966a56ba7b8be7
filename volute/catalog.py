"""Registry of built-in queries, keyed by name. Each takes a SparkSession and a fleet's data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from volute.audits import queries as audits
from volute.health import queries as health
from volute.maintenance import queries as maintenance
from volute.metrics import queries as metrics
from volute.models import queries as models
from volute.reports import queries as reports
from volute.search import queries as search
from volute.trends import queries as trends

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        health,
        trends,
        metrics,
        reports,
        search,
        maintenance,
        audits,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
