"""IN-list filters that support Parquet predicate pushdown."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def isin_large_list(column: str, values: Iterable[int | date]) -> Column:
    """Build an ``isin`` predicate for thousands of integers or dates, avoiding a JVM call per value."""
    sql_literals = ", ".join(
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"
        for value in values
    )
    return F.expr(f"`{column}` IN ({sql_literals})") if sql_literals else F.lit(False)
