"""Parse strings into typed values. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format for each type in delivered files and reports. Spark's casts alone are far more permissive.
UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
LITERAL_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": rf"-?{UNSIGNED_NUMBER}",
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_literal(text: Column, data_type: str) -> Column:
    """Parse the entire string as ``data_type``."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{LITERAL_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_leading_literal(
    text: Column, data_type: str, pattern: str | None = None
) -> Column:
    """Parse the literal at the start of the string, ignoring any trailing text."""
    return F.regexp_extract(
        text, rf"\A{pattern or LITERAL_PATTERNS[data_type]}", 0
    ).try_cast(data_type)
