"""ID extraction from file names and tokenization for report search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for pump and incident IDs.
PUMP_ID = "PUMP_[0-9]+"
INCIDENT_ID = "INC_[0-9]+"

# The ASCII class \w adds only the underscore, but matches most characters without a Unicode lookup.
_WORD_CHARACTERS = r"\w\p{L}\p{N}"


def extract_pump_id(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(PUMP_ID))


def extract_incident_id(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(INCIDENT_ID))


def spaced_terms(text: Column) -> Column:
    """Normalize text into a string of terms separated and surrounded by single spaces.

    A term is a run of letters, numbers and underscores, lowercased and stripped of its plural suffix:
    "Leaks" becomes "leak" and "successes" becomes "success". Text is tokenized before lowercasing,
    because lowercasing can introduce combining marks that are not letters.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    normalized = F.lower(F.regexp_replace(padded, f"[^{_WORD_CHARACTERS}]+", " "))
    return F.regexp_replace(
        F.replace(normalized, F.lit("sses "), F.lit("ss ")), "s (?<![s ]s )", " "
    )


def terms(text: Column) -> Column:
    """Tokenize text into an array of normalized terms, preserving order."""
    return F.array_remove(F.split(spaced_terms(text), " "), "")


def count_terms(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{_WORD_CHARACTERS}]+"))


def count_phrase(normalized_text: Column, phrase: str) -> Column:
    """Count occurrences of the phrase, including overlapping ones, in the output of ``spaced_terms``."""
    return F.regexp_count(
        normalized_text,
        F.concat(F.lit(r"(?=\Q"), spaced_terms(F.lit(phrase)), F.lit(r"\E)")),
    )


def has_phrase(text: Column, phrase: str) -> Column:
    """Check whether the phrase's terms appear consecutively in the tokenized text."""
    return spaced_terms(text).contains(spaced_terms(F.lit(phrase)))
