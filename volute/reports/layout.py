"""Regex patterns and column expressions for parsing the service report layout.

A report has a header and footer of ``Label: value`` lines, with sections under uppercase headings
in between. Any of these may be missing, repeated or truncated.

All patterns expect the output of ``normalize_report_text``, in which every line is preceded by a newline.
All quantifiers are possessive, so matching takes linear time and constant stack space for any section length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headings, footer labels and warranty statuses as they appear in reports.
SUMMARY = "EXECUTIVE SUMMARY"
ROOT_CAUSE = "ROOT CAUSE ANALYSIS"
PARTS = "PARTS REPLACED"
VERIFICATION = "POST-SERVICE VERIFICATION"
RECOMMENDATIONS = "RECOMMENDATIONS"
COSTS = "COST-BENEFIT ANALYSIS"
FOOTER_LABELS = (
    "Total Service Time",
    "Next Scheduled Maintenance",
    "Warranty Status",
    "Technician Signature",
    "Report Filed",
)
UNDER_WARRANTY = "UNDER WARRANTY"
OUT_OF_WARRANTY = "OUT OF WARRANTY"

HEADING_PATTERN = "[A-Z][A-Z -]++"
_LINE_END_PATTERN = r"(?![^\n])"
_SECTION_END_PATTERN = (
    rf"{HEADING_PATTERN}:{_LINE_END_PATTERN}|(?:{'|'.join(FOOTER_LABELS)}):"
)
BODY_PATTERN = rf"(?:\n(?!{_SECTION_END_PATTERN})[^\n]*+)*+"


def heading_line_pattern(heading: str | None = None) -> str:
    """Return a regex matching the given heading line, or any heading line if ``heading`` is None."""
    return rf"\n{HEADING_PATTERN if heading is None else re.escape(heading)}:{_LINE_END_PATTERN}"


def normalize_report_text(content_col: str = "content") -> Column:
    """Remove carriage returns from the report text and prepend a newline."""
    return F.concat(F.lit("\n"), F.replace(F.col(content_col), F.lit("\r")))


def extract_line_value(text: Column, pattern: str) -> Column:
    """Return capture group 1 from the first line that starts with a match, or null if missing or empty."""
    return F.nullif(F.regexp_extract(text, rf"\n{pattern}", 1), F.lit(""))


def field(text: Column, label: str) -> Column:
    """Return the trimmed value from the first line with this label, or null if missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract(text, rf"\n{re.escape(label)}:([^\n]*+)", 1)), F.lit("")
    )


def trim_body(body: Column) -> Column:
    return F.btrim(body, F.lit(" \n"))


def _extract_section_bodies(text: Column, heading: str) -> Column:
    return F.regexp_extract_all(
        text, F.lit(f"{heading_line_pattern(heading)}({BODY_PATTERN})"), 1
    )


def extract_first_section(text: Column, heading: str) -> Column:
    """Return the body of the first section with this heading, or null if there is none."""
    return trim_body(F.get(_extract_section_bodies(text, heading), 0))


def extract_section_text(text: Column, heading: str) -> Column:
    """Concatenate all section bodies with this heading, with a newline before each line; empty if none match."""
    return F.array_join(
        F.transform(
            _extract_section_bodies(text, heading),
            lambda body: F.concat(F.lit("\n"), trim_body(body)),
        ),
        "",
    )
