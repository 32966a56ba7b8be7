"""Extract typed rows from the report table. Reports are parsed independently, so their text is not shuffled."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.literals import UNSIGNED_NUMBER, parse_leading_literal
from volute.functions.text import count_phrase, has_phrase, spaced_terms
from volute.operators.projection import evaluate_once
from volute.reports import layout


def _parse_text(value: Column) -> Column:
    return value


def _parse_date(value: Column) -> Column:
    return parse_leading_literal(value, "date")


def _parse_timestamp(value: Column) -> Column:
    return parse_leading_literal(value, "timestamp_ntz")


def _parse_hours(value: Column) -> Column:
    return parse_leading_literal(value, "double", UNSIGNED_NUMBER)


def _parse_warranty(value: Column) -> Column:
    return F.regexp_substr(
        value, F.lit(rf"\A(?:{layout.UNDER_WARRANTY}|{layout.OUT_OF_WARRANTY})")
    )


# Maps each header and footer column to its (report label, parser).
FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "report_id": ("Report ID", _parse_text),
    "service_date": ("Service Date", _parse_date),
    "technician": ("Technician", _parse_text),
    "service_type": ("Service Type", _parse_text),
    "service_hours": ("Total Service Time", _parse_hours),
    "next_maintenance": ("Next Scheduled Maintenance", _parse_date),
    "warranty_status": ("Warranty Status", _parse_warranty),
    "filed_at": ("Report Filed", _parse_timestamp),
}
# Maps each post-service measurement to its (line prefix, unit).
MEASUREMENTS = {
    "vibration": ("- Vibration", "mm/s"),
    "flow_rate": ("- Flow rate", "L/s"),
    "pressure": ("- Pressure", "psi"),
}
# Maps each cost column to its line prefix.
COSTS = {
    "planned_cost": "- Planned maintenance cost: $",
    "emergency_cost": "- Estimated emergency repair cost: $",
}
_PART_LINE_PATTERN = r"\A- (?>([^\n]*?) \(Part #: )([^)]*+)\)"
_AMOUNT_PATTERN = r"[0-9][0-9,]*+(?:\.[0-9]{2})?"
_MONEY_TYPE = "decimal(18,2)"


def with_fields(reports: DataFrame, *names: str) -> DataFrame:
    """Add the named ``FIELDS`` as columns. Missing or unparseable values are null."""
    text = layout.normalize_report_text()
    specs = {name: FIELDS[name] for name in names}
    return evaluate_once(
        reports,
        **{
            name: parse(layout.field(text, label))
            for name, (label, parse) in specs.items()
        },
    )


def with_sections(reports: DataFrame, **headings: str) -> DataFrame:
    """Add a column for each ``name=heading`` argument, containing the body of the first matching section."""
    text = layout.normalize_report_text()
    return reports.withColumns(
        {
            name: layout.extract_first_section(text, heading)
            for name, heading in headings.items()
        }
    )


def fields(reports: DataFrame) -> DataFrame:
    """Return one typed row per report, with fields from its file name, header and footer."""
    return with_fields(reports, *FIELDS).select(
        "file_name", "pump_id", "incident_id", *FIELDS
    )


def extract_sections(reports: DataFrame) -> DataFrame:
    """Return one row per section, numbered from 1. A section ends at the next heading or footer line."""
    sections = F.regexp_extract_all(
        layout.normalize_report_text(),
        F.lit(layout.heading_line_pattern() + layout.BODY_PATTERN),
        0,
    )
    heading_and_body = F.split("section", ":", 2)
    return reports.select(
        "file_name", F.posexplode(sections).alias("index", "section")
    ).select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.substr(heading_and_body[0], F.lit(2)).alias("heading"),
        layout.trim_body(heading_and_body[1]).alias("body"),
    )


def extract_part_lines() -> Column:
    """Return an array of a report's replaced-part lines that have both a description and a part number."""

    def is_complete(line: Column) -> Column:
        return (F.regexp_extract(line, _PART_LINE_PATTERN, 1) != "") & (
            F.regexp_extract(line, _PART_LINE_PATTERN, 2) != ""
        )

    return F.filter(
        F.split(
            layout.extract_section_text(layout.normalize_report_text(), layout.PARTS),
            "\n",
        ),
        is_complete,
    )


def extract_parts(reports: DataFrame) -> DataFrame:
    """Return one row per replaced part, numbered from 1 within its report."""
    return reports.select(
        "file_name",
        "pump_id",
        F.posexplode(extract_part_lines()).alias("index", "line"),
    ).select(
        "file_name",
        "pump_id",
        (F.col("index") + 1).alias("position"),
        F.regexp_extract("line", _PART_LINE_PATTERN, 1).alias("description"),
        F.regexp_extract("line", _PART_LINE_PATTERN, 2).alias("part_number"),
    )


def _filter_by_section(reports: DataFrame, heading: str) -> DataFrame:
    section = layout.extract_section_text(layout.normalize_report_text(), heading)
    return evaluate_once(reports, section=section).filter(F.col("section") != "")


def extract_verification_readings(reports: DataFrame) -> DataFrame:
    """Extract post-service measurements from each report that has a verification section."""

    def parse_measurement(prefix: str, unit: str) -> Column:
        pattern = rf"{prefix}[^:\n]*+: ({UNSIGNED_NUMBER}) (?i:{unit})"
        return layout.extract_line_value(F.col("section"), pattern).try_cast("double")

    measurements = [
        parse_measurement(*spec).alias(name) for name, spec in MEASUREMENTS.items()
    ]
    return _filter_by_section(reports, layout.VERIFICATION).select(
        "file_name", *measurements
    )


def extract_cost_benefit(reports: DataFrame) -> DataFrame:
    """Return the planned cost, emergency cost and their difference for each report that states both."""

    def parse_amount(prefix: str) -> Column:
        raw_amount = layout.extract_line_value(
            F.col("section"), f"{re.escape(prefix)}({_AMOUNT_PATTERN})"
        )
        return F.replace(raw_amount, F.lit(",")).try_cast(_MONEY_TYPE)

    amounts = {name: parse_amount(prefix) for name, prefix in COSTS.items()}
    costs_df = evaluate_once(
        _filter_by_section(reports, layout.COSTS), **amounts
    ).dropna(subset=list(COSTS))
    cost_avoided = (F.col("emergency_cost") - F.col("planned_cost")).cast(_MONEY_TYPE)
    return costs_df.select(
        "file_name", "pump_id", *COSTS, cost_avoided.alias("cost_avoided")
    )


def count_mentions(reports: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Count occurrences of each phrase per report, keeping only reports with at least one match.

    ``phrases`` maps output column names to phrases. Matching uses normalized terms, so it ignores case,
    plurals, punctuation and line breaks.
    """
    normalized = evaluate_once(reports, terms=spaced_terms(F.col("content")))
    count_exprs = {
        name: count_phrase(F.col("terms"), phrase) for name, phrase in phrases.items()
    }
    mention_counts = evaluate_once(normalized, **count_exprs).select(
        "file_name", *phrases
    )
    return mention_counts.filter(F.array_max(F.array(*phrases)) > 0)


def find_recommendations(reports: DataFrame, phrase: str) -> DataFrame:
    """Return the recommendations that contain the phrase, with their line numbers in the report."""
    # After splitting on the heading, the first segment is the preamble and each later one starts with a section body.
    segments = F.split(
        layout.normalize_report_text(),
        layout.heading_line_pattern(layout.RECOMMENDATIONS),
    )
    line_counts = F.transform(
        "pieces", lambda segment: F.regexp_count(segment, F.lit("\n")) + 1
    )
    segmented = evaluate_once(
        evaluate_once(reports, pieces=segments), lengths=line_counts
    )
    bodies = segmented.select(
        "*", F.posexplode("pieces").alias("index", "piece")
    ).filter(F.col("index") > 0)
    heading_line_number = F.aggregate(
        F.slice("lengths", 1, F.col("index")), F.lit(0), lambda acc, x: acc + x
    )
    return bodies.select(
        "*",
        F.inline(
            _find_matching_lines(
                F.regexp_extract("piece", layout.BODY_PATTERN, 0), phrase
            )
        ),
    ).select(
        "file_name",
        (heading_line_number + F.col("offset")).alias("line_number"),
        "pump_id",
        F.trim("line").alias("recommendation"),
    )


def _find_matching_lines(text: Column, phrase: str) -> Column:
    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, offset: F.struct(offset.alias("offset"), line.alias("line")),
    )
    return F.filter(indexed_lines, lambda entry: has_phrase(entry["line"], phrase))
