"""Enrich search hits with report content and pump metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.health.rules import PATIENT_IMPACTS
from volute.operators.joins import skew_aware_join
from volute.operators.ranking import top_k, top_k_per_group
from volute.operators.sizes import checkpoint_for_join
from volute.reports import layout
from volute.reports.extraction import with_fields, with_sections
from volute.search.index import WordIndex
from volute.search.keywords import MAX_RESULTS, relevance_order, score_text
from volute.sources.fleet import filter_by_pump


def with_content(hits: DataFrame, reports: DataFrame) -> DataFrame:
    """Join report content after top-k selection, so only the selected reports are parsed."""
    return checkpoint_for_join(hits).join(
        reports.select("file_name", "content"), "file_name"
    )


def search_summaries(
    index: WordIndex, reports: DataFrame, query: str, k: int = MAX_RESULTS
) -> DataFrame:
    """Return the top ``k`` reports for a query, each with its executive summary."""
    top_hits = with_content(
        top_k(score_text(index, query), relevance_order(), k), reports
    )
    summaries = with_sections(top_hits, executive_summary=layout.SUMMARY)
    return (
        summaries.select("position", "file_name", "score", "executive_summary")
        .orderBy("position")
        .limit(k)
    )


def search_notes_per_pump(
    index: WordIndex,
    reports: DataFrame,
    query: str,
    pump_id: str | None = None,
    k: int = MAX_RESULTS,
) -> DataFrame:
    """Return the technician, root cause and recommendations from each pump's top ``k`` reports for a query."""
    top_hits = top_k_per_group(
        filter_by_pump(score_text(index, query), pump_id),
        "pump_id",
        relevance_order(),
        k,
    )
    notes = with_fields(
        with_content(top_hits, filter_by_pump(reports, pump_id)),
        "technician",
        "service_date",
    )
    return with_sections(
        notes, root_cause=layout.ROOT_CAUSE, recommendations=layout.RECOMMENDATIONS
    ).select(
        "pump_id",
        "position",
        "file_name",
        "technician",
        "service_date",
        "root_cause",
        "recommendations",
    )


def with_risk_context(
    hits: DataFrame, risks: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Join each hit to its pump's risk assessment and the most severe patient impact logged for its incident."""
    impact_levels = F.lit(list(PATIENT_IMPACTS))
    severity = F.array_position(impact_levels, F.col("patient_impact")).cast("int")
    max_impacts = incidents.groupBy("incident_id").agg(
        F.get(impact_levels, F.max(severity) - 1).alias("patient_impact")
    )
    risk_cols = ["avg_vibration", "failure_risk_score", "recommended_action"]
    hits_with_risk = skew_aware_join(
        hits, risks.select("pump_id", *risk_cols), "pump_id"
    )
    return skew_aware_join(hits_with_risk, max_impacts, "incident_id").select(
        "request_id",
        "position",
        "file_name",
        "pump_id",
        "incident_id",
        *risk_cols,
        "patient_impact"
    )
