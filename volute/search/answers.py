"""Batch question answering for engineers, based on service reports and fleet metrics.

No language model is involved: every sentence of an answer is quoted from a report or templated from
table values, and the supporting evidence is returned in separate columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.text import extract_pump_id
from volute.health.risk import assess_risk_per_pump
from volute.metrics.slicing import compute_metrics
from volute.operators.concurrency import run_concurrently
from volute.operators.joins import skew_aware_join
from volute.operators.ranking import score_desc_order, top_k_per_group
from volute.reports import layout
from volute.reports.extraction import with_fields, with_sections
from volute.search import keywords
from volute.search.evidence import with_content
from volute.search.figures import concat_sentence, with_figures
from volute.search.index import WordIndex
from volute.sources.fleet import Fleet
from volute.sources.scratch import checkpoint

NO_ANSWER = "Neither the reports nor the fleet's metrics say anything about this."


def answer_questions(
    fleet: Fleet, index: WordIndex, requests: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one ``answer`` per request, with the supporting reports, pump and metrics.

    A pump ID in the question acts as a search filter. The answer covers the requested pump,
    falling back to the pump in the top-ranked report.
    """
    question = F.col("query_text")
    questions = requests.select(
        "request_id",
        question,
        F.coalesce("pump_id", extract_pump_id(F.upper(question))).alias("pump_id"),
        "incident_id",
    )
    hits, advice_idf, risks, fault_counts = run_concurrently(
        fleet.spark,
        [
            lambda: checkpoint(
                _load_hit_details(
                    keywords.search(index, questions, filtered=True), fleet.reports
                )
            ),
            lambda: checkpoint(_compute_advice_idf(fleet.reports)),
            lambda: checkpoint(
                assess_risk_per_pump(fleet.assets, fleet.incidents, fleet.telemetry)
            ),
            lambda: checkpoint(
                compute_metrics(
                    fleet,
                    ["total_faults"],
                    ["pump_id", "component"],
                    {"component": F.isnotnull},
                )
            ),
        ],
    )
    top_fault_components = top_k_per_group(
        fault_counts, "pump_id", [F.desc("total_faults"), "component"], 1
    )
    pump_health = risks.join(
        top_fault_components.select("pump_id", "component"), "pump_id", "left"
    )

    evidence = (
        with_figures(questions, fleet, risks, as_of)
        .join(_summarize_hits(hits, advice_idf), "request_id", "left")
        .withColumn("pump_id", F.coalesce("pump_id", "best.pump_id"))
    )
    return skew_aware_join(evidence, pump_health, "pump_id").select(
        "request_id",
        question,
        _format_answer().alias("answer"),
        "pump_id",
        "failure_risk_score",
        "risk_category",
        "recommended_action",
        F.col("component").alias("weakest_component"),
        F.col("best.file_name").alias("best_report"),
        F.coalesce("reports_used", F.lit(0)).alias("reports_used"),
    )


def _load_hit_details(hits: DataFrame, reports: DataFrame) -> DataFrame:
    enriched_hits = with_fields(with_content(hits, reports), "technician")
    return with_sections(
        enriched_hits, root_cause=layout.ROOT_CAUSE, advice=layout.RECOMMENDATIONS
    ).drop("content")


def _explode_advice_lines() -> Column:
    bullets = F.regexp_extract_all("advice", F.lit(r"(?md)^- \**(.*[^*\s])"), 1)
    return F.explode(F.array_distinct(bullets)).alias("advice")


def _compute_advice_idf(reports: DataFrame) -> DataFrame:
    """Compute each advice line's inverse document frequency (IDF), which is near 0 if it is in every report."""
    advice_lines = with_sections(reports, advice=layout.RECOMMENDATIONS).select(
        _explode_advice_lines()
    )
    return advice_lines.groupBy("advice").agg(
        F.log((reports.count() + 0.01) / F.count("*")).alias("rarity")
    )


def _summarize_hits(hits: DataFrame, advice_idf: DataFrame) -> DataFrame:
    """Return each request's top-ranked report and the recommendation with the highest IDF-weighted score."""
    top_hits = hits.groupBy("request_id").agg(
        F.min_by(
            F.struct("file_name", "pump_id", "technician", "root_cause"), "position"
        ).alias("best"),
        F.count("*").alias("reports_used"),
    )
    advice_lines = skew_aware_join(
        hits.select("request_id", "score", _explode_advice_lines()),
        advice_idf,
        "advice",
    )
    advice_scores = advice_lines.groupBy("request_id", "advice").agg(
        F.sum(F.col("score") * F.col("rarity")).alias("score")
    )
    top_advice = top_k_per_group(
        advice_scores, "request_id", score_desc_order("score", "advice"), 1
    )
    return top_hits.join(
        top_advice.select("request_id", "advice"), "request_id", "left"
    )


def _format_answer() -> Column:
    root_cause = F.regexp_substr(
        F.regexp_replace("best.root_cause", r"\s+", " "), F.lit(r".+?(?:\.(?= )|\z)")
    )
    sentences = [
        F.col("figures"),
        concat_sentence("The closest report is ", F.col("best.file_name"), "."),
        concat_sentence("Its root cause: ", root_cause),
        concat_sentence("Ask ", F.col("best.technician"), ", who wrote it."),
        concat_sentence("The matching reports advise: ", F.col("advice"), "."),
        concat_sentence(F.col("pump_id"), " is at ", F.col("risk_category"), " risk."),
        concat_sentence("It has a score of ", F.col("failure_risk_score"), "."),
        concat_sentence(
            "Its mean vibration is ", F.round("avg_vibration", 2), " mm/s."
        ),
        concat_sentence(
            "Its most frequent faults concern the ", F.col("component"), "."
        ),
        concat_sentence("Next step: ", F.col("recommended_action"), "."),
    ]
    return F.coalesce(
        F.nullif(F.concat_ws(" ", *sentences), F.lit("")), F.lit(NO_ANSWER)
    )
