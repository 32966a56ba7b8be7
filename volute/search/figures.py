"""Generate text summaries of the fleet metrics relevant to a question.

Questions are not parsed. A topic matches if the question contains a word from each of its keyword groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.text import terms
from volute.health.risk import critical_out_of_warranty
from volute.maintenance import planning
from volute.metrics.slicing import compute_metrics
from volute.operators.concurrency import run_concurrently
from volute.operators.joins import skew_aware_join
from volute.operators.projection import evaluate_once
from volute.operators.ranking import top_k_per_group
from volute.reports.extraction import find_recommendations
from volute.sources.fleet import Fleet
from volute.sources.schemas import SENSORS
from volute.sources.scratch import checkpoint
from volute.trends.readings import compute_trend_risk

NOT_COVERED = "None of the fleet's ready-made figures answers this."
_METRIC_KEYWORDS = "average mean median many much count total highest lowest trend"
_LISTED_INCIDENTS, _LISTED_MONTHS = 10, 12


@dataclass(frozen=True)
class _Topic:
    """A fleet-wide query whose first ``places`` rows are formatted with the ``entry`` template for an answer."""

    cues: Sequence[str]
    title: str
    rows: Callable[[], DataFrame]
    entry: str
    places: int = 3

    def quoted(self) -> str:
        rows = self.rows().take(self.places + 1)
        entries = [
            self.entry.format(
                **{name: _format_value(value) for name, value in row.asDict().items()}
            )
            for row in rows
        ]
        displayed = (
            [*entries[: self.places], "and more"]
            if len(rows) > self.places
            else entries
        )
        return f"{self.title}: {', '.join(displayed) or 'none'}."


def with_figures(
    questions: DataFrame, fleet: Fleet, risks: DataFrame, as_of: date | None
) -> DataFrame:
    """Add a ``figures`` summary for the pump a question names, or else for the most specific matching fleet topics.

    Only the tables needed by a question are computed. A metrics question with no match gets ``NOT_COVERED``.
    """
    topics = _build_topics(fleet, risks, as_of)
    is_fleet_wide = F.coalesce("pump_id", "incident_id").isNull()
    match_scores = F.array(
        *(
            F.when(is_fleet_wide & _matches_keywords(*topic.cues), len(topic.cues))
            for topic in topics
        )
    )
    best_topics = F.array_compact(
        F.transform("fits", lambda score, i: F.when(score == F.array_max("fits"), i))
    )
    tokenized = evaluate_once(questions, words=terms(F.col("query_text")))
    classified = checkpoint(
        evaluate_once(tokenized, fits=match_scores).withColumn("topics", best_topics)
    )

    topic_indices = {
        i for (i,) in classified.select(F.explode("topics")).distinct().collect()
    }
    summaries = dict(
        zip(
            topic_indices,
            run_concurrently(fleet.spark, [topics[i].quoted for i in topic_indices]),
        )
    )
    summary_lookup = F.lit([summaries.get(i, "") for i in range(len(topics))])
    sentences = [F.transform("topics", lambda i: summary_lookup[i])]
    pump_topics = {
        "history": ("incidents history", _describe_history),
        "readings": ("telemetry readings", _describe_latest_readings),
    }
    for name, (keywords, describe) in pump_topics.items():
        pumps = (
            classified.filter(_matches_keywords(keywords))
            .select("pump_id")
            .dropna()
            .distinct()
        )
        if not pumps.isEmpty():
            classified = skew_aware_join(
                classified, describe(fleet, pumps).toDF("pump_id", name), "pump_id"
            )
            sentences.append(F.when(_matches_keywords(keywords), F.col(name)))
    figures = F.coalesce(
        F.nullif(F.concat_ws(" ", *sentences), F.lit("")),
        F.when(_matches_keywords(_METRIC_KEYWORDS), NOT_COVERED),
    )
    return classified.select(*questions.columns, figures.alias("figures"))


def concat_sentence(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def _matches_keywords(*keyword_groups: str) -> Column:
    group_matches = [
        F.arrays_overlap("words", terms(F.lit(keywords))) for keywords in keyword_groups
    ]
    return F.coalesce(F.array_min(F.array(*group_matches)), F.lit(False))


def _format_value(value: object) -> object:
    return (
        "unknown"
        if value is None
        else round(value, 2) if isinstance(value, float) else value
    )


def _build_topics(fleet: Fleet, risks: DataFrame, as_of: date | None) -> list[_Topic]:
    def make_ranking_query(
        column: str, get_df: Callable[[], DataFrame] = lambda: risks
    ) -> Callable[[], DataFrame]:
        return (
            lambda: (df := get_df())
            .dropna(subset=column)
            .orderBy(F.desc(column), df.columns[0])
        )

    def get_out_of_warranty_risks() -> DataFrame:
        return risks.join(
            critical_out_of_warranty(fleet.assets, fleet.incidents, as_of),
            "pump_id",
            "left_semi",
        )

    def count_faults_by_component() -> DataFrame:
        return compute_metrics(
            fleet, ["total_faults"], ["component"], {"component": F.isnotnull}
        )

    def find_pumps_with_bearing_reports() -> DataFrame:
        return planning.find_vibrating_pumps_with_reports(
            fleet.assets, fleet.telemetry, fleet.reports, "bearing", as_of
        )

    score_template = "{pump_id} ({failure_risk_score})"
    vibration_template = (
        "{pump_id} ({avg_vibration} mm/s, {service_age_days} days in service)"
    )
    return [
        _Topic(
            ["risk"],
            "Highest failure scores",
            make_ranking_query("failure_risk_score"),
            score_template,
        ),
        _Topic(
            ["vibration vibrate"],
            "Highest mean vibration",
            make_ranking_query("avg_vibration"),
            vibration_template,
        ),
        _Topic(
            ["vibration vibrate", "age"],
            "Highest mean vibration",
            make_ranking_query("avg_vibration"),
            vibration_template,
        ),
        _Topic(
            ["age oldest"],
            "Most days in service",
            make_ranking_query("service_age_days"),
            "{pump_id} ({service_age_days})",
        ),
        _Topic(
            ["incidents reliability"],
            "Most incidents",
            make_ranking_query("total_incidents"),
            "{pump_id} ({total_incidents})",
        ),
        _Topic(
            ["faults components"],
            "Most faults",
            make_ranking_query("total_faults", count_faults_by_component),
            "{component} ({total_faults})",
        ),
        _Topic(
            ["warranty", "out expired critical"],
            "Out of warranty after a critical incident, by failure score",
            make_ranking_query("failure_risk_score", get_out_of_warranty_risks),
            score_template,
            places=10,
        ),
        _Topic(
            ["trends degrading", "risk telemetry sensors"],
            "Vibration rising and flow falling, by failure score",
            make_ranking_query(
                "failure_risk_score",
                lambda: compute_trend_risk(fleet.telemetry, risks).filter("degrading"),
            ),
            "{pump_id} ({failure_risk_score}; {vibration_slope} mm/s more each day)",
        ),
        _Topic(
            ["flow vibration performance", "models"],
            "Mean flow and vibration by model",
            lambda: compute_metrics(
                fleet, ["avg_flow_rate", "avg_vibration"], ["model"]
            ).orderBy(F.asc_nulls_last("model")),
            "{model} ({avg_flow_rate} L/s, {avg_vibration} mm/s)",
            places=30,
        ),
        _Topic(
            ["month monthly", "incidents"],
            "Incidents by model in its latest months",
            lambda: _summarize_monthly_incidents(fleet),
            "{model} ({months})",
            places=30,
        ),
        _Topic(
            ["vibration", "reports", "bearings"],
            "High vibration with recent reports on bearings",
            make_ranking_query("avg_vibration", find_pumps_with_bearing_reports),
            "{pump_id} ({avg_vibration} mm/s, last report {last_report_date})",
            places=10,
        ),
        _Topic(
            ["retirement retire"],
            "Reports that advise retirement",
            lambda: find_recommendations(fleet.reports, "retirement")
            .select("file_name")
            .distinct()
            .sort("file_name"),
            "{file_name}",
            places=10,
        ),
        _Topic(
            [
                "priority priorities prioritize prioritise first",
                "maintenance service serviced",
            ],
            "Service first",
            lambda: planning.rank_service_priorities(
                risks, fleet.reports, as_of, 11
            ).orderBy("position"),
            "{pump_id} ({failure_risk_score}; next service {next_maintenance})",
            places=10,
        ),
    ]


def _summarize_monthly_incidents(fleet: Fleet) -> DataFrame:
    counts = compute_metrics(
        fleet,
        ["total_incidents"],
        ["model", "incident_month"],
        {"incident_month": F.isnotnull},
    )
    latest = top_k_per_group(
        counts, "model", [F.desc("incident_month")], _LISTED_MONTHS
    )
    month_entry = concat_sentence(
        F.date_format("incident_month", "yyyy-MM"), ": ", F.col("total_incidents")
    )
    months = F.array_join(F.sort_array(F.collect_list(month_entry)), ", ").alias(
        "months"
    )
    return latest.groupBy("model").agg(months).orderBy(F.asc_nulls_last("model"))


def _describe_history(fleet: Fleet, pumps: DataFrame) -> DataFrame:
    incidents, reports = (
        skew_aware_join(df, pumps, "pump_id", "left_semi")
        for df in (fleet.incidents, fleet.reports)
    )
    description = F.concat_ws(
        " ", "incident_date", "incident_id", "incident_type", "patient_impact"
    ).alias("entry")
    entries = incidents.select("pump_id", "incident_date", description).distinct()
    latest = top_k_per_group(
        entries, "pump_id", [F.desc("incident_date"), "entry"], _LISTED_INCIDENTS
    )
    incident_lists = latest.groupBy("pump_id").agg(
        F.array_join(F.sort_array(F.collect_list("entry")), ", ").alias("latest")
    )
    text = F.concat_ws(
        " ",
        concat_sentence(
            F.col("pump_id"), " has had ", F.col("incident_count"), " incidents."
        ),
        concat_sentence("The latest: ", F.col("latest"), "."),
        concat_sentence(
            "On average they came ", F.round("mean_days_between", 1), " days apart."
        ),
        concat_sentence(
            "Its ",
            F.col("report_count"),
            " reports add up to ",
            F.round("service_hours", 1),
            " hours.",
        ),
        concat_sentence(F.col("parts_replaced"), " parts were replaced."),
    )
    return (
        planning.summarize_pump_history(pumps, incidents, reports)
        .join(incident_lists, "pump_id", "left")
        .select("pump_id", text)
    )


def _describe_latest_readings(fleet: Fleet, pumps: DataFrame) -> DataFrame:
    readings_by_pump = skew_aware_join(
        fleet.telemetry, pumps, "pump_id", "left_semi"
    ).groupBy("pump_id")
    latest_reading = F.max(F.struct("reading_ts", *SENSORS.values())).alias("last")
    summary = readings_by_pump.agg(F.count("*").alias("readings"), latest_reading)
    values = [
        concat_sentence(f"{name.replace('_', ' ')} ", F.col("last")[column])
        for name, column in SENSORS.items()
    ]
    text = F.concat_ws(
        " ",
        concat_sentence(F.col("pump_id"), " has ", F.col("readings"), " readings."),
        concat_sentence(
            "The latest, of ",
            F.col("last.reading_ts"),
            ": ",
            F.concat_ws(", ", *values),
            ".",
        ),
    )
    return summary.select("pump_id", text)
