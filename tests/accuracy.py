"""Brute-force measures of how good the approximate and learned results are."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.compare import run_sql
from volute.sources.schemas import SENSORS

LISTED = "SELECT DISTINCT pump_id FROM asset_master WHERE pump_id IS NOT NULL"


def frame(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def local(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def unit_vectors(table: str, key: str, data_dir: str) -> pd.DataFrame:
    """The usable vectors of a table, scaled to length 1 and indexed by its key."""
    rows = run_sql(f"SELECT {key}, embedding FROM {table}", data_dir).to_pylist()
    usable = {
        row[key]: np.array(vector) / np.linalg.norm(vector)
        for row in rows
        if (vector := row["embedding"])
        and len(vector) == 32
        and None not in vector
        and any(vector)
    }
    return pd.DataFrame.from_dict(usable, orient="index")


def _check_lists(
    found: pd.DataFrame, cosines: pd.DataFrame, query: str, item: str, k: int
) -> None:
    """Every query has ``k`` different items, in order and with their true cosine."""
    assert sorted(zip(found[query], found.position)) == [
        (q, p + 1) for q in sorted(cosines.index) for p in range(k)
    ]
    assert not found.duplicated([query, item]).any()
    true = cosines.to_numpy()[
        cosines.index.get_indexer(found[query]),
        cosines.columns.get_indexer(found[item]),
    ]
    assert np.allclose(found.similarity, true, rtol=0, atol=1e-9)
    assert (
        found.sort_values("position").groupby(query).similarity.diff().dropna() <= 0
    ).all()


def search_recall(result: DataFrame, data_dir: str, k: int = 10) -> float:
    """The share of hits that are as close as their request's true ``k``-th best."""
    requests = unit_vectors("search_requests", "request_id", data_dir)
    cosines = requests @ unit_vectors("report_vectors", "file_name", data_dir).T
    found, k = local(result), min(k, cosines.shape[1])
    _check_lists(found, cosines, "request_id", "file_name", k)
    bar = pd.Series(np.sort(cosines.to_numpy())[:, -k], cosines.index)
    return (found.similarity >= found.request_id.map(bar) - 1e-6).mean()


def neighbour_quality(result: DataFrame, data_dir: str, k: int = 5) -> float:
    """The share of neighbours that are within 0.02 of the true one at their position."""
    vectors = unit_vectors("report_vectors", "file_name", data_dir)
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    found = local(result)
    _check_lists(found, cosines, "file_name", "similar_file", min(k, len(vectors) - 1))
    true = np.sort(cosines.to_numpy())[
        cosines.index.get_indexer(found.file_name), -found.position
    ]
    return (found.similarity >= true - 0.02).mean()


def related_share(result: DataFrame, data_dir: str) -> float:
    """Of the hits of unfiltered requests, the share whose supplied vector has a cosine of 0.4 with the request's."""
    unfiltered = "search_requests WHERE pump_id IS NULL AND incident_id IS NULL"
    cosines = (
        unit_vectors(unfiltered, "request_id", data_dir)
        @ unit_vectors("report_vectors", "file_name", data_dir).T
    )
    hits = local(result).set_index(["request_id", "file_name"]).index
    return (cosines.stack().reindex(hits).dropna() >= 0.4).mean()


def worst_rank_error(result: DataFrame, data_dir: str) -> float:
    """How far, as a share of its group's values, the worst percentile lies from where it should."""
    models = "SELECT pump_id, max(model) AS model FROM asset_master GROUP BY pump_id"
    readings = frame(
        f"SELECT * FROM pump_telemetry LEFT JOIN ({models}) USING (pump_id)", data_dir
    )
    groups = {
        (model, sensor): values
        for model, rows in readings.groupby(readings.model.fillna("?"))
        for sensor, column in SENSORS.items()
        if len(values := rows[column].dropna().to_numpy())
    }
    errors = [0.0]
    for row in result.collect():
        values = groups.pop((row.model or "?", row.sensor))
        assert row.readings == len(values) and row.p05 <= row.p50 <= row.p95 <= row.p99
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            errors += [
                (values < estimate).mean() - quantile,
                quantile - (values <= estimate).mean(),
            ]
    assert not groups
    return max(errors)


def worst_count_error(result: DataFrame, data_dir: str) -> float:
    """The largest relative error of the 30-day pump counts, among those that are off by more than 2."""
    exact = frame(
        """
        WITH days AS (
            SELECT pump_id, reading_ts::DATE AS day, bool_or(pump_vibration_rms > 4 OR flow_rate_lps < 42) AS alarm
            FROM pump_telemetry WHERE pump_id IS NOT NULL GROUP BY ALL)
        SELECT reading_date, count(DISTINCT pump_id) AS reporting_pumps,
               count(DISTINCT pump_id) FILTER (alarm) AS alarming_pumps
        FROM (SELECT DISTINCT day AS reading_date FROM days) JOIN days ON day BETWEEN reading_date - 29 AND reading_date
        GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    ).set_index("reading_date")
    found = local(result).set_index("reading_date").sort_index()
    assert list(found.index) == list(exact.index)
    off = (found - exact).abs()
    return (off[off > 2] / exact).fillna(0).to_numpy().max()


def _beside_truth(result: DataFrame, statement: str, data_dir: str) -> pd.DataFrame:
    joined = local(result).merge(
        frame(statement, data_dir), how="outer", validate="one_to_one"
    )
    assert joined.notna().all(axis=None)
    return joined


def type_accuracy(result: DataFrame, data_dir: str) -> float:
    """Of the pumps with a typed incident in November, the share that had one of the predicted type."""
    happened = frame(
        "SELECT pump_id, incident_type FROM incident_log WHERE incident_date >= '2024-11-01'",
        data_dir,
    )
    rows = local(result).merge(happened.dropna())
    return (
        (rows.predicted_type == rows.incident_type).groupby(rows.pump_id).any().mean()
    )


def failure_scores(
    result: DataFrame, data_dir: str, start: date = date(2024, 11, 1)
) -> tuple[float, float]:
    """The area under the ROC curve for the incidents of 30 days, and the error of the mean probability."""
    failed = f"FROM incident_log i WHERE i.pump_id = p.pump_id AND incident_date - DATE '{start}' BETWEEN 0 AND 29"
    pumps = _beside_truth(
        result,
        f"SELECT pump_id, EXISTS ({failed}) AS failed FROM ({LISTED}) p",
        data_dir,
    )
    assert pumps.failure_probability.between(0, 1).all()
    ranks = pumps.failure_probability.rank()[pumps.failed]
    area = (ranks.mean() - (len(ranks) + 1) / 2) / (~pumps.failed).sum()
    return area, abs(pumps.failure_probability.mean() - pumps.failed.mean())


def life_error(result: DataFrame, data_dir: str) -> float:
    """The mean squared error of the days from September 1, as a share of their variance."""
    own = "FROM incident_log i WHERE i.pump_id = p.pump_id"
    first = f"SELECT min(incident_date) {own} AND incident_date >= '2024-09-01'"
    truth = f"SELECT pump_id, least(({first}) - DATE '2024-09-01', 90) AS life FROM ({LISTED}) p"
    pumps = _beside_truth(result, truth, data_dir)
    assert pumps.remaining_days.between(0, 90).all()
    return ((pumps.remaining_days - pumps.life) ** 2).mean() / pumps.life.var(ddof=0)


def forecast_error(result: DataFrame, data_dir: str) -> float:
    """The mean absolute error for early November, as a share of that of each pump's earlier mean."""
    expected = f"""
        SELECT pump_id, DATE '2024-11-01' + unnest(range(14))::INTEGER AS forecast_date,
               avg(pump_vibration_rms) AS usual
        FROM pump_telemetry SEMI JOIN ({LISTED}) USING (pump_id)
        WHERE reading_ts < '2024-11-01' AND pump_vibration_rms IS NOT NULL GROUP BY pump_id"""
    days = _beside_truth(result, expected, data_dir)
    assert (
        np.isfinite(days.forecast_vibration).all()
        and (days.forecast_vibration >= 0).all()
    )
    actual = "SELECT pump_id, reading_ts::DATE AS forecast_date, avg(pump_vibration_rms) AS actual FROM pump_telemetry"
    days = days.merge(frame(f"{actual} GROUP BY ALL", data_dir)).dropna()
    return (days.forecast_vibration - days.actual).abs().mean() / (
        days.usual - days.actual
    ).abs().mean()


def cluster_scores(result: DataFrame, data_dir: str) -> tuple[float, float]:
    """The share of pumps that are nearest to their own group, and the share of variance left within groups."""
    means = ", ".join(
        f"avg({column}) AS {sensor}" for sensor, column in SENSORS.items()
    )
    statement = f"SELECT pump_id, {means} FROM pump_telemetry SEMI JOIN ({LISTED}) USING (pump_id) GROUP BY ALL"
    points = frame(statement, data_dir).dropna().set_index("pump_id").sort_index()
    points = ((points - points.mean()) / points.std(ddof=0)).fillna(0)
    found = local(result).set_index("pump_id").sort_index()
    assert list(found.index) == list(points.index)

    centres = points.groupby(found.cluster_id).mean()
    assert list(centres.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    assert np.allclose(
        found.distance, distances[np.arange(len(found)), found.cluster_id]
    )
    return (found.distance <= distances.min(axis=1) + 1e-9).mean(), (
        found.distance**2
    ).sum() / (points**2).sum().sum()


def embedding_agreement(result: DataFrame, data_dir: str) -> float:
    """The share of reports that are about the same kind of incident as their nearest different report."""
    statement = r"""
        SELECT file_name, content, regexp_matches(content, '[\p{L}\p{N}_]') AS has_terms,
               (SELECT max(incident_type) FROM incident_log WHERE incident_id = regexp_extract(file_name, 'INC_[0-9]+')
                HAVING count(DISTINCT incident_type) = 1) AS kind
        FROM report_files"""
    reports = frame(statement, data_dir).merge(
        local(result), how="outer", validate="one_to_one"
    )
    assert (reports.embedding.notna() == reports.has_terms).all()
    reports = reports.dropna(subset="embedding")
    assert np.allclose(
        np.linalg.norm(np.stack(reports.embedding), axis=1), 1, atol=1e-5
    )
    assert (reports.embedding.map(tuple).groupby(reports.content).nunique() == 1).all()

    reports = reports.dropna()
    vectors = np.stack(reports.embedding)
    texts = reports.content.factorize()[0]
    assert vectors.shape[1] == 32
    nearest = np.where(texts[:, None] == texts, -9, vectors @ vectors.T).argmax(axis=1)
    return (reports.kind.to_numpy()[nearest] == reports.kind).mean()
