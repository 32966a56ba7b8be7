"""Failure type classification, trained on the weeks preceding past incidents."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.health.summary import get_unique_pumps
from volute.models.failure import build_symptom_features, with_baselines
from volute.models.weeks import build_weekly_history
from volute.operators.joins import skew_aware_join, deduplicate_by_key
from volute.operators.projection import stack
from volute.sources.fleet import Fleet
from volute.sources.scratch import checkpoint

HORIZON_DAYS = 30
# Number of weeks a fault contributes features to, starting with the week it occurred.
_FAULT_LOOKBACK_WEEKS = 4
_NUM_HASH_FEATURES = 1 << 11


def predict_failure_types(fleet: Fleet, cutoff: date) -> DataFrame:
    """Return ``(pump_id, predicted_type)``: the most likely incident type, if one occurs in the horizon from ``cutoff``.

    Fits a multinomial logistic regression on the pump model, recent fault codes and components, and sensor drift.
    The training set is every week followed by an incident within the horizon, using only data before the cutoff.
    If the training set is empty, falls back to the most frequent past incident type, or null if there is none.
    """
    incidents_df = fleet.incidents.filter(
        (F.col("incident_date") < cutoff) & F.col("incident_type").isNotNull()
    )
    features_df = checkpoint(_build_weekly_features(fleet, cutoff))
    latest_df = features_df.filter(F.col("week") == 0)
    # Week w ends 7w days before the cutoff.
    days_ago = F.datediff(F.lit(cutoff), "incident_date")
    preceding_weeks = F.sequence(
        F.ceil(days_ago / 7), F.floor((days_ago + HORIZON_DAYS - 1) / 7)
    )
    labels_df = incidents_df.select(
        "pump_id", "incident_type", F.explode(preceding_weeks).alias("week")
    ).distinct()
    train_df = checkpoint(
        features_df.join(labels_df, ["pump_id", "week"]).hint("rebalance")
    )
    if train_df.isEmpty():
        most_frequent_type = incidents_df.agg(
            F.mode("incident_type", deterministic=True)
        ).scalar()
        return latest_df.select("pump_id", most_frequent_type.alias("predicted_type"))

    label_indexer = StringIndexer(inputCol="incident_type", outputCol="label").fit(
        train_df
    )
    model = LogisticRegression(family="multinomial", regParam=0.05, maxIter=20).fit(
        label_indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(latest_df)).select(
        "pump_id", "predicted_type"
    )


def _build_weekly_features(fleet: Fleet, cutoff: date) -> DataFrame:
    """Return ``(pump_id, week, features)``: each pump's point-in-time feature vector as of the end of each week."""
    weekly_df = with_baselines(
        build_weekly_history(
            fleet.assets, fleet.telemetry, cutoff, fleet.incidents, fleet.faults
        )
    )
    symptoms = {
        f"symptom_{name}": value for name, value in build_symptom_features().items()
    }
    enriched_df = (
        weekly_df.select(
            "pump_id", "week", *(value.alias(name) for name, value in symptoms.items())
        )
        .join(get_unique_pumps(fleet.assets, "model"), "pump_id")
        .join(_build_fault_tokens(fleet, cutoff), ["pump_id", "week"], "left")
        .withColumn(
            "signs",
            F.array_append(
                F.coalesce("signs", F.array()), _feature_token("model", "model")
            ),
        )
    )
    hashed_df = HashingTF(
        inputCol="signs",
        outputCol="hashed",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(enriched_df)
    assembler = VectorAssembler(inputCols=["hashed", *symptoms], outputCol="features")
    return assembler.transform(hashed_df).select("pump_id", "week", "features")


def _build_fault_tokens(fleet: Fleet, cutoff: date) -> DataFrame:
    """Return ``(pump_id, week, signs)``: tokens for recent faults not yet followed by an incident and its repair."""
    events_df = stack(
        [
            fleet.faults.select(
                "pump_id", F.col("fault_date").alias("day"), "fault_code"
            ).dropna(),
            fleet.incidents.select(
                "pump_id", F.col("incident_date").alias("day"), "incident_date"
            ).dropna(),
        ]
    )
    next_incident = F.min("incident_date").over(
        Window.partitionBy("pump_id").orderBy(F.desc("day"))
    )
    faults_df = (
        events_df.filter(F.col("day") < cutoff)
        .distinct()
        .withColumn("repaired_on", next_incident)
    )
    components_df = deduplicate_by_key(
        fleet.fault_codes.select("fault_code", "component_impact"), "fault_code"
    )

    def to_week_index(date_col: str) -> Column:
        return F.floor((F.datediff(F.lit(cutoff), date_col) - 1) / 7)

    tokens = F.array(
        _feature_token("code", "fault_code"),
        _feature_token("component", "component_impact", "age"),
    )
    return (
        skew_aware_join(
            faults_df.dropna(subset="fault_code"), components_df, "fault_code"
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_FAULT_LOOKBACK_WEEKS - 1)))
        )
        .withColumn("week", to_week_index("day") - F.col("age"))
        .filter(F.col("week") > F.coalesce(to_week_index("repaired_on"), F.lit(-1)))
        .select("pump_id", "week", F.explode(tokens).alias("sign"))
        .groupBy("pump_id", "week")
        .agg(F.collect_set("sign").alias("signs"))
    )


def _feature_token(prefix: str, *columns: str) -> Column:
    return F.concat_ws(" ", F.lit(prefix), *columns)
