"""Linear models fitted with MLlib and stored as a small table of feature weights.

The table is human-readable, and scoring only needs a plain column expression.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.sources.tables import StoredTable

_INTERCEPT = "(intercept)"


class LinearModel:
    """Linear model backed by a table of weights at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, "feature string, weight double")

    def fit(
        self,
        estimator: Estimator,
        train_df: DataFrame,
        features: Mapping[str, Column],
        default_intercept: float = 0.0,
    ) -> None:
        """Fit to ``label`` and overwrite the weights. If ``train_df`` is empty, store only ``default_intercept``."""
        feature_vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features.values()))
        )
        assembled_df = train_df.select(
            feature_vector.alias("features"), F.col("label").cast("double")
        ).persist()
        try:
            weights = {_INTERCEPT: default_intercept}
            if assembled_df.count():
                model = estimator.fit(assembled_df)
                weights = {
                    _INTERCEPT: model.intercept,
                    **dict(zip(features, model.coefficients.toArray().tolist())),
                }
        finally:
            assembled_df.unpersist()
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        single_row_df = self.table.spark.range(1, numPartitions=1)
        self.table.replace(
            single_row_df.select(F.explode(weight_map).alias("feature", "weight"))
        )

    def weighted_sum(self, features: Mapping[str, Column]) -> Column:
        weights = dict(self.table.read().collect())
        intercept = F.lit(weights.pop(_INTERCEPT))
        return sum(
            (features[name] * weight for name, weight in weights.items()), intercept
        )
