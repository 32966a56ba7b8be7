"""Deduplicate report change events, which may be delivered more than once and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volute.operators.ranking import top_k_per_group
from volute.sources.schemas import REPORT_CHANGES

APPLIED_SCHEMA = "file_name string, change_id bigint, removed boolean"


def get_effective_changes(
    changes: DataFrame, applied: DataFrame, **extra_columns: str
) -> DataFrame:
    """Return ``(file_name, content, change_id, removed)`` for the changes that still need to be applied.

    For each file, the highest ``change_id`` across ``changes`` and ``applied`` takes precedence. A row with a null id
    is the file's initial version, which any change supersedes. ``extra_columns`` maps the names of passthrough columns
    to their types.
    """
    changes = changes.to(
        StructType.fromDDL(REPORT_CHANGES.extended(**extra_columns).ddl)
    )
    latest_changes = top_k_per_group(
        changes, "file_name", [F.desc_nulls_last("change_id")], 1
    )
    applied_ids = applied.select(
        "file_name", F.col("change_id").alias("applied_id")
    ).dropna()
    is_new = F.col("applied_id").isNull() | (F.col("change_id") > F.col("applied_id"))
    is_removed = F.col("change_type").eqNullSafe("REMOVE")
    content = F.when(~is_removed, F.coalesce("content", F.lit(""))).alias("content")
    new_changes = latest_changes.join(applied_ids, "file_name", "left").filter(is_new)
    return new_changes.select(
        "file_name", content, "change_id", is_removed.alias("removed"), *extra_columns
    )
