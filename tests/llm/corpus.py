"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import make_df

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "on",
    "sha",
    "ru",
    "ing",
    "ve",
    "é",
    "dü",
    "pa",
    "zo",
    "ne",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, list(rows), doc_id="bigint", text="string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicates and an ID with conflicting texts."""
    long_text = generate_text(1, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r"),
        (4, long_text),
        (4, long_text),
        (5, "One id"),
        (5, "two texts"),
        (6, "x" * 70_000),
        (7, "Ünï cödé 😀 漢字\x00 and\x0bmore"),
        (None, "no id"),
        (None, "no id"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: F.create_map(F.lit("in"), F.lit("the way")) for name in names}
    )
