"""Pipeline from raw documents to training token IDs: quality filtering, deduplication, source mixing and tokenization.

Each stage's result is written as Parquet to the cluster's shared directory, and the next stage reads it from there.
"""

from pyspark.sql import DataFrame, SparkSession

from volute.llm import bpe, mixing
from volute.llm.near_duplicates import drop_near_duplicates
from volute.llm.queries import load_byte_vocabulary, read_table, fit_quality_classifier
from volute.llm.tables import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return fit_quality_classifier(spark, docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, dropping documents beyond each source's share.

    The output files preserve the order. Each holds a contiguous range of the schedule, so each is balanced too.
    """
    return mixing.mix_documents(docs, *mixing.compute_tempered_shares(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``(doc_id, n_tokens, ids, position)``. Sort by ``position`` for the mixed order."""
    return bpe.encode_ordered(docs, load_byte_vocabulary(spark))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    See each operator's docstring for how it handles null, empty and long texts, null IDs and sources, duplicate rows
    and empty tables. All stages except the last pass every column through unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
