"""Predefined corpus queries. Each takes a Spark session and the directory that contains the tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.llm import bpe, mixing
from volute.llm.codec import Vocabulary
from volute.llm.embedding_duplicates import find_embedding_duplicates
from volute.llm.licenses import LicenseClassifier
from volute.llm.likelihood import LatticeModel
from volute.llm.near_duplicates import find_duplicate_classes
from volute.llm.quality import QualityClassifier
from volute.llm.site_styles import extract_main_text
from volute.sources.filesystem import escape_glob

# The fold held out from each model's training data, as (fold index, number of folds).
_QUALITY_FOLD, _LIKELIHOOD_FOLD = (1, 3), (2, 7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    return Vocabulary(spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def in_fold(fold_idx: int, n_folds: int) -> Column:
    """Check whether a document is in the given fold. Fold assignment depends only on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold_idx


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit a classifier on the quality labels in ``data_dir``, holding out a third. Length is the only metadata."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_QUALITY_FOLD))
    return QualityClassifier.fit(
        docs,
        labels.select("doc_id", F.col("quality").alias("label")),
        metadata=["n_chars"],
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_byte_vocabulary(spark, tokenizer_dir)
    return bpe.encode(docs, vocabulary, as_bytes=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, keeping the first in each cluster."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model and a word-level baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*_LIKELIHOOD_FOLD)
    model = LatticeModel.fit(
        docs.filter(~is_held_out),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document, along with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return LicenseClassifier.fit(docs).scan(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_classifier(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*_QUALITY_FOLD).alias("held_out"), "score", predicted
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mixture that downweights the largest sources, and flag those selected."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.build_schedule(
        docs, *mixing.compute_tempered_shares(docs), identity=["doc_id"]
    )


def embedding_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.98, keeping the first in each cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
