import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from volute.llm.codec import Vocabulary
from volute.llm.queries import load_byte_vocabulary, read_table, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return load_byte_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Reference Hugging Face tokenizer for the same vocabulary, which defines the expected encodings."""
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    return read_table(spark, sample_dir, "documents")
