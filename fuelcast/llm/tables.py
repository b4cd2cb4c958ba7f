"""Helpers for loading corpus tables from a data directory and resolving tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from fuelcast.errors import ConfigurationError
from fuelcast.sources.datasets import input_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}."
        )
    return os.path.join(tokenizer_dir, file_name)
