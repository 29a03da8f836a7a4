"""Read corpus tables from a data directory and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.catalog import get_table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (1 for good, 0 for bad) for the labelled documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(get_table_path(data_dir, "pages"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir) / filename
