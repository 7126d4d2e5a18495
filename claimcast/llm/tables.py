"""Read corpus tables from an input directory and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimcast.sources import files
from claimcast.sources.errors import InputError
from claimcast.sources.schemas import require_columns
from claimcast.sources.tables import get_table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``name.parquet`` and validate that the required ones are present."""
    df = spark.read.parquet(
        files.find_first_existing_path(spark, [get_table_path(data_dir, name)])
    )
    require_columns(df.columns, REQUIRED_COLUMNS[name], name)
    return df


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, file_name)
