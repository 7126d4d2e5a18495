"""From raw documents to token ids: identify, clean, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE

Each stage takes a Spark session, the previous stage's output and the input folder. All stages
except the last preserve their input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, xxhash64

from claimcast.llm.bpe import ByteTokenizer
from claimcast.llm.decontamination import drop_contaminated
from claimcast.llm.documents import unpack_rows
from claimcast.llm.jaccard import drop_near_duplicates
from claimcast.llm.jobs import DOCUMENT_RANKS
from claimcast.llm.language import fit_language_model, keep_identified
from claimcast.llm.lines import drop_repeated_lines
from claimcast.llm.tables import read_corpus_table, vocabulary_path
from claimcast.session import build_session
from claimcast.sources.workspace import materialize, release, scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in any combination of known languages.

    The model is trained on rows with a ``lang`` label and classifies all rows by text alone.
    Texts that are null, have no letters or use a script absent from the training data are dropped.
    If no row has a label, all rows are dropped.
    """
    return keep_identified(docs, fit_language_model(docs), mixed=True)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, update ``n_chars`` and drop documents that become blank.

    Texts that were already null or blank are left unchanged, and duplicate rows are retained.
    """
    cleaned_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    filtered_df = cleaned_df.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return unpack_rows(
        filtered_df, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group.

    Identical rows are also deduplicated. Rows without an id or without words are always retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an item from the benchmark table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and whether decoding reproduces its text.

    Null text is treated as empty. Only the id, language and source input columns are retained.
    """
    round_trip = ByteTokenizer.load(spark, vocabulary_path(DOCUMENT_RANKS)).round_trip(
        "text"
    )
    metadata_columns = ("doc_id", "lang", "source")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select(
        *metadata_columns,
        xxhash64(text_bytes).alias("before"),
        round_trip.alias("trip"),
    ).select(
        *metadata_columns,
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("bigint").alias("n_tokens"),
        (xxhash64("trip.decoded") == col("before")).alias("lossless"),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the input folder.

    Each stage's output is materialized as Parquet in the shared folder, so executor loss recomputes
    only part of one stage. Each intermediate table is released as soon as the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch() as scratch_tables:
            result_df = materialize(stage(spark, docs, sf_dir))
            scratch_tables.remove(result_df)
        release(docs)
        docs = result_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new table for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
