"""Jobs that run each corpus operator on a full table from an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from claimcast.llm.bpe import ByteTokenizer
from claimcast.llm.chat import ChatFormatter
from claimcast.llm.decontamination import mark_contaminated
from claimcast.llm.extraction import extract_main_text
from claimcast.llm.jaccard import jaccard_join
from claimcast.llm.language import fit_language_model
from claimcast.llm.license_templates import BASE_PHRASES
from claimcast.llm.licenses import scan_licenses
from claimcast.llm.lines import drop_repeated_lines
from claimcast.llm.range_join import cosine_range_join
from claimcast.llm.tables import read_corpus_table, vocabulary_path
from claimcast.llm.urls import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_url_aliases,
    evaluate_url_policy,
)
from claimcast.sources.tables import create_local_dataframe

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
DOCUMENT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Crawl policy rules: action, host (including subdomains) and path prefix.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def chat_training_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render and tokenize every conversation, with a loss mask over the assistant messages."""
    formatter = ChatFormatter.load(
        spark, vocabulary_path(CHAT_TOKENIZER, tokenizer_dir)
    )
    return formatter.format(read_corpus_table(spark, data_dir, "conversations"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing the site template and boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    The ``base`` columns and the two word positions cover only MIT, Apache and GNU license names.
    ``labels`` covers all templates, and ``score`` is the highest similarity, or 0 if none match.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        _format_distinct_labels("base.label").alias("base_labels"),
        _format_distinct_labels("spans.label").alias("labels"),
        zeroifnull(array_max("spans.similarity")).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to allow or block every page, and block aliases of blocked pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return evaluate_url_policy(
        pages,
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
        extract_url_aliases(pages),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9, marking one per cluster to keep."""
    return cosine_range_join(read_corpus_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word 5-gram Jaccard >= 0.8, marking one per cluster to keep."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and their positions."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    similarity = zeroifnull(array_max("matches.similarity")).alias("similarity")
    return mark_contaminated(docs, items).select(
        "doc_id", "contaminated", similarity, "matches"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    tokenizer = ByteTokenizer.load(
        spark, vocabulary_path(DOCUMENT_RANKS, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a 25% holdout set to measure accuracy.

    Rows with a null id get a prediction but are excluded from training, and ``held_out`` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = (
        fit_language_model(docs.filter(~is_held_out)).predict("text").alias("found")
    )
    scored_docs = docs.select("doc_id", is_held_out.alias("held_out"), prediction)
    return scored_docs.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's line sequences that already appear earlier in the corpus."""
    docs = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines")


def _format_distinct_labels(labels_column: str) -> Column:
    return array_join(sort_array(array_distinct(labels_column)), ",")
