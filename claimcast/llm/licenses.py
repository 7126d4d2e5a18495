"""Detect license names and notices in text using n-gram matching and diagonal voting.

Each word n-gram is hashed and joined to an index of template n-gram positions. A hit votes for its
diagonal: its text position minus its template position. A verbatim copy puts all votes on one
diagonal, and each inserted or deleted word shifts subsequent votes to an adjacent one. Nearby
diagonals are therefore merged into bands, and bands with enough votes are verified as spans.

The texts are scanned once and never shuffled. Hits include the words needed for verification, and
all downstream aggregations are keyed by document.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from claimcast.llm.documents import select_keyed_texts
from claimcast.llm.license_templates import TEMPLATES, Template
from claimcast.sources.tables import create_local_dataframe
from claimcast.sources.workspace import materialize

GRAM_WORDS = 3
MAX_DRIFT = 8
MIN_SIMILARITY = 0.75
# Limits the size of the broadcast template index.
MAX_TEMPLATE_WORDS = 500_000

# Words are delimited by any ASCII characters other than digits and lower-case letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = string.ascii_uppercase, string.ascii_lowercase
_TEMPLATE_COLUMNS = "template", "label", "length", "size", "fuzzy"


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's id, ``n_words``, and matched license ``spans`` ordered by position.

    Each span has a zero-based ``first_word`` and ``last_word``, a ``template`` (an index into
    ``templates``), that template's ``label``, and a ``similarity``. Similarity is the number of
    words aligned in order, in runs of at least ``ngram_size``, divided by the length of the span or
    template, whichever is longer. Fuzzy templates must reach ``min_similarity`` and tolerate edits
    of up to ``max_drift`` words each. Other templates are reported at every word-for-word match.
    Spans may overlap.

    Null and empty texts have no words and no spans. Duplicate rows each get the same result, null
    ids are preserved, and no other columns are read. Texts are never truncated, and empty input
    produces empty output.
    """
    template_index, sizes = _build_template_index(
        docs.sparkSession, templates, ngram_size
    )
    ngrams = _rolling_grams(select_keyed_texts(docs, id_column, text_column), sizes)
    # Each text starts with an empty token, used as a sentinel to retain the row even if it has no
    # matches.
    is_sentinel = (col("word") < 0) & (col("size") == sizes[0])
    hits = materialize(
        ngrams.join(broadcast(template_index), "hash", "left")
        .filter(is_sentinel | isnotnull("template"))
        .withColumn("found", concat_ws(" ", F.slice(_gram_words(sizes), 1, "size")))
        .select(
            "doc", "n_words", "word", "found", "wanted", "offset", *_TEMPLATE_COLUMNS
        )
    )
    bands = _count_band_votes(hits.filter(isnotnull("template")), max_drift)
    spans = _verify_bands(bands, max_drift, min_similarity)
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    docs_with_spans = hits.filter(is_sentinel).join(spans_by_doc, "doc", "left")
    spans_col = coalesce("spans", array()).alias("spans")
    return docs_with_spans.select(col("doc.id").alias(id_column), "n_words", spans_col)


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return a row per template n-gram, and the sizes used. Short phrases form one short n-gram."""
    rows, sizes = [], {ngram_size}
    for template_id, template in enumerate(templates):
        lowered = template.text.translate(str.maketrans(*_LOWER_CASE))
        words = re.split(_WORD_SEPARATOR_PATTERN, f" {lowered} ")[1:-1]
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        sizes.add(size := min(ngram_size, len(words)))
        metadata = template_id, template.label, len(words), template.fuzzy
        rows += [
            (*metadata, i, words[i : i + size]) for i in range(len(words) - size + 1)
        ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan with at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    schema = "template int, label string, length int, fuzzy boolean, offset int, gram array<string>"
    ngram_hash = xxhash64(*(get("gram", i) for i in range(ngram_size)), F.size("gram"))
    columns = {"hash": ngram_hash, "wanted": concat_ws(" ", "gram")}
    return create_local_dataframe(spark, rows, schema).withColumns(columns).drop(
        "gram"
    ), sorted(sizes)


def _rolling_grams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return a row per ``word`` and n-gram ``size``, with its ``hash`` and lookahead words."""
    lowered = translate(coalesce("text", lit("")), *_LOWER_CASE)
    padded_words = split(concat(lit(" "), lowered, lit(" ")), _WORD_SEPARATOR_PATTERN)
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(sizes[-1])
    ]
    ngram_words = [when(col("size") > i, col(f"ahead.w{i}")) for i in range(sizes[-1])]
    return (
        texts.select("doc", padded_words.alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint") - 2)
        .select(
            "doc", "n_words", posexplode(arrays_zip(*shifted)).alias("place", "ahead")
        )
        .withColumn("size", explode(lit(list(sizes))))
        .withColumns({"word": col("place") - 1, "hash": xxhash64(*ngram_words, "size")})
    )


def _gram_words(sizes: Sequence[int]) -> Column:
    return array(*(f"ahead.w{i}" for i in range(sizes[-1])))


def _count_band_votes(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group nearby diagonals into bands, count ``votes``, and collect hits whose words match."""
    exact_hit = when(col("found") == col("wanted"), array("word", "offset"))
    diagonals = hits.groupBy(
        "doc", *_TEMPLATE_COLUMNS, (col("word") - col("offset")).alias("diagonal")
    ).agg(count("*").alias("votes"), collect_set(exact_hit).alias("agreeing"))
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("opens", ~col("fuzzy") | (gap > max_drift))
        .withColumn("band", count_if("opens").over(window))
        .groupBy("doc", *_TEMPLATE_COLUMNS, "band")
        .agg(
            F.sum("votes").alias("votes"),
            flatten(collect_list("agreeing")).alias("agreeing"),
        )
    )


def _verify_bands(bands: DataFrame, max_drift: int, min_similarity: float) -> DataFrame:
    def align_bands(votes: pa.Array, sizes: pa.Array) -> pa.Array:
        pairs = zip(votes.to_pylist(), sizes.to_pylist())
        return pa.array(
            [_align(*pair, max_drift) for pair in pairs], pa.list_(pa.int32())
        )

    align_udf = arrow_udf(align_bands, "array<int>").asNondeterministic()
    threshold = when(col("fuzzy"), min_similarity).otherwise(1.0)
    n_aligned, first_word, last_word = (col("chain")[i] for i in range(3))
    similarity = n_aligned / greatest("length", last_word - first_word + 1)
    bounds = first_word.alias("first_word"), last_word.alias("last_word")
    span = struct(*bounds, "template", "label", similarity.alias("similarity"))
    return (
        bands.filter(col("votes") * col("size") >= threshold * col("length"))
        .withColumn("chain", align_udf("agreeing", "size"))
        .filter(similarity >= threshold)
        .select("doc", span.alias("span"))
    )


def _align(
    votes: list[list[int]], ngram_size: int, max_drift: int
) -> tuple[int, int, int]:
    """Return the aligned word count and first and last position of a band's best colinear chain."""
    by_diagonal = sorted((word_pos - offset, word_pos) for word_pos, offset in votes)
    runs = []
    for _, group in groupby(
        enumerate(by_diagonal), lambda e: (e[1][0], e[1][1] - e[0])
    ):
        (diagonal, start), *rest = (vote for _, vote in group)
        runs.append((start, start + len(rest) + ngram_size, diagonal))
    chains: list[tuple[int, int, int, int]] = []
    for start, end, diagonal in sorted(runs):
        best = end - start, start
        for n_aligned, first_word, prev_end, prev_diagonal in chains:
            drift = diagonal - prev_diagonal
            n_added = end - max(start, prev_end, prev_end + drift)
            if n_added > 0 and abs(drift) <= max_drift:
                best = max(best, (n_aligned + n_added, first_word))
        chains.append((*best, end, diagonal))
    n_aligned, first_word, end, _ = max(chains, default=(0, 0, 1, 0))
    return n_aligned, first_word, end - 1
