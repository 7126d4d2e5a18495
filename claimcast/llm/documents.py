"""Helpers for keying documents and joining operator results back to the input rows.

A document is identified by its id and text. Rows that match on both are the same document and get
the same results; rows that share only an id, including a null id, are different documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from claimcast.functions.columns import named
from claimcast.operators.lookups import broadcast_if_small

DOC_TYPE = "struct<id: bigint, content: bigint>"


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``doc`` key, which is never null and sorts by id, and the ``text``."""
    return docs.select(
        _doc_key(id_column, text_column), named(text_column).alias("text")
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Pack each input row into the struct ``row`` and left join the materialized ``results``.

    The struct prevents name collisions between the input columns and the operator's columns.
    """
    packed = docs.select(_doc_key(id_column, text_column), struct("*").alias("row"))
    return packed.join(broadcast_if_small(results), "doc", "left")


def unpack_rows(
    packed: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``columns``."""
    row = col("row")
    for name, value in (columns or {}).items():
        row = row.withField(f"`{name}`", value)
    return packed.select(row.alias("row")).select("row.*")


def _doc_key(id_column: str, text_column: str) -> Column:
    content_hash = xxhash64(named(text_column)).alias("content")
    return struct(named(id_column).cast("bigint").alias("id"), content_hash).alias(
        "doc"
    )
