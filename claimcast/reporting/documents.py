"""Lenient parsing of stored JSON metrics documents."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    regexp_replace,
    sha2,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from claimcast.forecasting.errors import ERRORS
from claimcast.functions.numbers import finite_or_null
from claimcast.functions.scores import CONFUSION_COUNTS, rates

STORED_RATES = ("precision", "recall", "f1", "cv_best_auc")
MATRIX_RATES = (
    "sensitivity",
    "specificity",
    "false_positive_rate",
    "false_negative_rate",
)

_CLAIM_PREDICTION_PATH = "$.claim_prediction"
_COST_FORECASTING_PATH = "$.cost_forecasting"

# Matches everything up to the next NaN outside a string literal.
_UNQUOTED_NAN_PATTERN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'


def without_repeated_keys(text: str) -> str | None:
    """Deduplicate JSON keys, keeping the last value. Return None if the JSON is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_finite_float(literal: str) -> float | None:
        return float(literal) if math.isfinite(float(literal)) else None

    try:
        return json.dumps(
            json.loads(
                text, parse_constant=reject_constant, parse_float=parse_finite_float
            )
        )
    except (ValueError, RecursionError):
        return None


def _with_parsed_document(runs: DataFrame) -> DataFrame:
    """Parse ``metrics_json`` into ``document``, or null if it is not a single JSON object.

    Unquoted NaN is parsed as null. Spark's parser ignores trailing content after the first value,
    so the text is wrapped in an array and accepted only if the second element is its own hash.
    Spark also rejects duplicate keys; only the objects it fails to parse are retried in Python.
    """

    @pandas_udf("string")
    def deduplicate_keys(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(without_repeated_keys)

    sanitized_json = regexp_replace("metrics_json", _UNQUOTED_NAN_PATTERN, "$1null")
    digest = sha2("metrics_json", 256)
    is_object = coalesce(col("metrics_json").rlike(r"^\s*\{"), lit(False))
    wrapped_document = try_parse_json(
        concat(lit("["), sanitized_json, lit(',"'), digest, lit('"]'))
    )
    is_single_object = is_object & (
        try_variant_get("document", "$[1]", "string") == digest
    )
    parsed_df = runs.withColumn("document", wrapped_document)
    parsed_df = parsed_df.withColumn(
        "document", when(is_single_object, expr("variant_get(document, '$[0]')"))
    )
    needs_retry = is_object & isnull("document")
    fallback_document = try_parse_json(
        deduplicate_keys.asNondeterministic()(sanitized_json)
    )
    return parsed_df.where(~needs_retry).union(
        parsed_df.where(needs_retry).withColumn("document", fallback_document)
    )


def _extract_json_number(path: str, source_column: str = "document") -> Column:
    """Extract the number at a JSON path. Casting via JSON text rejects '"0.5"' and 'true'."""
    return finite_or_null(
        expr(f"try_cast(to_json(variant_get({source_column}, '{path}')) AS DOUBLE)")
    )


def _is_pair(path: str) -> str:
    return f"array_size(try_variant_get(document, '{path}', 'ARRAY<VARIANT>')) = 2"


def _extract_confusion_matrix() -> Column:
    path = f"{_CLAIM_PREDICTION_PATH}.confusion_matrix"
    counts = array(
        *(
            _extract_json_number(f"{path}[{row}][{column}]")
            for row in (0, 1)
            for column in (0, 1)
        )
    )
    is_2x2 = expr(
        " AND ".join(_is_pair(path + suffix) for suffix in ("", "[0]", "[1]"))
    )
    return when(is_2x2 & (size(array_compact(counts)) == 4), counts)


def extract_run_metrics(runs: DataFrame) -> DataFrame:
    """Return stored and derived metrics per run. A malformed field does not affect the others."""
    has_auc_key = expr(
        f"variant_get(document, '{_CLAIM_PREDICTION_PATH}.auc') IS NOT NULL"
    )
    auc = when(
        has_auc_key, _extract_json_number(f"{_CLAIM_PREDICTION_PATH}.auc")
    ).otherwise(_extract_json_number(f"{_CLAIM_PREDICTION_PATH}.auc_roc"))
    metrics_df = _with_parsed_document(runs).select(
        "run_id",
        isnotnull("metrics_json").alias("stored"),
        isnotnull("document").alias("readable"),
        auc.alias("auc"),
        *(
            _extract_json_number(f"{_CLAIM_PREDICTION_PATH}.{name}").alias(name)
            for name in (*STORED_RATES, "accuracy")
        ),
        *(
            _extract_json_number(f"{_COST_FORECASTING_PATH}.{name}").alias(name)
            for name in ERRORS
        ),
        try_variant_get(
            "document", f"{_CLAIM_PREDICTION_PATH}.best_params", "string"
        ).alias("best_params"),
        _extract_confusion_matrix().alias("matrix"),
    )
    counts = {name: get("matrix", index) for index, name in enumerate(CONFUSION_COUNTS)}
    derived_accuracy = (
        "IF(tn + fp + fn + tp > 0, (tn + tp) / (tn + fp + fn + tp), NULL)"
    )
    return (
        metrics_df.withColumns(counts)
        .withColumn("accuracy", expr(f"coalesce(accuracy, {derived_accuracy})"))
        .select("*", *rates(*MATRIX_RATES))
        .drop("matrix")
    )


def extract_variant_metrics(runs: DataFrame) -> DataFrame:
    """Return stationarity statistics and backtest errors for each variant in a run's document."""
    entries = try_variant_get(
        "document", f"{_COST_FORECASTING_PATH}.by_variant", "MAP<STRING, VARIANT>"
    )
    return (
        _with_parsed_document(runs)
        .select("run_id", explode(entries).alias("model_variant", "entry"))
        .select(
            "run_id",
            "model_variant",
            _extract_json_number("$.stationarity.adf_stat", "entry").alias("adf_stat"),
            _extract_json_number("$.stationarity.adf_pvalue", "entry").alias(
                "adf_pvalue"
            ),
            *(
                _extract_json_number(f"$.backtest.{name}", "entry").alias(name)
                for name in ERRORS
            ),
        )
    )
