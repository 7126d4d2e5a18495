"""Locate and read the stored run outputs used to build a report.

A directory may contain a multi-run archive of Parquet tables, or the output files of a single run.
"""

from __future__ import annotations

import logging
import re
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from claimcast.operators.lookups import join_lookup
from claimcast.sources import files, schemas
from claimcast.sources.run_outputs import ACCEPTED_NAMES, check_published
from claimcast.sources.tables import ROW_ID, read_csv, read_table, reconcile_id_types
from claimcast.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Default run ID for single-run files that have no run_id column.
SINGLE_RUN_ID = 0

# Spark error conditions that indicate an unreadable file rather than a cluster failure.
_CORRUPT_FILE_ERROR_PATTERN = re.compile("FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER")

_SCHEMAS = {
    "metrics": schemas.MODEL_RUNS,
    "scores": schemas.PAST_SCORES,
    "forecast": schemas.PAST_FORECASTS,
    "importance": schemas.PAST_IMPORTANCES,
}


class StoredRuns(NamedTuple):
    """The four kinds of run output, conformed to the archive table schemas."""

    metrics: DataFrame
    scores: DataFrame
    forecast: DataFrame
    importance: DataFrame
    scores_name_vehicles: bool


def read_stored_runs(spark: SparkSession, input_dir: str) -> StoredRuns:
    """Read each input from the first accepted name found; missing or corrupt inputs are empty."""
    check_published(spark, input_dir)
    existing_names = files.list_child_names(spark, input_dir)
    inputs = {}
    for kind, names in ACCEPTED_NAMES.items():
        name = next((name for name in names if name in existing_names), None)
        if name is None:
            logger.warning(
                "%s has no %s input; looked for %s", input_dir, kind, ", ".join(names)
            )
        elif (
            df := _read_if_intact(spark, f"{input_dir}/{name}", _SCHEMAS[kind])
        ) is not None:
            inputs[kind] = df
    if inputs and "metrics" not in inputs:
        run_ids = (df.select("run_id") for df in inputs.values())
        inputs["metrics"] = reduce(DataFrame.union, run_ids).distinct()
    inputs = {**dict.fromkeys(_SCHEMAS, spark.range(0)), **inputs}
    conformed = {
        kind: _conform_to_schema(df, _SCHEMAS[kind]) for kind, df in inputs.items()
    }
    return StoredRuns(
        **conformed, scores_name_vehicles="vehicle_id" in inputs["scores"].columns
    )


def read_fleet_runs(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an archive table, keeping only the rows from fleet-wide runs."""
    runs = read_table(spark, data_dir, "model_runs")
    # Materialize the IDs separately so the metrics documents do not inflate their size estimate.
    fleet_runs = materialize(runs.filter("run_scope = 'fleet'").select("run_id"))
    df = read_table(spark, data_dir, table, row_ids=True)
    return join_lookup(df, fleet_runs, ["run_id"], "left_semi").drop(ROW_ID)


def _read_if_intact(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read an input, or return None if any file is unreadable to avoid reporting partial data."""
    try:
        df = _read_input(spark, path, schema)
        df.write.format("noop").mode("overwrite").save()
    except (Py4JJavaError, PySparkException) as error:
        if not _CORRUPT_FILE_ERROR_PATTERN.search(str(error)):
            raise
        logger.warning("%s has a file that cannot be read, and counts as empty", path)
        return None
    return df


def _read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.endswith(".parquet"):
        return (
            spark.read.schema(schema).option("ignoreCorruptFiles", False).parquet(path)
        )
    if path.endswith(".json"):
        sorted_parts = (
            "sort_array(collect_list(struct(_metadata.file_name, value))).value"
        )
        text_df = spark.read.text(path, wholetext=True)
        df = text_df.selectExpr(f"array_join({sorted_parts}, '') AS metrics_json")
    else:
        df = read_csv(spark, path, schema).withColumnRenamed("date", "forecast_date")
    return df if "run_id" in df.columns else df.withColumn("run_id", lit(SINGLE_RUN_ID))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the schema by column name. Missing columns and failed casts become null.

    ID columns keep their source type, which may be string.
    """
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    target_schema = reconcile_id_types(schema, df.schema)
    cast_columns = [col(field.name).try_cast(field.dataType) for field in target_schema]
    return df.withColumns(missing_columns).select(*cast_columns)
