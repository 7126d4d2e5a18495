"""Readers for the input folder, where table ``name`` is the file or folder ``name.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from claimcast.sources import files
from claimcast.sources.schemas import (
    COST,
    ID_COLUMNS,
    MASTER_KEYS,
    TABLES,
    require_columns,
)
from claimcast.sources.sinks import CSV_DIALECT
from claimcast.sources.workspace import materialize

# Surrogate key that distinguishes exact duplicates and is stable across recomputation.
ROW_ID = "_row_id"

# Declares whether CSV fields span multiple lines. Setting it skips the parallel detection scan.
CSV_MULTILINE_SETTING = "spark.claimcast.csvMultiLine"

# Match zero or more complete fields followed by a quoted field left unclosed at the end of the line.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)

# Use a null marker that never occurs, so empty fields read as null and quoted empty fields as ''.
_CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\0"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the input folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] = (),
    row_ids: bool = False,
) -> DataFrame:
    """Read a table with its declared schema.

    A declared column missing from the files would read as all null, so ``required`` columns are
    validated against the file schema first. Id columns of ``claims`` stored as strings remain
    strings. ``row_ids`` adds ``ROW_ID``, derived from the file path and row index.
    """
    path = files.find_first_existing_path(spark, [get_table_path(data_dir, name)])
    schema = TABLES[name]
    if required or name == "claims":
        file_schema = spark.read.parquet(path).schema
        require_columns(file_schema.names, required, name)
        schema = reconcile_id_types(schema, file_schema)
    df = spark.read.schema(schema).parquet(path)
    return _with_row_id(df) if row_ids else df


def read_masters(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the vehicle, component and dealer master tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in MASTER_KEYS}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header.

    The header determines column names and order, and ``schema`` provides the types. Undeclared
    columns are read as strings, and malformed values become null. To avoid losing ids, an id column
    remains a string unless all its values are canonical integers.

    Large files are split across tasks unless a quoted field contains a line break. Reading fails if
    the files in a folder have different headers.
    """
    multi_line = spark.conf.get(CSV_MULTILINE_SETTING, None)
    lines_df = spark.read.text(path)
    if multi_line is None:
        multi_line = not lines_df.where(
            col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).isEmpty()
    options = {
        **_CSV_READ_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": len(lines_df.inputFiles()) < 2,
    }
    raw_df = spark.read.options(**options).csv(path)
    typed_columns = set(schema.names) - _find_string_id_columns(raw_df)
    fields = [
        schema[field.name] if field.name in typed_columns else field
        for field in raw_df.schema
    ]
    return spark.read.schema(StructType(fields)).options(**options).csv(path)


def read_sheet(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str] = (),
    row_ids: bool = False,
    name: str = "claim_sheet",
) -> DataFrame:
    """Read ``claim_sheet.parquet``, or else ``claim_sheet.csv``, dates and measures still as text.

    Sheets are edited by hand, so the declared schema is matched by name: the columns that are
    present get their declared type, but for text ids, and columns of the sheet's own are kept.
    """
    path = files.find_first_existing_path(
        spark, [get_table_path(data_dir, name), f"{data_dir}/{name}.csv"]
    )
    if path.endswith(".csv"):
        sheet_df = read_csv(spark, path, TABLES[name])
        add_row_ids = with_row_ids
    else:
        sheet_df = spark.read.parquet(path)
        add_row_ids = _with_row_id
    require_columns(sheet_df.columns, required, name)
    target_schema = reconcile_id_types(TABLES[name], sheet_df.schema)
    return _cast_to_schema(
        add_row_ids(sheet_df) if row_ids else sheet_df, target_schema
    )


def read_claim_sources(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str] = (*ID_COLUMNS, "claim_date", COST),
) -> list[DataFrame]:
    """Read the claim table and the claim sheet, each from Parquet or CSV."""
    return [
        read_sheet(spark, data_dir, required, name=name)
        for name in ("claims", "claim_sheet")
    ]


def reconcile_id_types(
    declared_schema: StructType, file_schema: StructType
) -> StructType:
    """Return the declared schema, using string types for id columns stored as strings."""
    string_ids = {
        f.name: f
        for f in file_schema
        if f.name in ID_COLUMNS and f.dataType == StringType()
    }
    return StructType([string_ids.get(field.name, field) for field in declared_schema])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows held on the driver, such as fitted statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_row_ids(rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Select the ``keep`` columns (all by default) and ``ROW_ID``, generating it if missing.

    Generated ids are materialized because a retried task could assign different values.
    """
    if ROW_ID in rows.columns:
        return rows.select(*keep, ROW_ID) if keep else rows
    return materialize(
        rows.select(*(keep or ["*"]), monotonically_increasing_id().alias(ROW_ID))
    )


def _find_string_id_columns(raw_df: DataFrame) -> set[str]:
    """Return the id columns with a value that is not a canonical integer, e.g. 'VH-1' or '007'."""
    names = [name for name in ID_COLUMNS if name in raw_df.columns]
    checks = [
        f"any(string(try_cast({name} AS bigint)) IS DISTINCT FROM {name})"
        for name in names
    ]
    return set(compress(names, raw_df.selectExpr(*checks).first())) if names else set()


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    source_types = {field.name: field.dataType for field in rows.schema}
    return rows.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in schema
            if source_types.get(field.name, field.dataType) != field.dataType
        }
    )


def _with_row_id(scan: DataFrame) -> DataFrame:
    return scan.withColumn(
        ROW_ID, xxhash64("_metadata.file_path", "_metadata.row_index")
    )
