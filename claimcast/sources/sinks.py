"""Output writers. All use overwrite mode, so a rerun never appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, preserving the column order."""
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a folder of CSV files with headers. Sorted input stays sorted in file name order."""
    df.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(
        path, mode="overwrite"
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write each row as one JSON document, including null fields."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
