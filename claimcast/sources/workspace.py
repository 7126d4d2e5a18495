"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from claimcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staging path of each DataFrame returned by ``materialize``. Only these paths are ever released.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_TABLES: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark applies the setting automatically only if it was set at application startup.
        if (
            current_dir is None
            or f"{posixpath.normpath(urlparse(configured_dir).path)}/"
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimcast-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or make_unique_path(spark, "output")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a staging table and read it back using ``spark`` or the original session.

    Unlike a cache, the table survives executor loss, and later reads get column pruning, cheap
    counts and accurate size statistics for choosing between broadcast and shuffle joins. Each table
    has its own folder, which is deleted by ``release`` or when the application exits.
    """
    spark = spark or rows.sparkSession
    staging_path = make_unique_path(spark, "stage")
    rows.write.parquet(staging_path, mode="errorifexists")
    files.remove_at_exit(spark, staging_path)
    materialized_df = spark.read.schema(rows.schema).parquet(staging_path)
    _MATERIALIZED_PATHS[materialized_df] = staging_path
    if (scratch_tables := _SCRATCH_TABLES.get()) is not None:
        scratch_tables.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete staging tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, including those derived from a staging table.
    """
    for df in dfs:
        if staging_path := _MATERIALIZED_PATHS.pop(df, None):
            files.remove(df.sparkSession, staging_path)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release the staging table when the block exits."""
    materialized_df = materialize(rows, spark)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def scratch() -> Iterator[list[DataFrame]]:
    """Track the tables this thread materializes within the block and release them on exit.

    Intended for work that ends in a write. To retain a table, remove it from the yielded list.
    """
    scratch_tables: list[DataFrame] = []
    token = _SCRATCH_TABLES.set(scratch_tables)
    try:
        yield scratch_tables
    finally:
        _SCRATCH_TABLES.reset(token)
        release(*scratch_tables)
