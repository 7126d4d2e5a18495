"""Streaming file sources and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from claimcast.sources import files
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.schemas import TABLES
from claimcast.sources.tables import get_table_path
from claimcast.sources.workspace import materialize, scratch

BATCH_BYTES_SETTING = "spark.claimcast.streamBatchBytes"
BATCH_BYTES_PER_CORE = 256 * 2**20


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema, in micro-batches sized to the cluster."""
    files.find_first_existing_path(spark, [get_table_path(data_dir, name)])
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLES[name]).options(
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(batch_bytes)),
        # By default, Spark ignores new files timestamped over a week before the latest file.
        maxFileAge="36500d",
    )
    # Use a glob pattern so that the path can be either a folder or a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so duplicates are first removed per input
    partition and then globally. This prevents a record redelivered in bulk from overloading a
    single state partition.
    """
    partition_deduped_df = stream_df.withColumn(
        "_split", spark_partition_id()
    ).dropDuplicates([key, "_split"])
    return partition_deduped_df.drop("_split").dropDuplicates([key])


def append_to_table(stream_df: DataFrame, path: str) -> DataFrame:
    """Append all available data to a Parquet table and return the table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{path}/rows"), path
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(f"{path}/rows")


def merge_into_table(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch, applying ``transform`` first if given, and return the table."""
    spark = stream_df.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version:
            # A replayed batch is already committed, but must still run for Spark to save its state.
            batch_df.write.format("noop").mode("overwrite").save()
        elif transform is None:
            table.upsert(batch_df, batch_id, more_follow=True)
        else:
            # Materialize the batch so it can be read repeatedly and with adaptive query execution.
            with scratch():
                table.upsert(transform(materialize(batch_df, spark)), batch_id)

    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
    )
    table.compact()
    return table.read()


def _run_available_now(writer: DataStreamWriter, path: str) -> None:
    checkpointed_writer = writer.option("checkpointLocation", f"{path}/checkpoint")
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
