"""Sharded training data, cached on the executors between passes.

Training reads the same rows hundreds of times, so they are binned once and cached as NumPy
arrays. This is the one place where the library uses an RDD, as MLlib's own trainers do: a
DataFrame would have to be planned and converted again on every pass.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from claimcast.operators.splits import DRAW
from claimcast.risk.bins import Bins, code_type
from claimcast.risk.bundles import bundle
from claimcast.risk.preprocessing import VECTOR_COLUMNS
from claimcast.risk.trees import Histogram, add_histograms
from claimcast.sources.workspace import get_shared_folder

# Below the minimum, aggregating a shard takes less time than the Spark job that merges the results.
# At the maximum, a shard of claims holds about 80 MB.
MIN_SHARD_ROWS_SETTING = "spark.claimcast.minShardRows"
MIN_SHARD_ROWS = 500_000
MAX_SHARD_ROWS = 2_000_000

# Shards are already pickled. A serialized cache would copy and decompress them on every pass.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Tasks read a shard block by block, so each block is aggregated while still in the CPU cache.
ROWS_PER_BLOCK = 2**16

# Binned rows are shuffled in small chunks to limit the size of each Arrow batch of chunks.
ROWS_PER_CHUNK = 16

MERGE_FAN_IN = 128
UPDATES_PER_CHECKPOINT = 10

# Arrays for a range of rows: the feature bundles' ``cells``, ``label``, ``fold`` and ``draw`` where
# needed, and ``margins`` by model index. A plain dict can be unpickled on executors that do not
# have this package installed.
Block = dict
_ROW_METADATA_DTYPES = {"label": bool, "fold": np.int16, "draw": np.uint64}

# A task's ``models``, its single-use ``blocks`` iterator, and their ``layout``. The layout covers
# only the bins present in the shard, which keeps histograms small regardless of cardinality.
Shard = dict


def plan_tasks(
    row_count: int, models: int, cores: int, min_rows: int
) -> tuple[int, int]:
    """Return the number of shards and the number of replicas to divide the models among."""
    shards = max(
        min(cores // models, row_count // min_rows),
        math.ceil(row_count / MAX_SHARD_ROWS),
    )
    replicas = min(models, max(cores // shards, 1))
    if shards > 1:
        # A pass only finishes with its last wave of tasks, so that wave should use all cores too.
        aligned_shards = math.ceil(shards * replicas / cores) * cores // replicas
        shards = max(shards, min(aligned_shards, row_count // min_rows))
    return shards, replicas


class TrainingShards:
    """Cached binned rows with each model's current margins.

    Rows are randomly assigned to shards of bounded size, which avoids key skew. When there are
    fewer shards than cores, each shard is replicated and the models are divided among the replicas.
    """

    def __init__(
        self,
        df: DataFrame,
        row_count: int,
        bins: Bins,
        models: int,
        metadata_fields: Sequence[str],
        core_fraction: float = 1.0,
    ) -> None:
        spark = df.sparkSession
        get_shared_folder(spark)
        cores = max(math.ceil(spark.sparkContext.defaultParallelism * core_fraction), 1)
        min_rows = int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(MIN_SHARD_ROWS)))
        self.count, self._teams = plan_tasks(row_count, models, cores, min_rows)
        self.rdd = self._pack(df, bins, models, metadata_fields).persist(STORAGE_LEVEL)
        self._superseded: list[RDD] = []
        self._updates = 0

    def each(self, func: Callable[[Shard], Iterable]) -> RDD:
        """Apply ``func`` to every shard and return an RDD of the flattened results."""

        def process_partition(records: Iterable[dict]) -> Iterator:
            for shard in _load_shard(records):
                yield from func(shard)

        return self.rdd.mapPartitions(process_partition)

    def update(self, transform: Callable[[Shard], Iterable[Block]]) -> None:
        """Replace all blocks. Periodic checkpoints limit recomputation after executor loss."""

        def update_shard(shard: Shard) -> Iterator[dict]:
            yield {name: shard[name] for name in ("models", "layout")}
            yield from transform(shard)

        self._superseded.append(self.rdd)
        self.rdd = self.each(update_shard).persist(STORAGE_LEVEL)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self.rdd.checkpoint()

    def add_up(
        self,
        aggregate: Callable[[Shard], Iterable[tuple[Hashable, Histogram]]],
        key_count: int,
    ) -> RDD:
        """Sum the shards' histograms by key, using a tree reduction with bounded fan-in."""
        parts = self.count
        replicas = self._teams
        tasks = self.count * self._teams

        def key_by_shard(
            index: int, records: Iterable[dict]
        ) -> Iterator[tuple[tuple, Histogram]]:
            for shard in _load_shard(records):
                yield from (
                    ((key, index // replicas), hist) for key, hist in aggregate(shard)
                )

        keyed = self.rdd.mapPartitionsWithIndex(key_by_shard)
        while parts > 1:
            parts = math.ceil(parts / MERGE_FAN_IN)
            keyed = keyed.map(_rekey_for_merge).reduceByKey(
                add_histograms, min(parts * key_count, tasks)
            )
        return keyed.map(lambda pair: (pair[0][0], pair[1]))

    def release_superseded(self) -> None:
        """Unpersist superseded RDDs. Call this once a pass has materialized the latest update."""
        while self._superseded:
            self._superseded.pop().unpersist()

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        self._superseded.append(self.rdd)
        self.release_superseded()

    def _pack(
        self, df: DataFrame, bins: Bins, models: int, fields: Sequence[str]
    ) -> RDD:
        shard_count, replicas = self.count, self._teams
        row_dtype = np.dtype(
            [
                ("codes", code_type(bins.count), (bins.column_count,)),
                *((name, _ROW_METADATA_DTYPES[name]) for name in fields),
            ]
        )

        def bin_and_assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                binned = np.empty(len(batch), row_dtype)
                binned["codes"] = bins.encode(
                    *(batch[name] for name in VECTOR_COLUMNS)
                ).T
                for name in fields:
                    binned[name] = batch[name].to_numpy()
                yield _serialize_row_chunks(
                    binned, batch["draw"].to_numpy() % shard_count
                )

        def assemble_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codes, metadata = [], []
            for batch in filter(len, batches):
                binned = np.frombuffer(b"".join(batch["parcel"].to_pylist()), row_dtype)
                codes.append(binned["codes"].T.copy())
                metadata.append({name: binned[name].copy() for name in fields})
                replica = batch["team"][0].as_py()
            if metadata:
                codes = np.hstack(codes)
                metadata = {
                    name: np.concatenate([part[name] for part in metadata])
                    for name in fields
                }
                for record in _build_shard_records(
                    codes, metadata, bins, range(replica, models, replicas)
                ):
                    yield pa.record_batch({"piece": [pickle.dumps(record)]})

        fold = col("fold") if "fold" in df.columns else lit(0).alias("fold")
        return (
            df.select(*VECTOR_COLUMNS, "label", fold, col(DRAW).alias("draw"))
            .mapInArrow(bin_and_assign_shards, "shard int, parcel binary")
            .withColumn("team", explode(sequence(lit(0), lit(replicas - 1))))
            .repartitionById(
                shard_count * replicas, col("shard") * replicas + col("team")
            )
            .mapInArrow(assemble_shard, "piece binary")
            .rdd.map(lambda row: pickle.loads(row.piece))
        )


def _serialize_row_chunks(binned: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize rows into small binary chunks, each tagged with its destination shard."""
    order = shard_ids.argsort(kind="stable")
    shard_ids = shard_ids[order].astype(np.int32)
    row_bytes = binned.take(order).tobytes()
    shard_boundaries = np.flatnonzero(np.diff(shard_ids)) + 1
    starts = np.union1d(np.arange(0, len(shard_ids), ROWS_PER_CHUNK), shard_boundaries)
    byte_offsets = [*(starts * binned.itemsize).tolist(), len(row_bytes)]
    chunks = [row_bytes[start:stop] for start, stop in pairwise(byte_offsets)]
    return pa.record_batch({"shard": shard_ids[starts], "parcel": chunks})


def _build_shard_records(
    codes: np.ndarray,
    metadata: dict[str, np.ndarray],
    bins: Bins,
    models: Sequence[int],
) -> Iterator[dict]:
    """Yield the records cached for a shard: a shared header, followed by the blocks."""
    cells, layout = bundle(codes, bins.first_level)
    yield {"models": models, "layout": layout}
    for start in range(0, cells.shape[1], ROWS_PER_BLOCK):
        rows = slice(start, start + ROWS_PER_BLOCK)
        block = {
            name: arr[..., rows].copy()
            for name, arr in {"cells": cells, **metadata}.items()
        }
        yield {
            **block,
            "margins": {n: np.zeros(len(block["label"]), np.float32) for n in models},
        }


def _load_shard(records: Iterable[dict]) -> Iterator[Shard]:
    """Yield the partition's shard, or nothing if the partition is empty."""
    records = iter(records)
    if header := next(records, None):
        yield {**header, "blocks": records}


def _rekey_for_merge(pair: tuple[tuple, Histogram]) -> tuple[tuple, Histogram]:
    (key, part), hist = pair
    return (key, part // MERGE_FAN_IN), hist
