"""Value counts for many numeric columns without exploding each value into a Spark row.

Tasks bin and pre-aggregate rows in chunks. Spark then sums the partial counts by column and bin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger chunks reduce the number of partial counts each task emits.
CHUNK_BYTES = 16 * 2**20


def count_cells(
    df: DataFrame, bin_fn: Callable[[pa.Table], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the row count (``cell_rows``) for each ``column_index`` and bin (``cell``).

    ``bin_fn`` takes a chunk of rows and yields one array of bins per column. NaN is its own bin.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            for index, binned_values in enumerate(bin_fn(chunk)):
                bins, counts = np.unique(binned_values, return_counts=True)
                indices = np.full(len(bins), index, np.int32)
                yield pa.record_batch(
                    {
                        "column_index": indices,
                        "cell": bins.astype(np.float64),
                        "cell_rows": counts,
                    }
                )

    counts = df.mapInArrow(
        count_partition, "column_index int, cell double, cell_rows bigint"
    )
    return counts.groupBy("column_index", "cell").agg(
        F.sum("cell_rows").alias("cell_rows")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
