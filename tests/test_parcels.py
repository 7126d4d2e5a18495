"""Tests for serializing binned rows into per-shard chunks. All rows are synthetic."""

import numpy as np

from claimcast.risk import shards


def test_binned_rows_are_serialized_into_bounded_chunks_per_shard():
    binned = np.zeros(1_000, [("codes", np.uint16, (3,)), ("draw", np.uint64)])
    binned["draw"], binned["codes"] = np.arange(1_000), np.arange(3_000).reshape(-1, 3)
    chunks = shards._serialize_row_chunks(binned, np.arange(1_000) % 7).to_pylist()
    assert len(chunks) <= 1_000 // shards.ROWS_PER_CHUNK + 7
    assert (
        max(len(chunk["parcel"]) for chunk in chunks)
        == shards.ROWS_PER_CHUNK * binned.itemsize
    )
    for shard in range(7):
        payload = b"".join(
            chunk["parcel"] for chunk in chunks if chunk["shard"] == shard
        )
        assert payload == binned[shard::7].tobytes()
