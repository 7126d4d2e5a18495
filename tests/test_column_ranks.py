"""Tests for exact order statistics over multiple columns. All values are synthetic."""

import numpy as np

from claimcast.operators import value_counts
from claimcast.operators.quantiles import column_values_at_ranks
from claimcast.sources.tables import create_local_dataframe
from tests.support import settings


def test_ranks_are_exact_for_signed_clustered_and_missing_values(spark, monkeypatch):
    rng = np.random.default_rng(3)
    edge_cases = [
        np.nan,
        np.inf,
        -np.inf,
        -0.0,
        0.0,
        5e-324,
        -5e-324,
        -1.7e308,
        1.7e308,
    ]
    columns = {
        "signed": rng.normal(size=2_001),
        "crowded": 1e9 + rng.random(2_001),
        "odd": rng.choice(edge_cases, 2_001),
        "missing": np.full(2_001, np.nan),
    }
    rows = [*np.column_stack(list(columns.values())).tolist(), [None] * len(columns)]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    ranks = {"lowest": "0", "third": "present DIV 3", "highest": "present - 1"}
    monkeypatch.setattr(value_counts, "CHUNK_BYTES", 3_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = column_values_at_ranks(df, list(columns), ranks).collect()
    finite_columns = [
        np.sort(values[np.isfinite(values)]) for values in columns.values()
    ]
    assert sorted(map(tuple, actual)) == [
        (index, 2_002, len(values), values[0], values[len(values) // 3], values[-1])
        for index, values in enumerate(finite_columns[:-1])
    ]
