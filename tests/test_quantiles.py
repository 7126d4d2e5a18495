"""Tests that compare exact quantiles and the statistics derived from them against NumPy."""

import math

import numpy as np
import pytest

from claimcast.operators.quantiles import exact_quantiles
from claimcast.risk.scaling import fit_statistics
from claimcast.sources.tables import create_local_dataframe
from tests.support import TINY_BLOCK_SETTINGS, assert_same_rows, settings

QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "p01": 0.01,
    "median": 0.5,
    "p737": 0.737,
    "highest": 1.0,
}


def test_quantiles_per_group(spark):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.lognormal(size=30_001),
        "mostly one value": np.where(
            rng.random(9_000) < 0.7, 4.0, rng.normal(4, 1, 9_000)
        ),
        "two values": np.repeat([1.0, 2.0], 500),
        "four": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([-0.5]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        (name, value)
        for name in ("four", "none")
        for value in (None, math.nan, -math.inf)
    ]
    df = create_local_dataframe(spark, rows, "name string, value double").repartition(7)
    with settings(spark, TINY_BLOCK_SETTINGS):
        actual = exact_quantiles(
            df, ["name"], "value", QUANTILE_PROBABILITIES
        ).collect()
    probs = list(QUANTILE_PROBABILITIES.values())
    expected = [
        (name, *np.quantile(values, probs).tolist()) for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_bounds_are_computed_after_imputation_and_moments_after_clipping(spark):
    rng = np.random.default_rng(6)
    missing_rates = (0.0, 0.3, 0.975, 0.985, 0.999)
    values = rng.lognormal(size=(4_001, len(missing_rates)))
    values[rng.random(values.shape) < missing_rates] = math.nan
    names = [f"x{i}" for i in range(len(missing_rates))]
    df = create_local_dataframe(
        spark, values.tolist(), ", ".join(f"{name} double" for name in names)
    )
    for stats, column in zip(fit_statistics(df, names), values.T, strict=True):
        median = np.nanmedian(column)
        imputed = np.nan_to_num(column, nan=median)
        lower, upper = np.quantile(imputed, [0.01, 0.99])
        clipped = imputed.clip(lower, upper)
        scale = clipped.std() if lower < upper else 1.0
        expected = (np.isnan(column).sum(), median, lower, upper, clipped.mean(), scale)
        assert stats[1:] == pytest.approx(expected, rel=1e-9)
