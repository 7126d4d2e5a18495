"""Forecast tests using series with known future values, brute-force checks and holdout accuracy."""

import datetime
import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from claimcast.plans import forecasts
from claimcast.sources.schemas import COST
from tests.support import run_sql, write_tables

SEASONAL_PATTERN = np.array([0, 30, 80, 20, -40, -90, -60, 10, 120, 40, -50, -60.0])
NOISE = np.random.default_rng(4).normal(size=400)
MONTHS = np.arange(72)
SINE_WAVE = 100 * np.sin(np.arange(12) * np.pi / 6)
KNOTS = (12, 25, 36)


def make_piecewise_trend(knot):
    return 1000 + 20.0 * MONTHS - 45 * np.maximum(MONTHS - knot, 0)


SERIES = {
    "one month": np.array([70.0]),
    "three months": np.array([5.0, 90.0, -7.0]),
    "four months": np.array([5.0, 90.0, 0.0, 12.0]),
    "seven months": 100 + 10 * NOISE[:7],
    "constant": np.full(30, 1234.5),
    "zero": np.zeros(26),
    "line": 500 + 12.5 * MONTHS[:24],
    "falling line": 100 - 7.0 * MONTHS[:40],
    "line and season": 1000 + 8 * MONTHS[:48] + np.resize(SEASONAL_PATTERN, 48),
    "noisy": 900 + 3 * MONTHS + np.resize(SEASONAL_PATTERN, 72) + 25 * NOISE[:72],
    "noisy doubled": 2
    * (900 + 3 * MONTHS + np.resize(SEASONAL_PATTERN, 72) + 25 * NOISE[:72]),
    "two spikes": np.array([1e9, *[0.0] * 35, 3.0]),
    **{
        f"young {n}": 1000 + np.resize(np.roll(SINE_WAVE, n), 18 + n % 6)
        for n in range(12)
    },
    **{
        f"bent at {knot}": make_piecewise_trend(knot)[:48]
        + np.resize(SEASONAL_PATTERN, 48)
        for knot in KNOTS
    },
}


def month(offset):
    """Return the first day of the month `offset` months after January 2019."""
    return datetime.datetime(2019 + offset // 12, offset % 12 + 1, 1)


def build_claims_from_series(series):
    points = [
        (variant, *point)
        for variant, costs in series.items()
        for point in enumerate(costs)
    ]
    return [
        {
            "claim_id": claim_id,
            "model_variant": variant,
            "claim_date": month(offset),
            COST: cost,
        }
        for claim_id, (variant, offset, cost) in enumerate(points)
    ]


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("series"), claims=build_claims_from_series(SERIES)
    )


def group_forecast_paths(rows):
    """Map each (variant, model) to its forecast, lower 80, upper 80, lower 95 and upper 95."""
    paths = defaultdict(list)
    for row in sorted(rows):
        paths[row.model_variant, row.model].append(row[4:])
    return {key: np.array(path).T for key, path in paths.items()}


@pytest.fixture(scope="module")
def paths(spark, series_dir):
    return group_forecast_paths(
        forecasts.forecast_ensemble_blend(spark, series_dir).collect()
    )


def assert_valid_forecasts(paths):
    for (variant, model), path in paths.items():
        forecast, lower_80, upper_80, lower_95, upper_95 = path
        tolerance = 1e-9 * np.abs(path).max()
        assert path.shape == (5, 12) and np.isfinite(path).all()
        assert (
            np.diff([lower_95, lower_80, forecast, upper_80, upper_95], axis=0) >= 0
        ).all()
        np.testing.assert_allclose((lower_95 + upper_95) / 2, forecast, atol=tolerance)
        width = upper_95 - lower_95
        np.testing.assert_allclose(
            upper_80 - lower_80, width * 1.2816 / 1.96, atol=tolerance
        )
        if model == "autoregressive":
            assert (np.diff(width) >= -tolerance).all()
        if model == "ensemble":
            blend = (
                0.6 * paths[variant, "trend"] + 0.4 * paths[variant, "autoregressive"]
            )
            np.testing.assert_allclose(path, blend)


def test_intervals_are_nested_and_ensemble_is_weighted_60_40(spark, paths, awkward_dir):
    assert len(paths) == 3 * len(SERIES)
    assert_valid_forecasts(paths)
    assert_valid_forecasts(
        group_forecast_paths(
            forecasts.forecast_ensemble_blend(spark, awkward_dir).collect()
        )
    )


def test_ensemble_members_match_standalone_forecasts(spark, series_dir, paths):
    jobs = {
        "trend": forecasts.trend_seasonal_forecast,
        "autoregressive": forecasts.autoregressive_forecast,
    }
    for model, job in jobs.items():
        for variant, step, forecast_month, *values in job(spark, series_dir).collect():
            assert forecast_month == month(len(SERIES[variant]) - 1 + step).date()
            assert values == pytest.approx(paths[variant, model][:, step - 1], abs=1e-4)


@pytest.mark.parametrize("model", ["trend", "autoregressive"])
def test_forecasts_match_known_future_values(paths, model):
    for name in ("one month", "three months", "constant", "zero"):
        np.testing.assert_array_equal(paths[name, model], SERIES[name][-1])
    assert np.ptp(paths["line", "autoregressive"], axis=0).max() == 0
    np.testing.assert_allclose(paths["line", model][0], 500 + 12.5 * MONTHS[24:36])
    np.testing.assert_allclose(
        paths["falling line", model][0], 100 - 7.0 * MONTHS[40:52]
    )
    seasonal_future = 1000 + 8 * MONTHS[48:60] + SEASONAL_PATTERN
    np.testing.assert_allclose(paths["line and season", model][0], seasonal_future)
    np.testing.assert_allclose(
        paths["noisy doubled", model], 2 * paths["noisy", model], rtol=1e-6
    )


def test_trend_matches_exponentially_weighted_least_squares(paths):
    design = np.column_stack([np.arange(84), np.eye(12)[np.arange(84) % 12]])
    sqrt_weights = np.sqrt(0.5 ** ((71 - MONTHS) / 24))
    coefs = np.linalg.lstsq(
        design[:72] * sqrt_weights[:, None], SERIES["noisy"] * sqrt_weights
    )[0]
    np.testing.assert_allclose(paths["noisy", "trend"][0], design[72:] @ coefs)


@pytest.fixture(scope="module")
def parts(spark, series_dir):
    """Map each variant to the cost, trend, yearly and remainder series of its decomposition."""
    rows_by_variant = defaultdict(list)
    for row in sorted(forecasts.cost_trend_decomposition(spark, series_dir).collect()):
        rows_by_variant[row.model_variant].append(row[2:])
    return {
        variant: np.array(rows, float).T for variant, rows in rows_by_variant.items()
    }


def test_decomposition_components_sum_to_costs_and_forecast(parts, paths):
    for variant, costs in SERIES.items():
        cost, trend, yearly, remainder = parts[variant]
        assert_close = partial(
            np.testing.assert_allclose, atol=1e-9 * np.abs(costs).max()
        )
        assert_close(cost, [*costs, *[math.nan] * 12])
        assert_close(trend + yearly + remainder, cost)
        assert_close((trend + yearly)[-12:], paths[variant, "trend"][0])
        assert_close(yearly[12:], yearly[:-12])
        assert_close(yearly[:12].sum(), 0)
        if len(costs) < 4 or np.ptp(costs) == 0:
            assert_close(trend[:-12], costs)


@pytest.mark.parametrize("knot", KNOTS)
def test_piecewise_trend_is_separated_from_seasonality_and_extrapolated(parts, knot):
    _, trend, yearly, _ = parts[f"bent at {knot}"]
    np.testing.assert_allclose(trend, make_piecewise_trend(knot)[:60], atol=1e-6)
    np.testing.assert_allclose(yearly[:12], SEASONAL_PATTERN, atol=1e-6)


def test_yearly_seasonality_is_shrunk_for_short_series(parts):
    for shift in range(12):
        yearly = parts[f"young {shift}"][2][:12]
        assert np.corrcoef(yearly, np.roll(SINE_WAVE, shift))[0, 1] > 0.95
        assert np.ptp(SINE_WAVE) / 2 < np.ptp(yearly) < np.ptp(SINE_WAVE)


def test_order_search_selects_differencing_for_trend_and_seasonality(spark, series_dir):
    orders = {
        row[0]: row
        for row in forecasts.forecast_order_search(spark, series_dir).collect()
    }
    assert orders.keys() == SERIES.keys()
    assert (orders["line"].d, orders["line"].seasonal_d) == (1, 0)
    assert (orders["constant"].p, orders["constant"].d, orders["constant"].q) == (
        0,
        0,
        0,
    )
    assert (orders["noisy"].seasonal_d, orders["noisy"].candidates) == (1, 36)
    assert (orders["seven months"].seasonal_p, orders["seven months"].candidates) == (
        0,
        9,
    )
    assert orders["three months"].p is None


def reference_dickey_fuller(values):
    diffs = np.diff(values)

    def regress(lags, start):
        times = range(start, len(diffs))
        design = np.array([[1, values[t], *diffs[t - lags : t]] for t in times])
        coefs, (rss,), *_ = np.linalg.lstsq(design, diffs[start:])
        variance = (
            rss / (len(times) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return len(times) * math.log(rss) + 2 * lags, coefs[1] / math.sqrt(variance)

    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    lags = min(range(max_lags + 1), key=lambda lags: regress(lags, max_lags)[0])
    return lags, regress(lags, lags)[1]


def test_stationarity_is_undefined_for_short_and_perfectly_regular_series(
    spark, series_dir
):
    rows = forecasts.cost_stationarity_test(spark, series_dir).collect()
    assert {row[0]: row.n_months for row in rows} == {
        k: len(v) for k, v in SERIES.items()
    }
    tested = {row[0] for row in rows if row[2:] != (None,) * 3}
    # Four years of data allow at most ten lags, one too few to fit yearly seasonality exactly.
    assert tested == {
        "noisy",
        "noisy doubled",
        "line and season",
        *(f"bent at {n}" for n in KNOTS),
    }


def test_backtests_hold_out_the_last_months(spark, series_dir):
    rows = {
        row[0]: row for row in forecasts.forecast_backtest(spark, series_dir).collect()
    }
    assert rows["four months"][1:] == (4, 1, *[None] * 6)
    assert rows["seven months"].actuals == [SERIES["seven months"][-1]]
    assert (rows["zero"].mae, rows["zero"].mape) == (0, None)
    actuals = SERIES["noisy"][-3:]
    errors = np.abs(actuals - rows["noisy"].forecasts)
    naive_mae = np.abs(actuals - SERIES["noisy"][-4]).mean()
    expected = (
        (errors**2).mean() ** 0.5,
        errors.mean(),
        100 * (errors / actuals).mean(),
        naive_mae,
    )
    assert rows["noisy"][5:] == pytest.approx(expected)


def test_rolling_origin_backtest_does_not_leak_future_data(spark, tmp_path):
    costs = SERIES["noisy"][:30]
    series = {
        "a": costs,
        "b": [*costs[:-3], 1.0, 2.0, 3.0],
        "nine": costs[:9],
        "eight": costs[:8],
    }
    results = defaultdict(list)
    input_dir = write_tables(tmp_path, claims=build_claims_from_series(series))
    for row in sorted(forecasts.rolling_origin_backtest(spark, input_dir).collect()):
        results[row.model_variant].append(row)
    assert {name: len(rows) for name, rows in results.items()} == {
        "a": 36,
        "b": 36,
        "nine": 3,
    }
    assert [row[1:4] for row in results["b"][-3:]] == [
        (month(26).date(), n, n) for n in (1, 2, 3)
    ]
    np.testing.assert_allclose(*([row[4:] for row in results[name]] for name in "ab"))


def test_cost_proportional_to_fleet_size_is_forecast_from_covered_vehicles(
    spark, tmp_path
):
    warranties = [
        (month(n // 2) + datetime.timedelta(n % 3), month(n // 2 + 20))
        for n in range(70)
    ]
    fleet_sizes = [
        sum(start <= month(n) <= end for start, end in warranties) for n in range(42)
    ]
    vehicles = [
        {
            "vehicle_id": n,
            "model_variant": "a",
            "warranty_start_date": s,
            "warranty_end_date": e,
        }
        for n, (s, e) in enumerate(
            [*warranties, (None, month(50)), (month(9), month(2))]
        )
    ]
    claims = build_claims_from_series(
        {"a": [250.0 * count for count in fleet_sizes[:30]], "no fleet": [80.0] * 5}
    )
    input_dir = write_tables(tmp_path, claims=claims, vehicles=vehicles)
    rows = sorted(forecasts.forecast_with_fleet_size(spark, input_dir).collect())
    assert [row.covered_vehicles for row in rows] == fleet_sizes[30:] + [0] * 12
    expected = [250 * count for count in fleet_sizes[30:]] + [80] * 12
    assert [row.forecasted_cost for row in rows] == pytest.approx(expected)


def test_steady_demand_persists_and_discontinued_demand_decays(spark, tmp_path):
    events = [("steady", n) for n in range(30) for _ in range(4)] + [
        ("ended", 0),
        ("ended", 1),
    ]
    claims = [
        {
            "claim_id": claim_id,
            "zone": "z",
            "component_id": component,
            "claim_date": month(offset),
        }
        for claim_id, (component, offset) in enumerate(events)
    ]
    input_dir = write_tables(tmp_path, claims=claims * 2)
    rows = sorted(forecasts.component_demand_forecast(spark, input_dir).collect())
    assert [row.month for row in rows] == [month(n).date() for n in (30, 31, 32)] * 2
    assert [row.last_12m_claims for row in rows] == [0] * 3 + [48] * 3
    assert [row.forecast_claims for row in rows] == pytest.approx(
        [0] * 3 + [4] * 3, abs=0.05
    )
    assert all(0 <= row.forecast_claims <= row.upper_95 for row in rows)


def test_demand_forecast_is_close_to_same_quarter_of_prior_year(spark, large_dir):
    query = """
        SELECT DISTINCT claim_id FROM claims WHERE zone NOTNULL AND component_id NOTNULL
        AND year(claim_date) = 2025 AND quarter(claim_date) = 1"""
    demand = forecasts.component_demand_forecast(spark, large_dir).collect()
    forecast_total = sum(row.forecast_claims for row in demand)
    assert 0.75 < forecast_total / len(run_sql(query, large_dir)) < 1.5
