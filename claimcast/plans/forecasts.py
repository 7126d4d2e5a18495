"""Jobs that build, test, forecast and backtest the monthly time series."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from claimcast.forecasting import ensemble, exposure
from claimcast.forecasting.autoregressive import forecast_autoregressive, search_orders
from claimcast.forecasting.demand import forecast_demand
from claimcast.forecasting.fleet import forecast_from_fleet
from claimcast.forecasting.panel import panel_to_series, build_monthly_panel
from claimcast.forecasting.stationarity import check_stationarity
from claimcast.forecasting.trend import decompose, forecast_trend
from claimcast.operators.channels import get_fleet_claims
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_claim_sources, read_table
from claimcast.sources.workspace import materialize, resolve_output_folder


def _load_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_to_series(build_monthly_panel(read_table(spark, data_dir, "claims")))


def monthly_cost_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each variant's monthly warranty cost, filling missing months with zero."""
    panel = build_monthly_panel(read_table(spark, data_dir, "claims"))
    return write_table(
        panel, f"{resolve_output_folder(spark, output_dir)}/monthly_costs"
    )


def cost_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each variant's monthly cost."""
    return check_stationarity(_load_cost_series(spark, data_dir))


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each variant's cost from its trend and yearly seasonality."""
    return forecast_trend(_load_cost_series(spark, data_dir), ["model_variant"])


def cost_trend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each variant's historical and forecast monthly cost into trend and seasonality."""
    return decompose(materialize(_load_cost_series(spark, data_dir)), ["model_variant"])


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each variant's cost with its best-fitting seasonal ARIMA model."""
    return forecast_autoregressive(
        _load_cost_series(spark, data_dir), ["model_variant"]
    )


def forecast_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variant's selected ARIMA orders, or null if the series is too short to fit."""
    order_cols = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")
    return search_orders(
        _load_cost_series(spark, data_dir), ["model_variant"]
    ).selectExpr(
        "model_variant",
        "n_months",
        *(f"IF(d IS NOT NULL, {name}, NULL) AS {name}" for name in order_cols),
        "aicc",
        "IF(d IS NOT NULL, error[0], NULL) AS residual_std",
        "IF(d IS NOT NULL, candidates, 0) AS candidates",
    )


def forecast_ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's two base forecasts with their 60/40 weighted ensemble."""
    return ensemble.compare_members(materialize(_load_cost_series(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each variant's ensemble forecast error on a holdout of its most recent months."""
    return ensemble.backtest(materialize(_load_cost_series(spark, data_dir)))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ensemble from twelve rolling monthly origins to measure error by horizon."""
    return ensemble.rolling_backtest(materialize(_load_cost_series(spark, data_dir)))


def forecast_with_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each variant's cost from the number of its vehicles under warranty."""
    return forecast_from_fleet(
        _load_cost_series(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def component_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's claims per zone and component for spare parts allocation."""
    return forecast_demand(read_table(spark, data_dir, "claims"))


def first_claim_survival(
    spark: SparkSession, data_dir: str, observed_from: datetime.date | None = None
) -> DataFrame:
    """Estimate each variant's survival curve for warranty months until a vehicle's first claim."""
    claims = get_fleet_claims(*read_claim_sources(spark, data_dir))
    return exposure.survival_curves(
        claims, read_table(spark, data_dir, "vehicles"), observed_from
    )


def warranty_reserve_estimate(
    spark: SparkSession, data_dir: str, observed_from: datetime.date | None = None
) -> DataFrame:
    """Estimate the remaining cost of each variant's active warranties through expiry."""
    claims = get_fleet_claims(*read_claim_sources(spark, data_dir))
    return exposure.estimate_reserve(
        claims, read_table(spark, data_dir, "vehicles"), observed_from
    )
