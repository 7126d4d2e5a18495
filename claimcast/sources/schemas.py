"""Column groups of the claim table and declared schemas for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimcast.sources.errors import MissingColumnsError

# The 40 columns of the merged claim table, grouped by role and in table order.
ID_COLUMNS = ("claim_id", "vehicle_id")
NAME_COLUMNS = ("vin_number", "dealer_name", "supplier_code")
DATE_COLUMNS = (
    "claim_date",
    "failure_date",
    "manufacture_date",
    "sale_date",
    "warranty_start_date",
    "warranty_end_date",
)
CATEGORY_COLUMNS = (
    "component_id",
    "dealer_id",
    "failure_mode",
    "fault_code",
    "repair_type",
    "repeat_claim_flag",
    "season",
    "model_variant",
    "motor_type",
    "state",
    "city",
    "zone",
    "use_case",
    "component_name",
    "subsystem",
    "criticality",
)
MEASURE_COLUMNS = (
    "odometer_at_failure_km",
    "months_in_service",
    "repair_duration_days",
    "parts_cost_inr",
    "labour_cost_inr",
    "total_claim_cost_inr",
    "ambient_temp_celsius",
    "battery_capacity_kwh",
    "avg_daily_km",
    "avg_replacement_cost_inr",
    "expected_life_km",
    "warranty_coverage_months",
    "service_capacity_score",
)
COST = "total_claim_cost_inr"


def _build_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_claim_schema(date_type: DataType, measure_type: DataType) -> StructType:
    return StructType(
        _build_fields(LongType(), *ID_COLUMNS)
        + _build_fields(StringType(), *NAME_COLUMNS)
        + _build_fields(date_type, *DATE_COLUMNS)
        + _build_fields(StringType(), *CATEGORY_COLUMNS)
        + _build_fields(measure_type, *MEASURE_COLUMNS)
    )


CLAIMS = _build_claim_schema(TimestampNTZType(), DoubleType())
CLAIM_SHEET = _build_claim_schema(StringType(), StringType())


def _select_claim_fields(names: Iterable[str]) -> StructType:
    return StructType([CLAIMS[name] for name in names])


VEHICLES = _select_claim_fields(
    (
        "vehicle_id",
        "vin_number",
        "model_variant",
        "motor_type",
        "battery_capacity_kwh",
        "manufacture_date",
        "sale_date",
        "warranty_start_date",
        "warranty_end_date",
        "state",
        "city",
        "zone",
        "use_case",
        "avg_daily_km",
    )
)
COMPONENTS = _select_claim_fields(
    (
        "component_id",
        "component_name",
        "subsystem",
        "criticality",
        "supplier_code",
        "avg_replacement_cost_inr",
        "expected_life_km",
        "warranty_coverage_months",
    )
)
DEALERS = _select_claim_fields(("dealer_id", "dealer_name", "service_capacity_score"))

MASTER_KEYS = {
    "vehicles": "vehicle_id",
    "components": "component_id",
    "dealers": "dealer_id",
}
_LOOKUP_COLUMNS = {*VEHICLES.names, *COMPONENTS.names, *DEALERS.names} - {
    *MASTER_KEYS.values()
}

# Fact columns recorded on the claim, excluding attributes joined from the master tables.
CLAIM_FACT_COLUMNS = tuple(name for name in CLAIMS.names if name not in _LOOKUP_COLUMNS)

CLAIM_FEED = StructType(
    _build_fields(LongType(), "change_id")
    + _build_fields(TimestampNTZType(), "received_at")
    + _build_fields(StringType(), "change_kind")
    + _select_claim_fields(CLAIM_FACT_COLUMNS).fields
    + _build_fields(StringType(), "remarks")
)

BOUND_COLUMNS = ("lower_ci_80", "upper_ci_80", "lower_ci_95", "upper_ci_95")

MODEL_RUNS = StructType(
    _build_fields(LongType(), "run_id")
    + _build_fields(StringType(), "run_scope", "metrics_json")
)
PAST_SCORES = StructType(
    _build_fields(LongType(), "run_id", "vehicle_id")
    + _build_fields(StringType(), "model_variant")
    + _build_fields(TimestampNTZType(), "scored_at")
    + _build_fields(StringType(), "risk_score")
)
PAST_IMPORTANCES = StructType(
    _build_fields(LongType(), "run_id")
    + _build_fields(StringType(), "feature")
    + _build_fields(DoubleType(), "importance")
)
PAST_FORECASTS = StructType(
    _build_fields(LongType(), "run_id")
    + _build_fields(StringType(), "forecast_date", "model_variant", "forecasted_cost")
    + _build_fields(DoubleType(), *BOUND_COLUMNS, "booked_cost")
)
OUTREACH_CONTACTS = StructType(
    _build_fields(LongType(), "contact_id", "run_id", "vehicle_id")
    + _build_fields(StringType(), "dealer_id")
    + _build_fields(TimestampNTZType(), "contacted_at")
    + _build_fields(StringType(), "action")
)

TABLES = {
    "claims": CLAIMS,
    "claim_sheet": CLAIM_SHEET,
    "claim_feed": CLAIM_FEED,
    "vehicles": VEHICLES,
    "components": COMPONENTS,
    "dealers": DEALERS,
    "model_runs": MODEL_RUNS,
    "past_scores": PAST_SCORES,
    "past_importances": PAST_IMPORTANCES,
    "past_forecasts": PAST_FORECASTS,
    "outreach_contacts": OUTREACH_CONTACTS,
}


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    available = set(available)
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
