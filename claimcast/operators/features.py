"""Row-level feature engineering and selection of numeric and categorical model features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from claimcast.functions.dates import DAYS_PER_MONTH, month_start
from claimcast.functions.numbers import finite_or_null
from claimcast.sources.schemas import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    NAME_COLUMNS,
    require_columns,
)

TARGET = "target_claim_next_3m"

# Maps each ratio to (numerator, denominator, denominator multiplier).
RATIOS = {
    "parts_to_labour_ratio": ("parts_cost_inr", "labour_cost_inr", 1),
    "cost_per_km": ("total_claim_cost_inr", "odometer_at_failure_km", 1),
    "avg_daily_usage_ratio": (
        "odometer_at_failure_km",
        "months_in_service",
        DAYS_PER_MONTH,
    ),
    "service_coverage_ratio": ("months_in_service", "warranty_coverage_months", 1),
}

# Cyclical (sine, cosine) encoding in 90-degree steps, so winter wraps around to match spring.
SEASON_ENCODING = {
    "spring": (0, 1),
    "summer": (1, 0),
    "monsoon": (0, -1),
    "autumn": (-1, 0),
    "winter": (0, 1),
}
SEASON_TERMS = ("season_sin", "season_cos")

DERIVED_COLUMNS = (*RATIOS, "claim_month", *SEASON_TERMS)
DERIVATION_INPUTS = (
    "claim_date",
    "season",
    *dict.fromkeys(name for ratio in RATIOS.values() for name in ratio[:2]),
)

# Identifiers, dates, the label and its source column are never used as features.
_NON_FEATURE_COLUMNS = {
    *ID_COLUMNS,
    *NAME_COLUMNS,
    *DATE_COLUMNS,
    "claim_month",
    "next_claim_date",
    "label",
    TARGET,
}


def derive_features(claims: DataFrame) -> DataFrame:
    """Add the four ratios, the claim month and the season encoding to typed claims.

    Ratios are computed from the raw measures, so a finite value divided by infinity is 0. NaN and
    infinite values are replaced with null in the result.
    """
    require_columns(claims.columns, DERIVATION_INPUTS, "the claim table")
    features = {
        name: finite_or_null(expr(f"try_divide({numerator}, {denominator} * {factor})"))
        for name, (numerator, denominator, factor) in RATIOS.items()
    }
    features["claim_month"] = month_start("claim_date")
    for index, name in enumerate(SEASON_TERMS):
        cases = (
            f"WHEN '{season}' THEN {encoding[index]}D"
            for season, encoding in SEASON_ENCODING.items()
        )
        features[name] = expr(f"CASE lower(season) {' '.join(cases)} END")
    measures = {
        name: finite_or_null(name) for name in MEASURE_COLUMNS if name in claims.columns
    }
    return claims.withColumns(features).withColumns(measures)


@dataclass(frozen=True)
class FeatureRoles:
    """The model's numeric and categorical feature columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, exclude: Iterable[str] = ()) -> FeatureRoles:
        """Infer roles from column names and types, so extra columns in a sheet are included.

        Columns with a leading underscore are internal and are skipped.
        """
        excluded = _NON_FEATURE_COLUMNS.union(exclude)
        numeric, categorical = [], []
        for field in schema:
            if field.name in excluded or field.name.startswith("_"):
                continue
            if field.name in CATEGORY_COLUMNS or isinstance(field.dataType, StringType):
                categorical.append(field.name)
            elif isinstance(field.dataType, (NumericType, BooleanType)):
                numeric.append(field.name)
        return cls(tuple(numeric), tuple(categorical))

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns, numeric ones first."""
        return self.numeric + self.categorical
