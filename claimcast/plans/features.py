"""Feature engineering and preprocessing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.operators.features import (
    DERIVATION_INPUTS,
    DERIVED_COLUMNS,
    TARGET,
    FeatureRoles,
    derive_features,
)
from claimcast.operators.history import HISTORY_COLUMNS, label_rows
from claimcast.operators.sheet import type_sheet
from claimcast.operators.sketches import estimate_clip_bounds
from claimcast.risk.drift import measure_drift
from claimcast.risk.levels import LevelEncoder, fit_levels
from claimcast.risk.preprocessing import (
    NUMERIC_VALUES,
    ClaimPreprocessor,
    ClaimPreprocessorModel,
    active_slots,
)
from claimcast.risk.scaling import fit_statistics, statistics_to_dataframe
from claimcast.sources.schemas import CATEGORY_COLUMNS, COST, MEASURE_COLUMNS
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_sheet, read_table
from claimcast.sources.workspace import resolve_output_folder


def _load_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "claims"))


def derived_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each claim's cost and usage ratios, claim month and cyclical season encoding."""
    return _load_derived_features(spark, data_dir).select("claim_id", *DERIVED_COLUMNS)


def numeric_preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each numeric feature's imputation value, clipping bounds, mean and scale."""
    features = _load_derived_features(spark, data_dir)
    statistics = statistics_to_dataframe(
        spark, fit_statistics(features, FeatureRoles.of(features.schema).numeric)
    )
    return write_table(
        statistics, f"{resolve_output_folder(spark, output_dir)}/numeric_statistics"
    )


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, clip and standardise the numeric features of every claim."""
    features = _load_derived_features(spark, data_dir)
    statistics = fit_statistics(features, FeatureRoles.of(features.schema).numeric)
    return features.select(
        "claim_id", *(s.scaled().alias(s.feature) for s in statistics)
    )


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's median and clipping bounds in a single scan."""
    return estimate_clip_bounds(read_table(spark, data_dir, "claims"), MEASURE_COLUMNS)


def category_levels_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each categorical column's levels, feature names and vector indices."""
    features = _load_derived_features(spark, data_dir)
    roles = FeatureRoles.of(features.schema)
    levels = fit_levels(features, roles.categorical, first_slot=len(roles.numeric))
    return write_table(
        levels, f"{resolve_output_folder(spark, output_dir)}/category_levels"
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the sheet using levels fitted on historical claims, ignoring unseen levels."""
    sheet = read_sheet(spark, data_dir, ["claim_id", *CATEGORY_COLUMNS])
    encoder = LevelEncoder(CATEGORY_COLUMNS, category_levels_fit(spark, data_dir))
    return encoder.with_feature_names(sheet).select(
        "claim_id", "active_features", "unseen_cells"
    )


def saved_preprocessor_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on historical claims, save and reload it, then vectorise the sheet."""
    sheet = derive_features(type_sheet(read_sheet(spark, data_dir, ["claim_id"])))
    path = f"{resolve_output_folder(spark, output_dir)}/preprocessor"
    ClaimPreprocessor().fit(_load_derived_features(spark, data_dir)).save(path)
    preprocessor = ClaimPreprocessorModel.load(spark, path)
    return preprocessor.transform(sheet).select(
        "claim_id",
        lit(preprocessor.vector_size()).alias("vector_size"),
        NUMERIC_VALUES,
        active_slots().alias("active_slots"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between historical claims and the sheet to decide when to retrain."""
    history = _load_derived_features(spark, data_dir)
    sheet = type_sheet(
        read_sheet(spark, data_dir, (*CATEGORY_COLUMNS, *MEASURE_COLUMNS))
    )
    return measure_drift(
        history, derive_features(sheet), FeatureRoles.of(history.schema)
    )


def training_dataset_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a labelled training dataset from the raw sheet and save a preprocessor fitted on it."""
    folder = resolve_output_folder(spark, output_dir)
    sheet = read_sheet(
        spark, data_dir, (*HISTORY_COLUMNS, *DERIVATION_INPUTS), row_ids=True
    )
    valid_claims = type_sheet(sheet).dropna(subset=["vehicle_id", "claim_date"])
    labelled = label_rows(valid_claims, tiebreak=[COST]).withColumnRenamed(
        "label", TARGET
    )
    training_data = write_table(derive_features(labelled), f"{folder}/training_rows")
    ClaimPreprocessor().fit(training_data).save(f"{folder}/preprocessor")
    return training_data.select(
        *HISTORY_COLUMNS, "claim_month", COST, "next_claim_date", TARGET
    )
