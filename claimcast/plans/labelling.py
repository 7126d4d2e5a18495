"""Claim history jobs: labelling, dataset splits, repeat detection and latest claim per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimcast.operators import history, splits
from claimcast.operators.features import TARGET
from claimcast.sources.tables import ROW_ID, read_table


def _load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims", row_ids=True)


def _load_labelled_claims(
    spark: SparkSession, data_dir: str, row_key: bool = False
) -> DataFrame:
    claims = _load_claims(spark, data_dir).select(*history.HISTORY_COLUMNS, ROW_ID)
    return history.label_rows(claims, row_key=row_key)


def _split(spark: SparkSession, data_dir: str, test_share: float) -> DataFrame:
    labelled = _load_labelled_claims(spark, data_dir, row_key=True).select(
        "claim_id", "label", *history.ROW_KEY_COLUMNS
    )
    return splits.with_splits(labelled, history.ROW_KEY_COLUMNS, test_share=test_share)


def next_claim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each claim row by whether the vehicle has another claim within 90 whole days."""
    return _load_labelled_claims(spark, data_dir).withColumnRenamed("label", TARGET)


def censored_claim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label claims with right-censoring: null instead of 0 while the 90-day window is open."""
    return history.censor_labels(_load_claims(spark, data_dir))


def class_balance_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the positive class weight that balances it."""
    return history.compute_class_balance(_load_labelled_claims(spark, data_dir))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into stratified train, validation and test sets."""
    assignments = _split(spark, data_dir, splits.TEST_SHARE)
    return assignments.select("claim_id", "label", col(splits.SPLIT).alias("split"))


def stratified_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five shuffled, stratified folds of equal size."""
    assignments = _split(spark, data_dir, test_share=0.0)
    return assignments.select("claim_id", "label", col(splits.FOLD).alias("fold"))


def latest_claim_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest claim for each vehicle, which is the record used for scoring."""
    columns = ["claim_id", "claim_date", "model_variant", "dealer_id", "component_id"]
    claims = read_table(spark, data_dir, "claims")
    return history.get_latest_claims(claims, columns, count("*").alias("claim_rows"))


def repeat_claim_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims within 90 whole days of a previous claim for the same vehicle and component."""
    return history.detect_repeats(_load_claims(spark, data_dir))


def repeat_claim_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's repeat claims into chains with gaps of at most 90 whole days."""
    return history.find_chains(_load_claims(spark, data_dir))
