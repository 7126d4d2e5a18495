"""Risk bands, and classification metrics from the confusion matrix counts ``tn, fp, fn, tp``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, negative, when

from claimcast.functions.numbers import finite_or_null

DECISION_THRESHOLD = 0.5

# Scores between the thresholds (inclusive) are medium risk; those above are high, those below low.
LOW_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7
RISK_BANDS = ("high", "medium", "low")

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")

# On a zero denominator, accuracy, precision, recall and F1 are 0; the diagnostic metrics are null.
_METRIC_EXPRESSIONS = {
    "accuracy": "coalesce(try_divide(tn + tp, tn + fp + fn + tp), 0D)",
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
    "sensitivity": "IF(tp + fn > 0, tp / (tp + fn), NULL)",
    "specificity": "IF(tn + fp > 0, tn / (tn + fp), NULL)",
    "false_positive_rate": "IF(tn + fp > 0, fp / (tn + fp), NULL)",
    "false_negative_rate": "IF(tp + fn > 0, fn / (tp + fn), NULL)",
}


def risk_band(score: Column | str) -> Column:
    """Bucket a score as 'high', 'medium' or 'low'; return null if it is not finite."""
    score = finite_or_null(score)
    return (
        when(score > HIGH_RISK_THRESHOLD, "high")
        .when(score >= LOW_RISK_THRESHOLD, "medium")
        .when(score < LOW_RISK_THRESHOLD, "low")
    )


def risk_sort_keys() -> list[Column | str]:
    """Return ascending sort keys that rank the highest risk first, breaking ties by vehicle ID."""
    return [negative("risk_score"), "vehicle_id"]


def rates(*names: str) -> list[Column]:
    """Return the named metric columns for a DataFrame with the four confusion matrix counts."""
    return [expr(f"{_METRIC_EXPRESSIONS[name]} AS `{name}`") for name in names]
