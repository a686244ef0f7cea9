"""Thresholds that map metrics to grades, trends, severities and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.numeric import is_finite, mean, percent_of

# A channel is anomalous when at least this fraction of its values is outside the historical range.
ANOMALY_RATIO_THRESHOLD = 0.3

# Severity is Low below the first threshold, High above the second and Medium in between (inclusive).
MEDIUM_SEVERITY, HIGH_SEVERITY = 0.5, 0.8

# Status thresholds for a machine's peak anomaly score, and the default score when it has none.
WARNING_SCORE = 0.5
CRITICAL_SCORE = 0.7
IDLE_SCORE = 0.1

# Keyword patterns that map an alert message to a status.
CRITICAL_WORDS = "Critical|High"
WARNING_WORDS = "Warning|Medium"


def accuracy_grade(accuracy: Column) -> Column:
    """Grade accuracy as Excellent (>= 95), Good (>= 90) or Fair, after rounding to the two decimals in reports."""
    rounded = F.round(accuracy, 2)
    return (
        F.when(rounded >= 95, "Excellent")
        .when(rounded >= 90, "Good")
        .when(rounded.isNotNull(), "Fair")
    )


def mape_grade(mape: Column) -> Column:
    """Grade MAPE as Excellent (< 5%), Good (< 10%) or Fair."""
    return (
        F.when(mape < 5, "Excellent")
        .when(mape < 10, "Good")
        .when(mape.isNotNull(), "Fair")
    )


def severity(score: Column) -> Column:
    """Map a score to Low, Medium or High, or to null if it is not finite."""
    level = (
        F.when(score < MEDIUM_SEVERITY, "Low")
        .when(score > HIGH_SEVERITY, "High")
        .otherwise("Medium")
    )
    return F.when(is_finite(score), level)


def trend(first: Column, last: Column) -> Column:
    """Classify a change as stable if it is under 1% of the first value's magnitude, otherwise as up or down."""
    is_stable = (first == last) | (F.abs(percent_of(last - first, first)) < 1)
    return (
        F.when(is_stable, "stable").when(last > first, "up").when(last < first, "down")
    )


def mean_score(scores: Column | str) -> Column:
    """Return the mean of the finite anomaly scores in an array, or `IDLE_SCORE` if there are none."""
    return F.coalesce(mean(F.filter(scores, is_finite)), F.lit(IDLE_SCORE))


def peak_score(scores: Column | str) -> Column:
    """Return the maximum finite anomaly score in an array, or `IDLE_SCORE` if there is none."""
    return F.coalesce(F.array_max(F.filter(scores, is_finite)), F.lit(IDLE_SCORE))


def health_status(alert: Column, max_score: Column) -> Column:
    """Return critical, warning or normal. A non-empty alert message takes precedence over the score."""
    alert_status = (
        F.when(alert.rlike(CRITICAL_WORDS), "critical")
        .when(alert.rlike(WARNING_WORDS), "warning")
        .otherwise("normal")
    )
    score_status = (
        F.when(max_score > CRITICAL_SCORE, "critical")
        .when(max_score > WARNING_SCORE, "warning")
        .otherwise("normal")
    )
    return F.when(alert != "", alert_status).otherwise(score_status)
