"""Jobs that inject, count, detect and classify faults in individual readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import DEFAULT_AS_OF, DEFAULT_WINDOW_SHAPE, TRAINING_LOOKBACK
from millwright.functions.clock import as_utc, in_lookback, timestamp_literal
from millwright.functions.grading import CRITICAL_SCORE, HIGH_SEVERITY, WARNING_SCORE
from millwright.learning import baselines, fault_types
from millwright.operators import faults
from millwright.schemas import DELIVERY_COLUMNS
from millwright.sources.tables import (
    OutputFolder,
    drop_missing_workspace_ids,
    read_lookback,
    read_table,
    recent_readings,
)


def inject_faults(
    spark: SparkSession, data_dir: str, *, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Inject labelled synthetic faults into a fraction of the real readings, to test detectors against ground truth."""
    return faults.inject_synthetic_faults(
        drop_missing_workspace_ids(read_table(spark, data_dir, "readings")), share, seed
    )


def fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled readings and faults by type, per machine and for the whole fleet."""
    return faults.count_faults(read_table(spark, data_dir, "fault_labels"))


def detector_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    history: int = DEFAULT_WINDOW_SHAPE.context_length,
    thresholds: Sequence[float] = (WARNING_SCORE, CRITICAL_SCORE, HIGH_SEVERITY),
) -> DataFrame:
    """Evaluate how well deviation from the trailing mean detects labelled faults at each alert threshold."""
    scores = faults.compute_deviation_scores(
        read_lookback(spark, data_dir, "readings", as_of, lookback), history
    )
    return faults.evaluate_alert_thresholds(
        scores,
        read_lookback(spark, data_dir, "fault_labels", as_of, lookback),
        thresholds,
    )


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    held_out: timedelta = timedelta(days=1),
) -> DataFrame:
    """Train a fault classifier on older labels, and classify every reading in the most recent `held_out` period.

    The model is saved as `fault_classifier`, the predictions as `fault_predictions`, and the precision and
    recall on the holdout labels as `fault_classifier_quality`.
    """
    output = OutputFolder(spark, output_dir)
    features = fault_types.with_fault_features(
        drop_missing_workspace_ids(read_table(spark, data_dir, "readings"))
    )
    labels = read_table(spark, data_dir, "fault_labels")
    is_train = F.col("ts") < timestamp_literal(as_utc(as_of) - held_out)
    is_holdout = in_lookback("ts", as_of, held_out)

    train_df = faults.join_labels(features.filter(is_train), labels)
    model = output.publish("fault_classifier", fault_types.fit_classifier(train_df))
    predictions = output.publish(
        "fault_predictions", fault_types.classify(features.filter(is_holdout), model)
    )
    metrics = fault_types.compute_classification_metrics(
        faults.join_labels(predictions, labels.filter(is_holdout))
    )
    output.table("fault_classifier_quality").replace(metrics)
    return predictions


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
) -> DataFrame:
    """Fit an unsupervised baseline profile for each machine, and score every reading against it.

    The profiles are saved as `normal_profiles`. Labels are joined to the scores for reference only.
    """
    readings = recent_readings(spark, data_dir, as_of, lookback)
    profiles = OutputFolder(spark, output_dir).publish(
        "normal_profiles", baselines.normal_profiles(readings)
    )
    scores = baselines.score_readings(readings, profiles).select(
        *DELIVERY_COLUMNS, "anomaly_score"
    )
    labels = read_lookback(spark, data_dir, "fault_labels", as_of, lookback)
    return faults.join_labels(scores, labels, "left").select(
        *DELIVERY_COLUMNS, "fault_type", "anomaly_score"
    )
