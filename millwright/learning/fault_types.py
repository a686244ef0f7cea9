"""Classify the fault type of a reading from how far its channels deviate from the machine's baseline.

The baseline is a median over a few minutes. It drifts with gradual wear, so wear is not misclassified as a fault.
The model is a linear discriminant with independent features, fitted in a single aggregation.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millwright.functions.channels import build_channel_columns
from millwright.functions.clock import period_no
from millwright.functions.numeric import finite, total
from millwright.operators.faults import FAULT_TYPES, NORMAL
from millwright.operators.joins import join_dimension
from millwright.schemas import DELIVERY_COLUMNS, KEY
from millwright.session import checkpoint_frame

CLASSES = (NORMAL, *FAULT_TYPES)
FAULT_FEATURES = ("current_rise", "vibration_rise", "temperature_rise")

LEVEL_PERIOD = timedelta(minutes=10)

# Features are clamped to this interval, so that one extreme outlier cannot skew a class's statistics.
FAULT_FEATURE_BOUNDS = (-1.0, 3.0)


def with_fault_features(readings: DataFrame) -> DataFrame:
    """Compute each delivery's relative rise in current and vibration, and its temperature rise in tens of
    degrees. A feature is 0 if all of its sensor values are missing."""

    def relative_rise(name: str) -> Column:
        return F.try_divide(_valid_channel_value(name), F.col(f"{name}_level")) - 1

    def temperature_rise(name: str) -> Column:
        return (_valid_channel_value(name) - F.col(f"{name}_level")) / 10

    def build_feature(name: str, rises: list[Column]) -> Column:
        non_null_count = sum(rise.isNotNull().cast("int") for rise in rises)
        average = F.try_divide(
            sum(F.coalesce(rise, F.lit(0.0)) for rise in rises), non_null_count
        )
        low, high = map(F.lit, FAULT_FEATURE_BOUNDS)
        return F.least(F.greatest(F.coalesce(average, F.lit(0.0)), low), high).alias(
            name
        )

    bucketed = readings.withColumn("period_no", period_no("ts", LEVEL_PERIOD))
    medians = build_channel_columns(
        lambda _, name: F.percentile_approx(_valid_channel_value(name), 0.5), "_level"
    )
    baselines = checkpoint_frame(bucketed.groupBy(KEY, "period_no").agg(*medians))
    feature_inputs = (
        [relative_rise("motor_current")],
        [relative_rise("acc_x"), relative_rise("acc_y"), relative_rise("acc_z")],
        [temperature_rise("temp_a"), temperature_rise("temp_b")],
    )
    return join_dimension(bucketed, baselines, on=[KEY, "period_no"]).select(
        *DELIVERY_COLUMNS, *map(build_feature, FAULT_FEATURES, feature_inputs)
    )


def fit_classifier(labelled: DataFrame) -> DataFrame:
    """Fit the model by computing each class's example count and the mean and variance of every feature."""
    return (
        labelled.filter(F.col("fault_type").isin(*CLASSES))
        .groupBy("fault_type")
        .agg(
            F.count("*").alias("examples"),
            F.array(*map(F.avg, FAULT_FEATURES)).alias("means"),
            F.array(*map(F.var_pop, FAULT_FEATURES)).alias("variances"),
        )
    )


def classify(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each delivery's most likely class and its probability. An empty model predicts normal at confidence 0."""
    class_stats = model.orderBy("fault_type").limit(len(CLASSES)).collect()
    if not class_stats:
        return features.select(
            *DELIVERY_COLUMNS,
            F.lit(NORMAL).alias("predicted_type"),
            F.lit(0.0).alias("confidence"),
        )
    num_examples = sum(stats.examples for stats in class_stats)

    def class_logit(stats: Row) -> Column:
        logit = F.lit(math.log(stats.examples))
        for index, name in enumerate(FAULT_FEATURES):
            pooled_variance = (
                sum(row.examples * row.variances[index] for row in class_stats)
                / num_examples
            )
            logit -= F.pow(F.col(name) - stats.means[index], 2) / (
                2 * pooled_variance + 1e-6
            )
        return logit

    max_logit = F.array_max("evidence")
    scored = features.withColumn("evidence", F.array(*map(class_logit, class_stats)))
    class_names = F.lit([stats.fault_type for stats in class_stats])
    return scored.select(
        *DELIVERY_COLUMNS,
        F.element_at(
            class_names, F.array_position("evidence", max_logit).cast("int")
        ).alias("predicted_type"),
        F.round(
            1 / total(F.transform("evidence", lambda logit: F.exp(logit - max_logit))),
            6,
        ).alias("confidence"),
    )


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per class from rows with a `predicted_type` and the true `fault_type`."""
    confusion = predictions.groupBy(
        F.col("fault_type").alias("true_type"), "predicted_type"
    ).count()
    by_class = confusion.withColumn(
        "fault_type",
        F.explode(F.array_distinct(F.array("true_type", "predicted_type"))),
    )
    is_actual, is_predicted = (
        F.col(name) == F.col("fault_type") for name in ("true_type", "predicted_type")
    )
    actual_count, predicted_count, true_positives = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    return by_class.groupBy("fault_type").agg(
        actual_count.alias("labelled"),
        F.try_divide(true_positives, predicted_count).alias("precision"),
        F.try_divide(true_positives, actual_count).alias("recall"),
        (2 * true_positives / (predicted_count + actual_count)).alias("f1"),
    )


def _valid_channel_value(name: str) -> Column:
    """Return a channel's value, or null if it is non-finite or zero (the placeholder for an absent value)."""
    return F.nullif(finite(name), F.lit(0.0))
