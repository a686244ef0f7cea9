"""Validate each machine's model on a holdout of its latest readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.channels import feature_name
from millwright.functions.columns import with_optimizer_barrier
from millwright.functions.grading import accuracy_grade, mape_grade
from millwright.functions.numeric import unscale
from millwright.operators.forecasting import (
    build_full_windows,
    predict_channel,
    scale_channels,
    window_channels,
    join_models,
)
from millwright.operators.scaling import scaler_bounds
from millwright.schemas import KEY, VERSION

# Added to the MAPE denominator, because the scaled actual is 0 at the minimum of the scaler's range.
MAPE_EPSILON = 1e-8


def build_holdout_pairs(
    readings: DataFrame, serving_models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Forecast each machine's latest readings from the preceding ones, returning one row per feature and step."""
    return build_window_pairs(
        join_models(build_full_windows(readings, shape.span), serving_models), shape
    )


def build_window_pairs(
    windows_with_model: DataFrame, shape: WindowShape, channels: Column | None = None
) -> DataFrame:
    """Pair the last `horizon` values of each window with the model's predictions from the preceding context.

    `predicted_scaled` and `actual_scaled` are in scaled units; `predicted` and `actual` are in physical units.
    """
    channels = window_channels() if channels is None else channels
    holdout_slice = shape.context_length + 1, shape.horizon
    physical_and_scaled = F.arrays_zip(
        channels.alias("physical"), scale_channels(channels).alias("scaled")
    )
    by_channel = windows_with_model.select(
        KEY,
        "weights",
        "data_min",
        "data_max",
        F.slice("window.ts", *holdout_slice).alias("actual_ts"),
        F.posexplode(physical_and_scaled).alias("channel_no", "values"),
    )
    contexts = by_channel.withColumn(
        "context",
        with_optimizer_barrier(F.slice("values.scaled", 1, shape.context_length)),
    )
    pairs = F.arrays_zip(
        "actual_ts",
        predict_channel("context").alias("predicted_scaled"),
        F.slice("values.scaled", *holdout_slice).alias("actual_scaled"),
        F.slice("values.physical", *holdout_slice).alias("actual"),
    )
    low, high = scaler_bounds(F.col("channel_no"))
    steps = contexts.select(
        KEY,
        feature_name(),
        low.alias("low"),
        high.alias("high"),
        F.posexplode(pairs).alias("index", "pair"),
    )
    predicted = unscale(F.col("pair.predicted_scaled"), F.col("low"), F.col("high"))
    return steps.select(
        KEY,
        "feature",
        (F.col("index") + 1).alias("step"),
        "pair.*",
        predicted.alias("predicted"),
    )


def compute_feature_errors(pairs: DataFrame, physical_units: bool = False) -> DataFrame:
    """Compute MAE, RMSE, MAPE and a grade per machine and feature, and collect the underlying `pairs`.

    In scaled units, an actual at the minimum of the range inflates MAPE. Set `physical_units` to avoid this.
    """
    predicted_col, actual_col = (
        ("predicted", "actual")
        if physical_units
        else ("predicted_scaled", "actual_scaled")
    )
    error = F.col(predicted_col) - F.col(actual_col)
    metrics = pairs.groupBy(KEY, "feature").agg(
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (
            100 * F.avg(F.abs(F.try_divide(error, F.col(actual_col) + MAPE_EPSILON)))
        ).alias("mape"),
        F.sort_array(
            F.collect_list(F.struct("step", "actual_ts", predicted_col, actual_col))
        ).alias("pairs"),
    )
    return metrics.withColumn("grade", mape_grade(F.col("mape")))


def compute_overall_errors(feature_errors: DataFrame) -> DataFrame:
    """Average each machine's errors across its `features`, and derive an accuracy from 0 to 100 and a grade."""
    averaged = feature_errors.groupBy(KEY).agg(
        *(F.avg(metric).alias(f"avg_{metric}") for metric in ("mae", "rmse", "mape")),
        F.sort_array(
            F.collect_list(F.struct("feature", "mae", "rmse", "mape", "grade", "pairs"))
        ).alias("features"),
    )
    accuracy = F.greatest(100 - F.col("avg_mape"), F.lit(0.0))
    return averaged.withColumns(
        {"accuracy": accuracy, "grade": accuracy_grade(accuracy)}
    )


def validate(
    readings: DataFrame,
    serving_models: DataFrame,
    shape: WindowShape,
    physical_units: bool = False,
) -> DataFrame:
    """Return one validation result per serving model. Machines with too few readings get the status 'error'."""
    counts = readings.groupBy(KEY).agg(F.count("*").alias("points"))
    results = compute_overall_errors(
        compute_feature_errors(
            build_holdout_pairs(readings, serving_models, shape), physical_units
        )
    )
    joined = (
        serving_models.select(KEY, VERSION)
        .join(counts, KEY, "left")
        .join(results.hint("merge"), KEY, "left")
    )
    return joined.select(
        KEY,
        VERSION,
        F.when(F.col("points") >= shape.span, "success")
        .otherwise("error")
        .alias("status"),
        F.coalesce("points", F.lit(0)).alias("points"),
        "avg_mae",
        "avg_rmse",
        "avg_mape",
        "accuracy",
        "grade",
        "features",
    )
