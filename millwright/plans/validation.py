"""Jobs that evaluate forecast accuracy."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.config import (
    DEFAULT_AS_OF,
    SERVING_LOOKBACK,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    VALIDATION_LOOKBACK,
    WindowShape,
)
from millwright.operators import backtesting, evaluation
from millwright.operators.alignment import compute_serving_errors
from millwright.operators.published import deduplicate_forecasts
from millwright.operators.registry import (
    get_serving_models,
    get_validity_intervals,
    usable,
)
from millwright.operators.sketches import residual_bands
from millwright.sources.tables import (
    OutputFolder,
    filter_by_workspaces,
    read_lookback,
    read_table,
    recent_readings,
)

# Default lookback for comparing all versions of a model.
COMPARISON_LOOKBACK = timedelta(days=4)


def backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = VALIDATION_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    workspaces: Sequence[str] | None = None,
    physical_units: bool = False,
) -> DataFrame:
    """Validate each machine's serving model on its latest readings and grade its accuracy.

    Errors are in the model's scaled units unless `physical_units` is set. Results are written to the `backtests`
    table, which also includes per-feature metrics and the underlying predictions and actuals.
    """
    readings, models = (
        filter_by_workspaces(df, workspaces)
        for df in _read_inputs(spark, data_dir, as_of, lookback)
    )
    results = backtesting.validate(
        readings, get_serving_models(models, shape), shape, physical_units
    )
    return (
        OutputFolder(spark, output_dir).publish("backtests", results).drop("features")
    )


def predicted_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = VALIDATION_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Pair each backtest prediction with its actual reading, for comparison charts."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    return backtesting.build_holdout_pairs(
        readings, get_serving_models(models, shape), shape
    ).drop("predicted", "actual")


def error_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = VALIDATION_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    physical_units: bool = False,
) -> DataFrame:
    """Compute backtest error metrics and a grade for each machine and feature."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    holdout_pairs = backtesting.build_holdout_pairs(
        readings, get_serving_models(models, shape), shape
    )
    return backtesting.compute_feature_errors(holdout_pairs, physical_units).drop(
        "pairs"
    )


def model_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Compute the training and validation loss of each machine's serving model over the lookback period."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    return evaluation.compute_split_losses(
        readings, get_serving_models(models, shape), shape
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Compute errors by forecast step over the lookback period, using the model active at each forecast origin."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    return evaluation.compute_errors_by_step(
        readings, get_validity_intervals(models, shape), shape
    )


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = COMPARISON_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Evaluate all versions of each machine's model on the same readings to measure the effect of retraining."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    return evaluation.compute_errors_by_version(readings, usable(models, shape), shape)


def approx_error_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Estimate fleet-wide error percentiles (5th, 50th and 95th) per feature and step, in scaled units."""
    readings, models = _read_inputs(spark, data_dir, as_of, lookback)
    return residual_bands(readings, get_serving_models(models, shape), shape)


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Evaluate three naive forecasters over the lookback period as baselines for the trained models."""
    return evaluation.compute_naive_errors(
        recent_readings(spark, data_dir, as_of, lookback), shape
    )


def forecast_outcomes(
    spark: SparkSession, data_dir: str, *, patience: timedelta = SERVING_LOOKBACK
) -> DataFrame:
    """Evaluate served forecasts against the actual readings within `patience` after each forecast origin."""
    forecast_log, models, readings = (
        read_table(spark, data_dir, name)
        for name in ("forecast_log", "models", "readings")
    )
    return compute_serving_errors(
        deduplicate_forecasts(forecast_log), models, readings, patience
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    return read_lookback(spark, data_dir, "readings", as_of, lookback), read_table(
        spark, data_dir, "models"
    )
