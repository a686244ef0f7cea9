"""Evaluate forecasters on every sliding window of a long period.

Each block of readings is reduced locally to a few partial error sums, which Spark then aggregates.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.numeric import finite, zero_if_negligible
from millwright.operators.blocks import pack_blocks, sliding_windows
from millwright.operators.kernels import Record, map_rows
from millwright.operators.registry import MODEL_KEY, in_force
from millwright.operators.scaling import zero_filled
from millwright.operators.series import order_series
from millwright.operators.training_set import split_point
from millwright.schemas import FEATURES, KEY, VERSION

_MODEL_KEY_SCHEMA = f"{KEY} string, {VERSION} string"
_ERROR_SUMS_SCHEMA = (
    "windows bigint, errors bigint, signed double, absolute double, squared double"
)


def join_blocks_with_models(
    readings: DataFrame, models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Pack readings into blocks, zero-filled as in serving, and join each block to all of its machine's `models`."""
    return pack_blocks(order_series(readings), shape.span, zero_filled).with_facts(
        models
    )


def get_scaler_params(model: Record) -> tuple[np.ndarray, np.ndarray]:
    """Return a model's per-channel minimum and range as column vectors. A zero range is replaced with 1."""
    data_range = model.data_max - model.data_min
    return model.data_min[:, None], np.where(data_range == 0, 1.0, data_range)[:, None]


def backtest_block(
    block: Record, shape: WindowShape, window_slice: slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled predictions and actuals for a block joined with a model, each of shape (channel, window, step)."""
    data_min, data_range = get_scaler_params(block)
    windows = sliding_windows(
        ((block.values - data_min) / data_range).clip(0, 1), shape.span
    )[:, window_slice]
    return (
        windows[..., : shape.context_length] @ block.weights.T,
        windows[..., shape.context_length :],
    )


def compute_physical_errors(block: Record, shape: WindowShape) -> np.ndarray:
    """Return predictions minus unclipped actuals in physical units, with shape (channel, window, step)."""
    data_min, data_range = get_scaler_params(block)
    predicted = (
        backtest_block(block, shape)[0] * data_range[..., None] + data_min[..., None]
    )
    return predicted - sliding_windows(
        block.values[:, shape.context_length :], shape.horizon
    )


def compute_split_losses(
    readings: DataFrame, serving_models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Compute each model's mean squared error on its machine's training and validation windows."""

    def score_block(block: Record) -> Iterator[tuple]:
        errors = np.subtract(*backtest_block(block, shape))
        split_index = split_point(block, shape.span)
        for split_name, split_errors in (
            ("train", errors[:, :split_index]),
            ("validation", errors[:, split_index:]),
        ):
            yield block.workspace_id, block.model_version, split_name, *_compute_error_sums(
                split_errors, split_errors.shape[1]
            )

    error_sums = map_rows(
        join_blocks_with_models(readings, serving_models, shape),
        score_block,
        f"{_MODEL_KEY_SCHEMA}, split string, {_ERROR_SUMS_SCHEMA}",
    )
    return _aggregate_metrics(error_sums, [KEY, "split", VERSION], "mse")


def compute_errors_by_step(
    readings: DataFrame, serving_periods: DataFrame, shape: WindowShape
) -> DataFrame:
    """Compute errors per forecast step, forecasting each window with the model that was active at its origin."""

    def score_block(block: Record) -> Iterator[tuple]:
        origins = block.times[shape.context_length - 1 : -shape.horizon]
        start = np.searchsorted(origins, block.trained_at)
        end = (
            None
            if block.retired_at is None
            else np.searchsorted(origins, block.retired_at)
        )
        errors = np.subtract(*backtest_block(block, shape, slice(start, end)))
        for step in range(shape.horizon):
            yield block.workspace_id, block.model_version, step + 1, *_compute_error_sums(
                errors[..., step], errors.shape[1]
            )

    blocks = pack_blocks(
        order_series(readings), shape.span, zero_filled, with_times=True
    )
    candidates = blocks.with_facts(serving_periods, during=in_force)
    overlapping = candidates.filter(
        in_force(F.element_at("times", 1), F.element_at("times", -1))
    )
    error_sums = map_rows(
        overlapping, score_block, f"{_MODEL_KEY_SCHEMA}, step int, {_ERROR_SUMS_SCHEMA}"
    )
    return _aggregate_metrics(error_sums, [*MODEL_KEY, "step"], "mae", "rmse", "bias")


def compute_errors_by_version(
    readings: DataFrame, models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Compute MAE per model version and feature, along with the previous version's MAE.

    Versions have different scalers, so they are compared in physical units.
    """

    def score_block(block: Record) -> Iterator[tuple]:
        for feature, errors in zip(FEATURES, compute_physical_errors(block, shape)):
            yield block.workspace_id, block.model_version, feature, *_compute_error_sums(
                errors, len(errors)
            )

    error_sums = map_rows(
        join_blocks_with_models(readings, models, shape),
        score_block,
        f"{_MODEL_KEY_SCHEMA}, feature string, {_ERROR_SUMS_SCHEMA}",
    )
    previous_mae = F.lag("mae").over(
        Window.partitionBy(KEY, "feature").orderBy(VERSION)
    )
    return _aggregate_metrics(error_sums, [*MODEL_KEY, "feature"], "mae").withColumn(
        "previous_mae", previous_mae
    )


def compute_naive_errors(readings: DataFrame, shape: WindowShape) -> DataFrame:
    """Compute errors in physical units for three naive baselines, skipping windows with missing values.

    'last' repeats the latest value, 'mean' predicts the context mean and 'drift' extrapolates the line through
    the first and last context values.
    """
    drift_factors = np.arange(1, shape.horizon + 1) / (shape.context_length - 1)

    def score_block(block: Record) -> Iterator[tuple]:
        for feature, windows in zip(
            FEATURES, sliding_windows(block.values, shape.span)
        ):
            complete_windows = windows[~np.isnan(windows).any(axis=1)]
            context = complete_windows[:, : shape.context_length]
            actual = complete_windows[:, shape.context_length :]
            first = context[:, :1]
            last = context[:, -1:]
            mean = context.mean(axis=1, keepdims=True)
            forecasts = {
                "last": last,
                "mean": mean,
                "drift": last + drift_factors * (last - first),
            }
            for method, predicted in forecasts.items():
                yield block.workspace_id, feature, method, *_compute_error_sums(
                    predicted - actual, len(actual)
                )

    blocks = pack_blocks(order_series(readings), shape.span, finite).frame
    error_sums = map_rows(
        blocks,
        score_block,
        f"{KEY} string, feature string, method string, {_ERROR_SUMS_SCHEMA}",
    )
    errors = _aggregate_metrics(error_sums, [KEY, "feature", "method"], "mae", "rmse")
    return errors.withColumns(
        {metric: zero_if_negligible(F.col(metric)) for metric in ("mae", "rmse")}
    )


def _compute_error_sums(
    errors: np.ndarray, window_count: int
) -> tuple[int, int, float, float, float]:
    flat = errors.ravel()
    return window_count, flat.size, flat.sum(), np.abs(flat).sum(), flat @ flat


def _aggregate_metrics(
    error_sums: DataFrame, keys: list[str], *metrics: str
) -> DataFrame:
    def mean_error(name: str) -> Column:
        return F.sum(name) / F.sum("errors")

    metric_exprs = {
        "bias": mean_error("signed"),
        "mae": mean_error("absolute"),
        "mse": mean_error("squared"),
        "rmse": F.sqrt(mean_error("squared")),
    }
    grouped = error_sums.filter(F.col("windows") > 0).groupBy(*keys)
    return grouped.agg(
        F.sum("windows").alias("windows"),
        *(metric_exprs[name].alias(name) for name in metrics),
    )
