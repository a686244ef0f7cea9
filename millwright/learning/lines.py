"""The cheapest forecaster: a simple linear regression on the last context value, per channel and forecast step."""

import numpy as np
from pyspark.sql import DataFrame

from millwright.config import WindowShape
from millwright.learning.fitting import fit_per_machine, join_fit_outcomes
from millwright.operators.blocks import sliding_windows
from millwright.operators.kernels import Record
from millwright.operators.training_set import TrainingSet, split_point
from millwright.schemas import FEATURES

# An input with a smaller range than this is treated as constant and gets a slope of zero.
MIN_VALUE_RANGE = 1e-9

# Indices of the statistics in a summary, each of shape (split, channel, step). Sums of products are mean-centred,
# because raw sums would cause catastrophic cancellation for a near-constant channel.
_COUNT, _MEAN_X, _MEAN_Y, _XX, _XY, _YY, _LOW, _HIGH = range(8)


def fit_simple_regressions(data: TrainingSet) -> DataFrame:
    """Return each machine's fit outcome, scaler and regression `lines` with their validation MSE."""
    shape = data.shape
    line_schema = "feature string, step int, train_windows bigint, slope double, intercept double, val_mse double"
    fits_df = fit_per_machine(
        data.blocks().frame,
        lambda block: _summarise_block(block, shape),
        _solve_regressions,
        f"lines array<struct<{line_schema}>>",
        _merge_summaries,
    )
    return join_fit_outcomes(data, fits_df)


def _summarise_block(block: Record, shape: WindowShape) -> np.ndarray:
    windows = sliding_windows(
        block.values[:, shape.context_length - 1 :], shape.horizon + 1
    )
    val_start = split_point(block, shape.span)
    summary = np.zeros((8, 2, len(windows), shape.horizon))
    # Scaled values lie in [0, 1], so an empty split's minimum of 1 and maximum of 0 never affect a merge.
    summary[_LOW] = 1
    for split_index, subset in enumerate(
        (windows[:, :val_start], windows[:, val_start:])
    ):
        if subset.size:
            means = subset.mean(axis=1)
            x, y = np.split(subset - means[:, None], [1], axis=-1)
            products = [(a * b).sum(axis=1) for a, b in ((x, x), (x, y), (y, y))]
            bounds = subset[..., :1].min(axis=1), subset[..., :1].max(axis=1)
            summary[:, split_index] = np.broadcast_arrays(
                subset.shape[1], means[:, :1], means[:, 1:], *products, *bounds
            )
    return summary


def _merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two summaries using the pairwise update of Chan, Golub and LeVeque (1979)."""
    merged = left + right
    right_weight = right[_COUNT] / np.maximum(merged[_COUNT], 1)
    dx = right[_MEAN_X] - left[_MEAN_X]
    dy = right[_MEAN_Y] - left[_MEAN_Y]
    merged[_MEAN_X], merged[_MEAN_Y] = (
        left[_MEAN_X] + right_weight * dx,
        left[_MEAN_Y] + right_weight * dy,
    )
    merged[[_XX, _XY, _YY]] += (
        left[_COUNT] * right_weight * np.stack([dx * dx, dx * dy, dy * dy])
    )
    merged[_LOW], merged[_HIGH] = np.minimum(left[_LOW], right[_LOW]), np.maximum(
        left[_HIGH], right[_HIGH]
    )
    return merged


def _solve_regressions(summary: np.ndarray, _series_rows: int) -> tuple[list[tuple]]:
    train, val = summary[:, 0], summary[:, 1]
    has_variance = train[_HIGH] - train[_LOW] >= MIN_VALUE_RANGE
    slope = np.divide(
        train[_XY], train[_XX], out=np.zeros_like(train[_XY]), where=has_variance
    )
    intercept = train[_MEAN_Y] - slope * train[_MEAN_X]
    residual_variance = (val[_YY] - 2 * slope * val[_XY] + slope**2 * val[_XX]) / val[
        _COUNT
    ]
    val_mse = (
        residual_variance.clip(0)
        + (val[_MEAN_Y] - slope * val[_MEAN_X] - intercept) ** 2
    )
    train_windows = int(train[_COUNT, 0, 0])
    results = np.stack([slope, intercept, val_mse], axis=-1)
    lines = [
        (FEATURES[channel], step + 1, train_windows, *results[channel, step])
        for channel, step in np.ndindex(slope.shape)
    ]
    return (lines,)
