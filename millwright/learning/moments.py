"""Second moments of training windows: the sufficient statistics for a linear forecaster.

Losses, gradients and least-squares solutions are computed from the moments alone, so the readings are scanned once
regardless of the number of penalties or epochs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from millwright.config import WindowShape
from millwright.operators.blocks import sliding_windows
from millwright.operators.kernels import Record
from millwright.operators.training_set import split_point, split_sizes
from millwright.schemas import CHANNELS

# Transforms contexts (last axis) into the inputs of a linear model.
InputTransform = Callable[[np.ndarray], np.ndarray]


def compute_product_sums(
    windows: np.ndarray, shape: WindowShape, transform: InputTransform | None = None
) -> np.ndarray:
    """Compute sums of products over windows of shape (channel, window, span), packed into one additive matrix.

    Row `i` holds the sums of input `i` times each input and target. The last row holds their sums of squares.
    """
    if transform is not None:
        context, target = np.split(windows, [shape.context_length], axis=-1)
        windows = np.concatenate([transform(context), target], axis=-1)
    samples = windows.reshape(-1, windows.shape[-1])
    return np.vstack(
        [
            samples[:, : -shape.horizon].T @ samples,
            np.einsum("ij,ij->j", samples, samples),
        ]
    )


def compute_split_product_sums(
    block: Record, shape: WindowShape, transform: InputTransform | None = None
) -> np.ndarray:
    """Return the product sums of a block's training and validation windows, stacked in that order."""
    windows = sliding_windows(block.values, shape.span)
    val_start = split_point(block, shape.span)
    return np.stack(
        [
            compute_product_sums(subset, shape, transform)
            for subset in (windows[:, :val_start], windows[:, val_start:])
        ]
    )


@dataclass(frozen=True)
class Moments:
    """Sums of products of inputs (x) and targets (y). Weights have one row per step and one column per input."""

    xx: np.ndarray
    yx: np.ndarray
    yy: float
    samples: int

    @classmethod
    def of(cls, sums: np.ndarray, samples: int) -> "Moments":
        """Build moments from the output of `compute_product_sums` over `samples` single-channel windows."""
        num_inputs = len(sums) - 1
        return cls(
            sums[:-1, :num_inputs],
            sums[:-1, num_inputs:].T,
            sums[-1, num_inputs:].sum(),
            samples,
        )

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.xx + other.xx,
            self.yx + other.yx,
            self.yy + other.yy,
            self.samples + other.samples,
        )

    def loss(self, weights: np.ndarray) -> float:
        """Return the mean squared error over all samples and steps."""
        squared_errors = self.yy + np.sum((weights @ self.xx - 2 * self.yx) * weights)
        return max(0.0, float(squared_errors)) / (self.samples * len(weights))

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of `loss` with respect to the weights."""
        return (weights @ self.xx - self.yx) * (2 / (self.samples * len(weights)))

    def ridge(self, penalty: float, prior: np.ndarray | float = 0.0) -> np.ndarray:
        """Solve for the weights that minimise squared error plus `penalty` times their squared distance to `prior`."""
        return np.linalg.solve(
            self.xx + penalty * np.eye(len(self.xx)), (self.yx + penalty * prior).T
        ).T


def compute_split_moments(
    sums: np.ndarray, series_rows: int, shape: WindowShape
) -> list[Moments]:
    """Return a series' training and validation moments from its summed `compute_split_product_sums` results."""
    window_counts = split_sizes(series_rows, shape.span)
    return [
        Moments.of(split_sums, num_windows * len(CHANNELS))
        for split_sums, num_windows in zip(sums, window_counts)
    ]
