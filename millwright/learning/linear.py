"""Linear forecasters whose weights are shared by a machine's channels (Zeng et al., arXiv:2205.13504)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import PatchConfig
from millwright.learning.fitting import (
    fit_per_machine,
    sum_fleet_summaries,
    join_fit_outcomes,
)
from millwright.learning.moments import (
    InputTransform,
    Moments,
    compute_product_sums,
    compute_split_moments,
    compute_split_product_sums,
)
from millwright.learning.optimiser import AdamW
from millwright.operators.blocks import sliding_windows
from millwright.operators.kernels import Record
from millwright.operators.training_set import TrainingSet
from millwright.schemas import CHANNELS

# Ridge penalty that shrinks a fit towards predicting the context mean. It only matters for short series.
SHRINKAGE = 5.0

_WEIGHTS = "weights array<array<double>>"
_LOSSES = "train_loss double, val_loss double"
_HISTORY = f"history array<struct<{_LOSSES}>>"


def fit_linear(
    data: TrainingSet,
    solve: Callable[[Moments, Moments], tuple],
    schema: str,
    inputs: InputTransform | None = None,
) -> DataFrame:
    """Return each machine's fit outcome, scaler and the result of `solve` on its training and validation moments."""
    shape = data.shape
    fits_df = fit_per_machine(
        data.blocks().frame,
        lambda block: compute_split_product_sums(block, shape, inputs),
        lambda sums, series_rows: solve(
            *compute_split_moments(sums, series_rows, shape)
        ),
        schema,
    )
    return join_fit_outcomes(data, fits_df)


def fit_forecasters(data: TrainingSet, validate: bool = True) -> DataFrame:
    """Fit the standard model: least squares, regularised towards the context mean.

    If `validate` is false, the validation windows are also used for training, so `val_loss` is not a held-out metric.
    """
    prior = 1 / data.shape.context_length

    def solve(training: Moments, validation: Moments) -> tuple:
        weights = (training if validate else training + validation).ridge(
            SHRINKAGE, prior
        )
        return weights.tolist(), training.loss(weights), validation.loss(weights)

    return fit_linear(data, solve, f"{_WEIGHTS}, {_LOSSES}")


def search_ridge_penalties(data: TrainingSet, penalties: Sequence[float]) -> DataFrame:
    """Fit one ridge model per penalty and return all `trials` and the `weights` with the lowest validation loss."""
    penalties = sorted(set(map(float, penalties)))

    def solve(training: Moments, validation: Moments) -> tuple:
        fits = [training.ridge(penalty) for penalty in penalties]
        losses = [
            (training.loss(weights), validation.loss(weights)) for weights in fits
        ]
        best = min(range(len(fits)), key=lambda index: losses[index][1])
        return fits[best].tolist(), [
            (penalties[index], *losses[index], index == best)
            for index in range(len(fits))
        ]

    return fit_linear(
        data,
        solve,
        f"{_WEIGHTS}, trials array<struct<penalty double, {_LOSSES}, chosen boolean>>",
    )


def fit_patch_forecasters(
    data: TrainingSet, patching: PatchConfig, epochs: int
) -> DataFrame:
    """Fit a model on patch means with one full-batch AdamW update per epoch, and record its loss `history`.

    A patch mean is linear in the context, so the final `weights` are given per context position.
    """
    shape = data.shape
    starts = patching.starts(shape.context_length)
    pooling_matrix = np.zeros((len(starts), shape.context_length))
    for row, start in zip(pooling_matrix, starts):
        row[start : start + patching.patch_length] = 1 / patching.patch_length

    def solve(training: Moments, validation: Moments) -> tuple:
        weights = np.full((shape.horizon, len(starts)), 1 / len(starts))
        optimiser, history = AdamW(weights), []
        for _ in range(epochs):
            optimiser.step(training.gradient(weights))
            history.append((training.loss(weights), validation.loss(weights)))
        return (weights @ pooling_matrix).tolist(), history

    return fit_linear(
        data,
        solve,
        f"{_WEIGHTS}, {_HISTORY}",
        lambda contexts: contexts @ pooling_matrix.T,
    )


def descend_until_stalled(
    data: TrainingSet, max_epochs: int, patience: int, updates_per_epoch: int = 4
) -> DataFrame:
    """Train with AdamW and early stopping, and return the weights of the best epoch.

    Training stops after `max_epochs`, or after `patience` consecutive epochs without a lower validation loss.
    """
    shape = data.shape

    def solve(training: Moments, validation: Moments) -> tuple:
        weights = np.full(
            (shape.horizon, shape.context_length), 1 / shape.context_length
        )
        optimiser, history = AdamW(weights), []
        best_weights = weights
        best_epoch = 0
        best_loss = np.inf
        while len(history) < min(max_epochs, best_epoch + patience):
            for _ in range(updates_per_epoch):
                optimiser.step(training.gradient(weights))
            val_loss = validation.loss(weights)
            history.append((training.loss(weights), val_loss))
            if val_loss < best_loss:
                best_weights = weights.copy()
                best_epoch = len(history)
                best_loss = val_loss
        return (
            best_weights.tolist(),
            training.samples // len(CHANNELS),
            best_epoch,
            history,
        )

    return fit_linear(
        data, solve, f"{_WEIGHTS}, train_windows bigint, best_epoch int, {_HISTORY}"
    )


@dataclass(frozen=True)
class ContextPooling:
    """Downsamples a long context by mean-pooling older segments and keeping recent values at full resolution."""

    context_length: int
    stretches: int = 24

    @property
    def stretch_length(self) -> int:
        """Number of values in each pooled segment."""
        return self.context_length // (self.stretches + 1)

    @property
    def recent(self) -> int:
        """Number of recent values that are not pooled."""
        return self.context_length - self.stretches * self.stretch_length

    def inputs(self, contexts: np.ndarray) -> np.ndarray:
        """Pool contexts along the last axis into model inputs."""
        segments = contexts[..., : -self.recent].reshape(
            *contexts.shape[:-1], self.stretches, self.stretch_length
        )
        return np.concatenate(
            [segments.mean(axis=-1), contexts[..., -self.recent :]], axis=-1
        )


def fit_long_forecasters(data: TrainingSet) -> DataFrame:
    """Fit a model on pooled inputs and report its `val_loss` and the `naive_loss` of a last-value baseline.

    Pooling keeps the moments and the saved `pooled_weights` small: 72 inputs for a context of 1,200.
    """
    context_length = data.shape.context_length
    horizon = data.shape.horizon
    pooling = ContextPooling(
        context_length, min(ContextPooling.stretches, context_length - 1)
    )
    recent_mean_prior = np.r_[
        np.zeros(pooling.stretches), np.full(pooling.recent, 1 / pooling.recent)
    ]
    naive_weights = np.zeros((horizon, len(recent_mean_prior)))
    naive_weights[:, -1] = 1

    def solve(training: Moments, validation: Moments) -> tuple:
        weights = training.ridge(SHRINKAGE, recent_mean_prior)
        return (
            weights.tolist(),
            validation.loss(naive_weights),
            validation.loss(weights),
        )

    schema = "pooled_weights array<array<double>>, naive_loss double, val_loss double"
    metadata = {
        "context_length": context_length,
        "horizon": horizon,
        "stretches": pooling.stretches,
        "stretch_length": pooling.stretch_length,
    }
    return fit_linear(data, solve, schema, pooling.inputs).withColumns(
        {k: F.lit(v) for k, v in metadata.items()}
    )


def unpooled_weights() -> Column:
    """Expand a saved long-context model to `weights` per context position, so it can be served like any other."""
    num_segments = F.col("stretches")
    segment_length = F.col("stretch_length")

    def unpool(pooled: Column) -> Column:
        expanded = F.transform(
            F.slice(pooled, 1, num_segments),
            lambda weight: F.array_repeat(weight / segment_length, segment_length),
        )
        return F.concat(
            F.flatten(expanded), F.slice(pooled, num_segments + 1, F.size(pooled))
        )

    return F.transform("pooled_weights", unpool).alias("weights")


def fit_fleet_forecaster(data: TrainingSet) -> DataFrame:
    """Fit a global model on all windows of all machines, weighted equally, and return one row of `weights`."""
    shape = data.shape

    def compute_block_sums(block: Record) -> np.ndarray:
        return compute_product_sums(
            sliding_windows(np.nan_to_num(block.values), shape.span), shape
        )

    blocks_df = data.blocks(trainable_only=False).frame
    sums = sum_fleet_summaries(
        blocks_df, compute_block_sums, (shape.context_length + 1, shape.span)
    )
    weights = Moments.of(sums, samples=1).ridge(SHRINKAGE, 1 / shape.context_length)
    return blocks_df.sparkSession.createDataFrame(
        pa.table({"weights": [weights.tolist()]})
    )
