"""In-memory NumPy reference implementations of the preprocessing steps, used to verify the distributed jobs."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd

from millwright.config import DEFAULT_AS_OF
from millwright.schemas import CHANNELS


def read_input_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def load_monthly_series(data_dir: str) -> dict[str, np.ndarray]:
    """Return each machine's last 30 days of readings as a (channel, row) array, with non-finite values as NaN."""
    readings = read_input_table(data_dir, "readings")
    in_month = readings.ts.between(
        DEFAULT_AS_OF - timedelta(days=30), DEFAULT_AS_OF, inclusive="left"
    )
    filtered = readings[in_month & (readings.workspace_id != "")]
    ordered = filtered.sort_values(
        ["ts", "sensor_type", "ingest_ts"], na_position="first"
    )
    values = ordered[list(CHANNELS)].replace([np.inf, -np.inf], np.nan)
    return {
        machine: group.to_numpy().T
        for machine, group in values.groupby(ordered.workspace_id)
    }


def impute_and_scale(values: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Impute NaNs with the mean of `history`, min-max scale by its range and clip to [0, 1]."""
    low, high, mean = (
        agg_func(history, axis=1, keepdims=True)
        for agg_func in (np.nanmin, np.nanmax, np.nanmean)
    )
    imputed = np.where(np.isnan(values), mean.clip(low, high), values)
    return ((imputed - low) / np.where(high > low, high - low, 1)).clip(0, 1)


def build_training_samples(
    data_dir: str, window_length: int = 60
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the training and validation windows of each trainable machine, one row per window and channel."""
    samples = {}
    for machine, values in load_monthly_series(data_dir).items():
        if values.shape[1] > window_length and not np.isnan(values).all(axis=1).any():
            scaled = impute_and_scale(values, values)
            windows = [
                scaled[:, start : start + window_length]
                for start in range(values.shape[1] - window_length + 1)
            ]
            split_index = int(0.8 * len(windows))
            samples[machine] = np.vstack(windows[:split_index]), np.vstack(
                windows[split_index:]
            )
    return samples


def loss(windows: np.ndarray, weights: np.ndarray | list) -> float:
    """Return the mean squared error on `windows` of a linear model with `weights` of shape (step, position)."""
    context_length = len(weights[0])
    return float(
        np.mean(
            (
                windows[:, :context_length] @ np.transpose(weights)
                - windows[:, context_length:]
            )
            ** 2
        )
    )


CONTEXT_MEAN_WEIGHTS = np.full((10, 50), 1 / 50)
