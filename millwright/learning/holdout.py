"""Holdout evaluation: each machine's latest readings are excluded from its scaler and model to prevent leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.numeric import finite
from millwright.operators.backtesting import build_window_pairs
from millwright.operators.forecasting import (
    build_recent_windows,
    window_channels,
    join_models,
)
from millwright.operators.joins import join_dimension
from millwright.schemas import KEY, READING_ORDER
from millwright.session import checkpoint_frame


def split_holdout(
    readings: DataFrame, shape: WindowShape
) -> tuple[DataFrame, DataFrame]:
    """Hold out each machine's last `horizon` readings.

    Returns the history before the holdout, and a `window` per machine with the context and held-out readings.
    Machines with too few readings for a full window are excluded from both.
    """
    windows = checkpoint_frame(
        build_recent_windows(readings, shape.span).filter(
            F.size("window") == shape.span
        )
    )
    holdout_start = F.col("window")[shape.context_length]
    cutoffs = windows.select(
        KEY,
        F.struct(*(holdout_start[name].alias(name) for name in READING_ORDER)).alias(
            "limit"
        ),
    )
    history = (
        join_dimension(readings, cutoffs)
        .filter(F.struct(*READING_ORDER) < F.col("limit"))
        .drop("limit")
    )
    return history, windows


def forecast_holdout(
    windows: DataFrame, models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Pair the held-out values with their forecasts. Missing values are imputed with the model's `data_mean`."""
    imputed = F.zip_with(
        window_channels(),
        "data_mean",
        lambda values, mean: F.transform(values, lambda value: finite(value, mean)),
    )
    pairs = build_window_pairs(join_models(windows, models), shape, imputed)
    return pairs.select(KEY, "feature", "step", "actual_scaled", "predicted_scaled")
