"""Generate forecasts from each machine's latest readings and its linear model.

A forecast is one row whose `predictions` column holds an array per step, each with the six channels in scaled units.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.channels import (
    build_channel_array,
    build_channel_columns,
    feature_name,
)
from millwright.functions.numeric import clip_unit, dot, scale, unscale
from millwright.operators.joins import join_dimension
from millwright.operators.kernels import Record, map_partitions
from millwright.operators.scaling import scaler_bounds, zero_filled
from millwright.operators.series import get_latest_rows
from millwright.schemas import CHANNELS, KEY, READING_ORDER


def build_recent_windows(
    readings: DataFrame, length: int, order_by: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Return one row per machine with a `window` of up to `length` of its latest readings, oldest first."""
    reading = F.struct(*order_by, *CHANNELS)
    return (
        get_latest_rows(readings, length, order_by)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list(reading)).alias("window"))
    )


def build_full_windows(readings: DataFrame, length: int) -> DataFrame:
    """Return zero-filled recent windows for the machines that have at least `length` readings."""
    return build_recent_windows(zero_fill_readings(readings), length).filter(
        F.size("window") == length
    )


def build_model_windows(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add a `window` of up to `context_length` readings to each model, or null if its machine has no readings.

    Machines are processed in buckets whose context lengths differ by less than a factor of four, so that a few long
    contexts do not force every machine to fetch that many readings.
    """
    bucket = F.floor(F.log2("context_length") / 2).alias("group")
    windows = build_recent_windows(readings.limit(0), 1)
    for bucket_no, max_length in (
        models.groupBy(bucket).agg(F.max("context_length")).collect()
    ):
        bucket_keys = models.filter(bucket == bucket_no).select(KEY)
        windows = windows.unionByName(
            build_recent_windows(
                zero_fill_readings(join_dimension(readings, bucket_keys)), max_length
            )
        )
    length = F.least(F.size("window"), "context_length")
    return models.join(windows, KEY, "left").withColumn(
        "window", F.slice("window", -length, length)
    )


def zero_fill_readings(readings: DataFrame) -> DataFrame:
    """Replace null and non-finite channel values with 0."""
    return readings.withColumns({name: zero_filled(name) for name in CHANNELS})


def join_models(windows: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Join each machine's window to its model. Both sides grow with the fleet, so neither is broadcast."""
    return windows.join(models.hint("merge"), KEY, how)


def explode_windows(windows: DataFrame) -> DataFrame:
    """Explode each `window` into one row per reading, with a 1-based `row_no`."""
    exploded = windows.select(
        KEY, F.posexplode_outer("window").alias("index", "reading")
    )
    return exploded.select(KEY, (F.col("index") + 1).alias("row_no"), "reading.*")


def window_channels() -> Column:
    """Return `window` as one array of values per channel."""
    return build_channel_array(lambda name: F.col(f"window.{name}"))


def scale_channels(channels: Column | None = None) -> Column:
    """Scale channel arrays (by default from `window`) using `data_min` and `data_max`, and clip them to [0, 1]."""

    def scale_channel(values: Column, channel_no: Column) -> Column:
        return F.transform(
            values, lambda value: clip_unit(scale(value, *scaler_bounds(channel_no)))
        )

    return F.transform(
        window_channels() if channels is None else channels, scale_channel
    )


def origin_ts() -> Column:
    """Return the timestamp of the latest reading in `window`."""
    return F.element_at("window.ts", -1).alias("origin_ts")


def predict_channel(context: Column | str) -> Column:
    """Apply `weights` to one scaled context and return an unclipped prediction per step."""
    return F.transform("weights", lambda step_weights: dot(step_weights, context))


def predict(contexts: Column) -> Column:
    """Compute `predictions` from the scaled contexts of all channels."""

    def predict_steps(bound_contexts: Column) -> Column:
        return F.transform(
            "weights",
            lambda weights: F.transform(
                bound_contexts, lambda context: dot(weights, context)
            ),
        )

    # Binding the contexts to a lambda variable computes them once instead of once per step.
    return F.transform(F.array(contexts), predict_steps)[0].alias("predictions")


def forecast_rows(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode forecasts into one row per feature and step, in scaled and physical units. Requires scaler columns."""
    steps = forecasts.select(
        "*", F.posexplode_outer("predictions").alias("index", "step")
    )
    values = steps.select(
        "*", F.posexplode_outer("step").alias("channel_no", "predicted_scaled")
    )
    return values.select(
        KEY,
        feature_name(),
        (F.col("index") + 1).alias("step"),
        *extra_cols,
        "predicted_scaled",
        unscale(F.col("predicted_scaled"), *scaler_bounds(F.col("channel_no"))).alias(
            "predicted"
        ),
    )


def to_physical_steps(forecasts: DataFrame) -> DataFrame:
    """Explode forecasts into one row per step, with a column per channel in physical units. Requires scaler columns."""
    steps = forecasts.select(
        "*", F.posexplode_outer("predictions").alias("index", "values")
    )
    return steps.select(
        *forecasts.columns,
        (F.col("index") + 1).alias("step"),
        *build_channel_columns(
            lambda index, _: unscale(F.col("values")[index], *scaler_bounds(index))
        ),
    )


def forecast_autoregressive(
    model_windows: DataFrame, steps: int, machines_per_batch: int = 256
) -> DataFrame:
    """Forecast `steps` ahead by feeding each model its own clipped output. Requires windows joined to models."""

    def forecast_partition(machines: Iterator[Record]) -> Iterator[tuple]:
        while batch := list(islice(machines, machines_per_batch)):
            weights = np.stack([machine.weights.T for machine in batch])
            series = np.stack([machine.contexts for machine in batch])
            length = series.shape[-1]
            while series.shape[-1] < length + steps:
                series = np.concatenate(
                    [series, series[..., -length:].clip(0, 1) @ weights], axis=-1
                )
            for machine, predictions in zip(
                batch, series[..., length : length + steps]
            ):
                yield machine.workspace_id, machine.data_min, machine.data_max, predictions.T.tolist()

    inputs = model_windows.select(
        KEY, "data_min", "data_max", "weights", scale_channels().alias("contexts")
    )
    schema = f"{KEY} string, data_min array<double>, data_max array<double>, predictions array<array<double>>"
    return map_partitions(inputs, forecast_partition, schema, machines_per_batch)
