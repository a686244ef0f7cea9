"""Replay the forecasts that the serving loop would have produced over a historical period."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.clock import timestamp_literal, to_micros
from millwright.operators.blocks import BLOCK_KEY, pack_blocks, sliding_windows
from millwright.operators.evaluation import get_scaler_params
from millwright.operators.kernels import Record, map_rows
from millwright.operators.registry import in_force
from millwright.operators.scaling import zero_filled
from millwright.operators.series import order_series
from millwright.schemas import KEY, VERSION

_FORECAST_SCHEMA = f"""
    {KEY} string, {VERSION} string, data_min array<double>, data_max array<double>, made_at timestamp,
    origin_ts timestamp, predictions array<array<double>>, levels array<double>, last array<double>"""


def replay_forecast_cycles(
    readings: DataFrame,
    validity_intervals: DataFrame,
    shape: WindowShape,
    period: tuple[datetime, datetime],
    interval: timedelta,
    lookback: timedelta,
) -> DataFrame:
    """Return a forecast and its context statistics for each machine and cycle with a new reading.

    Cycles run at the multiples of `interval` after the period's start and up to its end. A cycle needs a full context
    within `lookback`, and uses the model active at the cycle time. Contexts are sliced from blocks, never shuffled.
    """
    length = shape.context_length
    interval_us = to_micros(interval)
    lookback_us = to_micros(lookback)

    def forecast_block(block: Record) -> Iterator[tuple]:
        cycle_times = (block.times[length - 1 :] // interval_us + 1) * interval_us
        next_times = np.append(
            block.times[length:],
            np.iinfo(np.int64).max if block.next_ts is None else block.next_ts,
        )
        mask = (next_times >= cycle_times) & (
            block.times[: len(cycle_times)] >= cycle_times - lookback_us
        )
        mask &= (cycle_times >= block.trained_at) & (
            block.retired_at is None or cycle_times < block.retired_at
        )
        data_min, data_range = get_scaler_params(block)
        contexts = sliding_windows(
            ((block.values - data_min) / data_range).clip(0, 1), length
        )[:, mask]
        end_indices = np.flatnonzero(mask) + length - 1
        model_fields = (
            block.workspace_id,
            block.model_version,
            block.data_min,
            block.data_max,
        )
        predictions = (contexts @ block.weights.T).transpose(1, 2, 0)
        columns = (
            cycle_times[mask],
            block.times[end_indices],
            predictions,
            contexts.mean(axis=2).T,
            block.values[:, end_indices].T,
        )
        return (
            (*model_fields, *row)
            for row in zip(*(values.tolist() for values in columns))
        )

    def is_model_active(first: Column, last: Column) -> Column:
        return in_force(first, F.timestamp_micros(F.unix_micros(last) + interval_us))

    series = order_series(readings)
    blocks = pack_blocks(series, length, zero_filled, with_times=True)
    # A block's last context is used only if no newer reading precedes its cycle, so look up the first one past the block.
    context_start = F.col("position") - (length - 1)
    next_readings = series.rows.filter(
        (context_start > 0) & (context_start % blocks.size == 0)
    )
    next_readings = next_readings.select(
        KEY,
        (blocks.block_of(context_start) - 1).alias("block_no"),
        F.col("ts").alias("next_ts"),
    )
    model_blocks = blocks.with_facts(validity_intervals, during=is_model_active).join(
        next_readings.hint("merge"), BLOCK_KEY, "left"
    )
    forecasts = map_rows(model_blocks, forecast_block, _FORECAST_SCHEMA)
    return forecasts.filter(
        (F.col("made_at") > timestamp_literal(period[0]))
        & (F.col("made_at") <= timestamp_literal(period[1]))
    )
