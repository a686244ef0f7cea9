"""Training data from a month of readings: per-machine eligibility and scaled windows packed into blocks."""

from collections.abc import Mapping
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.columns import named
from millwright.functions.numeric import floor_div
from millwright.operators.blocks import SeriesBlocks, pack_blocks
from millwright.operators.kernels import Record
from millwright.operators.measures import count_of, aggregate_measures
from millwright.operators.scaling import (
    by_own_range,
    channel_mean,
    channel_measures,
    scaler_arrays,
)
from millwright.operators.series import order_series
from millwright.schemas import CHANNELS, KEY

# Chronological split: this percentage of a machine's windows, oldest first, is for training and the rest for validation.
TRAIN_PERCENT = 80

STATUSES = ("success", "skipped", "failed")


def train_windows(span: int) -> Column:
    """Return the number of training windows in a series of `series_rows` rows."""
    return floor_div((F.col("series_rows") - (span - 1)) * TRAIN_PERCENT, 100)


def split_sizes(series_rows: int, span: int) -> tuple[int, int]:
    """Return the number of training and validation windows in a series."""
    window_count = series_rows - span + 1
    train_count = window_count * TRAIN_PERCENT // 100
    return train_count, window_count - train_count


def split_point(block: Record, span: int) -> int:
    """Return the index within a block at which validation windows start. It may be past the end of the block."""
    return max(0, split_sizes(block.series_rows, span)[0] - block.first_position)


@cache
def outcome_columns(span: int) -> Mapping[str, Column]:
    """Derive a machine's status, reason, record count and sequence count from `series_rows` and its channel measures."""
    record_count = F.col("series_rows")
    has_empty_channel = F.least(*(f"{name}_count" for name in CHANNELS)) == 0
    return {
        "status": F.when(record_count <= span, "skipped")
        .when(has_empty_channel, "failed")
        .otherwise("success"),
        "reason": F.when(record_count < span, "insufficient_data")
        .when(record_count == span, "no_sequences")
        .when(has_empty_channel, "empty_channel"),
        "records": record_count,
        "sequences": F.greatest(record_count - (span - 1), F.lit(0)),
    }


def get_expected_outcomes(readings: DataFrame, shape: WindowShape) -> DataFrame:
    """Return each machine's expected training outcome without training a model."""
    stats = aggregate_measures(
        readings, [KEY], {"series_rows": count_of(), **channel_measures()}
    )
    return stats.select(KEY, *named(outcome_columns(shape.span)))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count machines, records and sequences per status. Statuses with no machines get zero counts."""

    def aggregate_status(status: str) -> Column:
        metrics = {
            "workspaces": F.lit(1),
            "records": F.col("records"),
            "sequences": F.col("sequences"),
        }
        sums = {
            name: F.sum(F.when(F.col("status") == status, value))
            for name, value in metrics.items()
        }
        return F.struct(
            F.lit(status).alias("status"),
            *(F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()),
        )

    return outcomes.agg(
        F.array(*map(aggregate_status, STATUSES)).alias("statuses")
    ).select(F.inline("statuses"))


class TrainingSet:
    """Readings min-max scaled per machine, with missing values imputed from the machine's channel means.

    A single pass over the readings computes both the statistics and the slice offsets of every series. If
    `machines` is given, only those machines are included.
    """

    def __init__(
        self, readings: DataFrame, shape: WindowShape, machines: DataFrame | None = None
    ) -> None:
        self.shape = shape
        self._series = order_series(
            readings, totals=channel_measures(), machines=machines
        )

    def workspaces(self) -> DataFrame:
        """Return one row per machine with its expected outcome and scaler parameters."""
        return self._series.totals().select(
            KEY, *named(outcome_columns(self.shape.span)), *scaler_arrays()
        )

    def blocks(
        self, with_times: bool = False, trainable_only: bool = True
    ) -> SeriesBlocks:
        """Pack the scaled series into blocks. If untrainable machines are included, their empty channels are all null."""
        series = self._series
        if trainable_only:
            series = replace(
                series,
                rows=series.rows.filter(
                    outcome_columns(self.shape.span)["status"] == "success"
                ),
            )
        return pack_blocks(series, self.shape.span, _training_value, with_times)


@cache
def _training_value(name: str) -> Column:
    return by_own_range(name, channel_mean(name))
