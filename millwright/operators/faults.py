"""Inject synthetic faults, count fault labels and evaluate a detector against them."""

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.channels import build_channel_columns
from millwright.functions.columns import named
from millwright.functions.numeric import finite, percent_of
from millwright.operators.blocks import pack_blocks, sliding_windows
from millwright.operators.joins import join_dimension
from millwright.operators.kernels import Record, map_rows
from millwright.operators.measures import merge_aggregates, count_of, aggregate_measures
from millwright.operators.scaling import by_own_range, channel_measures
from millwright.operators.series import order_series
from millwright.schemas import DELIVERY_COLUMNS, KEY
from millwright.session import checkpoint_frame

NORMAL = "normal"
FAULT_TYPES = ("high_current", "vibration", "overheating")


class FaultEffect(NamedTuple):
    """A fault's effect on a channel: the baseline is multiplied or increased by a uniform random value."""

    fault_type: str
    multiplies: bool
    low: float
    high: float
    decimals: int


# The fault type that affects each channel, and its effect.
FAULT_EFFECTS = {
    "motor_current": FaultEffect("high_current", True, 1.5, 2.0, 2),
    "acc_x": FaultEffect("vibration", True, 2.0, 3.0, 3),
    "acc_y": FaultEffect("vibration", True, 2.0, 3.0, 3),
    "acc_z": FaultEffect("vibration", True, 2.0, 3.0, 3),
    "temp_a": FaultEffect("overheating", False, 10.0, 20.0, 1),
    "temp_b": FaultEffect("overheating", False, 10.0, 20.0, 1),
}


def inject_synthetic_faults(
    readings: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Inject labelled faults into roughly `fraction` of the readings, using each machine's mean as the baseline.

    Random values are hashes of the seed and the delivery columns, so they are deterministic across input
    partitionings and retries.
    """

    def hash_uniform(salt: str) -> Column:
        hash_value = F.xxhash64(
            F.lit(f"{seed}/{salt}"), F.col("sensor_type").isNull(), *DELIVERY_COLUMNS
        )
        return F.shiftrightunsigned(hash_value, 11) / float(2**53)

    def apply_fault(_: int, name: str) -> Column:
        effect = FAULT_EFFECTS[name]
        baseline = F.col(f"{name}_baseline")
        magnitude = effect.low + (effect.high - effect.low) * hash_uniform(name)
        fault_value = F.round(
            baseline * magnitude if effect.multiplies else baseline + magnitude,
            effect.decimals,
        )
        return F.when(F.col("fault_type") == effect.fault_type, fault_value).otherwise(
            F.col(name)
        )

    means = build_channel_columns(
        lambda _, name: F.coalesce(F.avg(finite(name)), F.lit(0.0)), "_baseline"
    )
    fault_type = F.get(
        F.lit(list(FAULT_TYPES)), (hash_uniform("kind") * len(FAULT_TYPES)).cast("int")
    )
    labelled = readings.withColumn(
        "fault_type", F.when(hash_uniform("hit") < fraction, fault_type)
    )
    baselines = checkpoint_frame(readings.groupBy(KEY).agg(*means))
    return join_dimension(labelled, baselines).select(
        *DELIVERY_COLUMNS, *build_channel_columns(apply_fault), "fault_type"
    )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct labels with a non-null `fault_type`."""
    return labels.filter(F.col("fault_type").isNotNull()).distinct()


def join_labels(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join fault labels on machine and timestamp. Keys skewed by a stuck clock are distributed across tasks."""
    return join_dimension(
        df,
        checkpoint_frame(get_valid_labels(labels)),
        how,
        on=[KEY, "ts"],
        spread_by=df.columns,
        fact_bytes=64,
    )


def count_faults(labels: DataFrame) -> DataFrame:
    """Count labels and faults by type, per machine and for the whole fleet."""
    label = F.col("fault_type")
    measures = {
        "labelled": count_of(),
        "faults": count_of(label != NORMAL),
        **{fault_type: count_of(label == fault_type) for fault_type in FAULT_TYPES},
    }
    machine_counts = aggregate_measures(get_valid_labels(labels), [KEY], measures)
    fleet_counts = (
        merge_aggregates(machine_counts, [], measures)
        .fillna(0)
        .withColumn(KEY, F.lit(None).cast("string"))
    )
    all_counts = machine_counts.withColumn("scope", F.lit("workspace")).unionByName(
        fleet_counts.withColumn("scope", F.lit("fleet"))
    )
    return all_counts.select(
        "scope",
        KEY,
        *measures,
        percent_of(F.col("faults"), F.col("labelled")).alias("fault_pct"),
    )


def compute_deviation_scores(readings: DataFrame, lookback: int) -> DataFrame:
    """Score each reading by its absolute deviation from the rolling mean of the previous `lookback` readings.

    Deviations are normalised by the machine's range, and the score is the maximum across channels. A missing value
    has a deviation of 0.
    """

    def score_block(block: Record) -> Iterator[tuple]:
        preceding = block.values[:, :-1]
        valid_counts = sliding_windows(~np.isnan(preceding), lookback).sum(axis=-1)
        rolling_mean = sliding_windows(np.nan_to_num(preceding), lookback).sum(
            axis=-1
        ) / np.where(valid_counts, valid_counts, np.nan)
        deviation = np.nan_to_num(
            np.abs(block.values[:, lookback:] - rolling_mean)
        ).max(axis=0)
        return zip(
            repeat(block.workspace_id),
            block.times[lookback:].tolist(),
            deviation.round(9).tolist(),
        )

    series = order_series(readings, totals=channel_measures())
    blocks = pack_blocks(series, lookback + 1, by_own_range, with_times=True)
    return map_rows(
        blocks.frame, score_block, f"{KEY} string, ts timestamp, score double"
    )


def evaluate_alert_thresholds(
    scores: DataFrame, labels: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of alerting on scores above each threshold."""
    alert_measures = {
        f"alerts_{index}": count_of(F.col("score") > threshold)
        for index, threshold in enumerate(thresholds)
    }
    labelled_counts = join_labels(
        aggregate_measures(
            scores, [KEY, "ts"], {"readings": count_of(), **alert_measures}
        ),
        labels,
    )
    is_fault = F.col("fault_type") != NORMAL

    def build_confusion_matrix(threshold: float, positives: Column) -> Column:
        negatives = F.col("readings") - positives
        cells = {
            "tp": (is_fault, positives),
            "fp": (~is_fault, positives),
            "fn": (is_fault, negatives),
            "tn": (~is_fault, negatives),
        }
        counts = {
            name: F.coalesce(F.sum(F.when(*cell)), F.lit(0))
            for name, cell in cells.items()
        }
        return F.struct(F.lit(float(threshold)).alias("threshold"), *named(counts))

    matrices = labelled_counts.agg(
        F.array(
            *map(build_confusion_matrix, thresholds, map(F.col, alert_measures))
        ).alias("table")
    )
    precision, recall = (
        F.try_divide("tp", F.col("tp") + F.col(error_col)) for error_col in ("fp", "fn")
    )
    return matrices.select(F.inline("table")).withColumns(
        {"alert_precision": precision, "alert_recall": recall}
    )
