"""Baseline mean and standard deviation per machine and channel, and anomaly scores relative to them.

Baselines use iterative sigma clipping: outliers are dropped and the mean is recomputed until no outliers
remain.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.channels import build_channel_array, feature_name
from millwright.functions.numeric import finite, is_finite
from millwright.operators.joins import join_dimension
from millwright.operators.kernels import Record, map_rows
from millwright.schemas import CHANNELS, KEY
from millwright.session import checkpoint_frame, get_tuning_value

# A value is an outlier if it is more than this many standard deviations, plus the tolerance, from the mean.
CLIP_SIGMAS, CLIP_SLACK = 3.0, 1e-9

# A reading scores 0.5 when the Euclidean norm of its per-channel z-scores equals this distance.
HALF_SCORE_DISTANCE = 6.0
# Minimum spread for scoring, relative to the baseline, so that noise on a near-constant channel is tolerated.
MIN_RELATIVE_SPREAD = 0.005

_CHANNEL_KEY = [KEY, "channel_no"]
_RESULT_COLUMNS = ("baseline", "spread", "kept", "dropped", "rounds")


def compute_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute `baseline`, `spread`, `kept`, `dropped` and `rounds` per machine and `channel_no` with a finite value.

    Sensors have a fixed resolution, so even a very long series has few distinct values, and a single task can clip
    its histogram. High-cardinality machines fall back to iterative aggregation.
    """
    max_cardinality = F.greatest(
        *(F.approx_count_distinct(name, rsd=0.2) for name in CHANNELS)
    )
    cardinalities = readings.groupBy(KEY).agg(max_cardinality.alias("variety"))
    high_cardinality_keys = checkpoint_frame(
        cardinalities.filter(
            F.col("variety")
            > get_tuning_value(readings.sparkSession, "histogramValues")
        ).select(KEY)
    )
    if high_cardinality_keys.isEmpty():
        return _clip_by_histogram(_explode_finite_values(readings))
    low_cardinality_df, high_cardinality_df = (
        _explode_finite_values(join_dimension(readings, high_cardinality_keys, how))
        for how in ("left_anti", "left_semi")
    )
    return _clip_by_histogram(low_cardinality_df).unionByName(
        _clip_by_aggregation(checkpoint_frame(high_cardinality_df))
    )


def with_feature_names(baselines: DataFrame) -> DataFrame:
    """Replace `channel_no` with the feature name in the output of `compute_clipped_baselines`."""
    return baselines.select(KEY, feature_name(), *_RESULT_COLUMNS)


def normal_profiles(readings: DataFrame) -> DataFrame:
    """Return one row per machine with `baselines` and `spreads` arrays. Channels with no finite values are null."""

    def pivot_channels(metric: str) -> Column:
        return build_channel_array(
            lambda name: F.max(
                F.when(F.col("channel_no") == CHANNELS.index(name), F.col(metric))
            )
        )

    by_machine = compute_clipped_baselines(readings).groupBy(KEY)
    return by_machine.agg(
        pivot_channels("baseline").alias("baselines"),
        pivot_channels("spread").alias("spreads"),
    )


def score_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an `anomaly_score` from 0 to 1 that increases with a reading's distance from its machine's profile.

    Missing values contribute nothing to the score, and machines without a profile score 0.
    """

    def squared_z_score(index: int, name: str) -> Column:
        baseline = F.col("baselines")[index]
        spread = F.greatest(
            F.col("spreads")[index], MIN_RELATIVE_SPREAD * F.abs(baseline), F.lit(1e-6)
        )
        return F.coalesce(F.pow((finite(name) - baseline) / spread, 2), F.lit(0.0))

    squared_distance = F.nanvl(
        sum(squared_z_score(*channel) for channel in enumerate(CHANNELS)), F.lit(np.inf)
    )
    score = 1 - HALF_SCORE_DISTANCE**2 / (HALF_SCORE_DISTANCE**2 + squared_distance)
    return (
        join_dimension(readings, profiles, "left")
        .withColumn("anomaly_score", score)
        .drop("baselines", "spreads")
    )


def _explode_finite_values(readings: DataFrame) -> DataFrame:
    return readings.select(
        KEY, F.posexplode(F.array(*CHANNELS)).alias("channel_no", "value")
    ).filter(is_finite("value"))


def _clip_by_histogram(values: DataFrame) -> DataFrame:
    def sigma_clip(histogram: Record) -> Iterator[tuple]:
        bin_values = histogram.levels
        counts = histogram.counts
        iterations = 0
        while True:
            num_inliers = counts.sum()
            mean = bin_values[0] + (bin_values - bin_values[0]) @ counts / num_inliers
            stddev = np.sqrt((bin_values - mean) ** 2 @ counts / num_inliers)
            is_outlier = np.abs(bin_values - mean) > CLIP_SIGMAS * stddev + CLIP_SLACK
            if not is_outlier.any():
                break
            bin_values = bin_values[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1
        yield histogram.workspace_id, histogram.channel_no, mean, stddev, num_inliers, histogram.counts.sum() - num_inliers, iterations

    bins = values.groupBy(*_CHANNEL_KEY, "value").count()
    histograms = bins.groupBy(*_CHANNEL_KEY).agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bins")
    )
    arrays = histograms.select(
        *_CHANNEL_KEY,
        F.col("bins.value").alias("levels"),
        F.col("bins.count").alias("counts"),
    )
    result_schema = (
        "baseline double, spread double, kept bigint, dropped bigint, rounds int"
    )
    return map_rows(
        arrays, sigma_clip, f"{KEY} string, channel_no int, {result_schema}"
    )


def _clip_by_aggregation(values: DataFrame) -> DataFrame:
    """Sigma-clip by iterative aggregation. Inliers always form an interval, so each pass narrows its bounds."""
    pending = checkpoint_frame(
        values.groupBy(*_CHANNEL_KEY).agg(
            F.count("*").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    max_deviation = CLIP_SIGMAS * F.col("spread") + CLIP_SLACK
    low = F.col("baseline") - max_deviation
    high = F.col("baseline") + max_deviation
    has_outliers = is_finite(max_deviation) & (
        (F.col("low") < low) | (F.col("high") > high)
    )
    converged = []
    while not converged or not pending.isEmpty():
        inliers = join_dimension(
            values, pending, on=_CHANNEL_KEY, spread_by=["value"]
        ).filter("value BETWEEN low AND high")
        stats = checkpoint_frame(
            inliers.groupBy(*_CHANNEL_KEY, "total").agg(
                F.avg("value").alias("baseline"),
                F.stddev_pop("value").alias("spread"),
                F.count("*").alias("kept"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        counts = {
            "dropped": F.col("total") - F.col("kept"),
            "rounds": F.lit(len(converged)),
        }
        converged.append(
            stats.filter(~has_outliers)
            .withColumns(counts)
            .select(*_CHANNEL_KEY, *_RESULT_COLUMNS)
        )
        pending = stats.filter(has_outliers).select(
            *_CHANNEL_KEY,
            "total",
            F.greatest("low", low).alias("low"),
            F.least("high", high).alias("high"),
        )
    return reduce(DataFrame.unionByName, converged)
