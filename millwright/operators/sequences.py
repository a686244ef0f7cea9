"""Materialised training windows for externally trained forecasters.

Windows are sliced from blocks in the task that writes them, so the 60x larger output is never shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.config import PatchConfig, WindowShape
from millwright.functions.channels import feature_name, explode_features
from millwright.functions.numeric import position_checksum
from millwright.operators.activity import sessionize_readings
from millwright.operators.measures import Measure, aggregate_measures
from millwright.operators.scaling import channel_mean, channel_measures
from millwright.operators.series import order_series
from millwright.operators.training_set import TrainingSet, train_windows
from millwright.schemas import CHANNELS, KEY
from millwright.session import checkpoint_frame

# Unlike a lambda, an unrolled sum is compiled by codegen, but only while the generated code stays small.
_MAX_UNROLL_LENGTH = 50
# The same code size limit caps the number of sums and counts in one aggregation.
_MAX_AGGREGATES = 48


def build_sliding_sequences(
    readings: DataFrame, shape: WindowShape, reusable: bool = False
) -> DataFrame:
    """Return every sliding window of each non-empty channel, with its scaled `context`, `target` and split label.

    If `reusable` is set, the blocks are checkpointed, so every action sees the same windows without rescanning
    the readings.
    """
    blocks = (
        TrainingSet(readings, shape).blocks(with_times=True, trainable_only=False).frame
    )
    if reusable:
        blocks = checkpoint_frame(blocks)
    channels = blocks.select("*", F.posexplode("values").alias("channel_no", "channel"))
    # A non-empty channel has no nulls. array_compact marks its elements as non-nullable, which saves Parquet
    # a definition level per value.
    non_empty_df = channels.filter(F.col("channel")[0].isNotNull()).withColumn(
        "channel", F.array_compact("channel")
    )
    windows = non_empty_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("channel") - shape.span))
    )
    seq_no = F.col("first_position") + F.col("offset")
    return windows.select(
        KEY,
        feature_name(),
        seq_no.alias("seq_no"),
        F.when(seq_no < train_windows(shape.span), "train")
        .otherwise("validation")
        .alias("split"),
        _row_timestamp(shape.context_length).alias("origin_ts"),
        _slice_context(F.col("channel"), shape).alias("context"),
        _slice_target(F.col("channel"), shape).alias("target"),
    )


def build_contiguous_sequences(
    readings: DataFrame, shape: WindowShape, max_gap: timedelta
) -> DataFrame:
    """Return the windows that fall within a single machine run, with a scaled `context` and `target` per channel.

    `run_no` numbers each machine's runs, and `seq_no` numbers its windows across all runs.
    """
    blocks = TrainingSet(readings, shape).blocks(with_times=True, trainable_only=False)
    preceding_runs = (
        Window.partitionBy(KEY)
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window_count = F.greatest(F.col("reading_count") - (shape.span - 1), F.lit(0))
    run_offset = F.coalesce(F.sum("reading_count").over(preceding_runs), F.lit(0))
    runs = sessionize_readings(readings, max_gap).select(
        KEY,
        "run_no",
        run_offset.alias("first_start"),
        (run_offset + run_window_count - 1).alias("last_start"),
        F.coalesce(F.sum(run_window_count).over(preceding_runs), F.lit(0)).alias(
            "first_seq_no"
        ),
    )
    first_start = F.col("first_start")
    last_start = F.col("last_start")
    block_start = F.col("first_position")
    run_blocks = runs.filter(first_start <= last_start).withColumn(
        "block_no",
        F.explode(
            F.sequence(blocks.block_of(first_start), blocks.block_of(last_start))
        ),
    )
    offsets = F.sequence(
        F.greatest(first_start - block_start, F.lit(0)).cast("int"),
        F.least(last_start - block_start, F.lit(blocks.size - 1)).cast("int"),
    )
    channels = [F.col("values")[index] for index in range(len(CHANNELS))]
    windows = blocks.join(run_blocks).withColumn("offset", F.explode(offsets))
    return windows.select(
        KEY,
        (F.col("first_seq_no") + block_start + F.col("offset") - first_start).alias(
            "seq_no"
        ),
        "run_no",
        _row_timestamp(1).alias("start_ts"),
        _row_timestamp(shape.context_length).alias("origin_ts"),
        _row_timestamp(shape.span).alias("end_ts"),
        F.array(*(_slice_context(channel, shape) for channel in channels)).alias(
            "context"
        ),
        F.array(*(_slice_target(channel, shape) for channel in channels)).alias(
            "target"
        ),
    )


def extract_patches(
    sequences: DataFrame, shape: WindowShape, patch_config: PatchConfig
) -> DataFrame:
    """Split each sequence's context into an array of overlapping patches, oldest first."""
    patches = [
        F.slice("context", start + 1, patch_config.patch_length)
        for start in patch_config.starts(shape.context_length)
    ]
    return sequences.select(
        KEY, "feature", "seq_no", "split", F.array(*patches).alias("patches")
    )


def compute_patch_means(patches_df: DataFrame, patch_config: PatchConfig) -> DataFrame:
    """Average each patch element-wise over all windows per machine and channel. Patches must have no missing values.

    The group lookup costs more than summing a patch, so each row aggregates a batch of adjacent patches.
    """
    positions = range(patch_config.patch_length)
    batch_offsets = range(max(1, _MAX_AGGREGATES // (patch_config.patch_length + 1)))
    batch_starts = F.sequence(
        F.lit(0), F.greatest(F.size("patches") - 1, F.lit(0)), F.lit(len(batch_offsets))
    )

    def average_patch(offset: int) -> Column:
        index = F.col("first_patch") + offset
        patch = F.get("patches", index)
        means = [
            F.try_divide(F.sum(F.get(patch, i)), F.count(patch)).alias(f"v{i + 1}_mean")
            for i in positions
        ]
        return F.struct(
            (index + 1).alias("patch_no"), F.count(patch).alias("windows"), *means
        )

    batches = patches_df.select(
        KEY, "feature", "patches", F.explode(batch_starts).alias("first_patch")
    )
    means = batches.groupBy(KEY, "feature", "first_patch").agg(
        F.array(*map(average_patch, batch_offsets)).alias("means")
    )
    return means.select(KEY, "feature", F.inline("means")).filter(F.col("windows") > 0)


def checksum(array_col: str, length: int) -> Column:
    """Return the position-weighted sum of an array. Unlike a plain sum, it is sensitive to element order."""
    if length > _MAX_UNROLL_LENGTH:
        return position_checksum(array_col)
    return F.expr(
        " + ".join(
            f"{index + 1}D * get({array_col}, {index})" for index in range(length)
        )
    )


def build_split_report(readings: DataFrame, shape: WindowShape) -> DataFrame:
    """Report each machine's train/validation split, with channel statistics from training rows only to avoid leakage.

    A validation window is clean if it shares no row with a training window.
    """
    train_count = train_windows(shape.span)
    validation_count = F.col("series_rows") - (shape.span - 1) - train_count
    train_df = order_series(readings).rows.filter(
        (train_count > 0) & (F.col("position") < train_count + shape.span - 1)
    )
    measures = {"train_end_ts": Measure(F.max, F.col("ts")), **channel_measures()}

    def build_stats_columns(_: int, name: str) -> dict[str, Column]:
        return {
            "train_min": F.col(f"{name}_min"),
            "train_max": F.col(f"{name}_max"),
            "train_mean": channel_mean(name),
        }

    feature_stats = aggregate_measures(train_df, [KEY, "series_rows"], measures).select(
        "*", explode_features(build_stats_columns)
    )
    return feature_stats.select(
        KEY,
        "feature",
        train_count.alias("train_windows"),
        validation_count.alias("validation_windows"),
        F.greatest(validation_count - (shape.span - 1), F.lit(0)).alias(
            "clean_validation_windows"
        ),
        "train_end_ts",
        "train_min",
        "train_max",
        "train_mean",
    )


def _row_timestamp(row_no: int) -> Column:
    return F.col("times")[F.col("offset") + (row_no - 1)]


def _slice_context(channel: Column, shape: WindowShape) -> Column:
    return F.slice(channel, F.col("offset") + 1, shape.context_length)


def _slice_target(channel: Column, shape: WindowShape) -> Column:
    return F.slice(channel, F.col("offset") + (shape.context_length + 1), shape.horizon)
