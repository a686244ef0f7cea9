"""Jobs that prepare readings as model inputs: imputation, scaling and windowing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    DEFAULT_AS_OF,
    MAX_RUNNING_GAP,
    SERVING_LOOKBACK,
    DEFAULT_PATCH_CONFIG,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    VALIDATION_LOOKBACK,
    PatchConfig,
    WindowShape,
)
from millwright.operators import scaling, sequences
from millwright.operators.forecasting import build_full_windows, explode_windows
from millwright.operators.registry import get_serving_models
from millwright.schemas import CHANNELS, KEY
from millwright.session import configured
from millwright.sources.layouts import WINDOW_LAYOUT
from millwright.sources.tables import OutputFolder, read_table, recent_readings


def impute_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
) -> DataFrame:
    """Impute missing values in the training lookback with the per-machine channel mean."""
    return scaling.fill_with_means(recent_readings(spark, data_dir, as_of, lookback))


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
) -> DataFrame:
    """Fit each machine's min-max scaler, which is also its historical range, and write the results to `scalers`."""
    scalers_df = scaling.fit_scalers(recent_readings(spark, data_dir, as_of, lookback))
    return OutputFolder(spark, output_dir).publish("scalers", scalers_df)


def scale_readings(
    spark: SparkSession, data_dir: str, *, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """Scale every reading with the scaler of its machine's serving model, clipped to [0, 1]."""
    serving_df = get_serving_models(read_table(spark, data_dir, "models"), shape)
    return scaling.to_model_inputs(read_table(spark, data_dir, "readings"), serving_df)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Write the training set to `sequences`: all sliding windows per channel, split 80/20 chronologically.

    Returns one row per written sequence, with a checksum in place of each array.
    """
    windows_df = sequences.build_sliding_sequences(
        recent_readings(spark, data_dir, as_of, lookback), shape
    )
    checksums = {
        "context_check": sequences.checksum("context", shape.context_length),
        "target_check": sequences.checksum("target", shape.horizon),
    }
    return (
        _publish_windows(output_dir, "sequences", windows_df)
        .withColumns(checksums)
        .drop("context", "target")
    )


def contiguous_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    max_gap: timedelta = MAX_RUNNING_GAP,
) -> DataFrame:
    """Write the training windows that span no downtime, including their values, to `contiguous_sequences`.

    Returns each window's timestamps and, as `block_no`, the number of the operating run that contains it.
    """
    windows_df = sequences.build_contiguous_sequences(
        recent_readings(spark, data_dir, as_of, lookback), shape, max_gap
    )
    written_df = OutputFolder(spark, output_dir).publish(
        "contiguous_sequences", windows_df
    )
    return written_df.select(
        KEY,
        "seq_no",
        F.col("run_no").alias("block_no"),
        "start_ts",
        "origin_ts",
        "end_ts",
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Split each machine's windows 80/20 chronologically, excluding validation rows from the scaler to avoid leakage."""
    return sequences.build_split_report(
        recent_readings(spark, data_dir, as_of, lookback), shape
    )


def patch_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    patching: PatchConfig = DEFAULT_PATCH_CONFIG,
) -> DataFrame:
    """Split every training context into overlapping patches and write them to `patches`.

    Returns the mean of each written patch across a channel's windows.
    """
    windows_df = sequences.build_sliding_sequences(
        recent_readings(spark, data_dir, as_of, lookback), shape, reusable=True
    )
    patches_df = sequences.extract_patches(windows_df, shape, patching)
    _publish_windows(output_dir, "patches", patches_df)
    # The written files repeat each value for every patch that contains it, so the source blocks are much cheaper to scan.
    return sequences.compute_patch_means(patches_df, patching)


def latest_context(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Return the readings in the context window for each machine's next forecast, oldest first."""
    contexts_df = build_full_windows(
        recent_readings(spark, data_dir, as_of, lookback), shape.context_length
    )
    return explode_windows(contexts_df).select(
        KEY, "row_no", "ts", "sensor_type", *CHANNELS
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = VALIDATION_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Split each machine's latest readings into a context (step <= 0) and held-out actuals (step >= 1)."""
    readings_df = explode_windows(
        build_full_windows(
            recent_readings(spark, data_dir, as_of, lookback), shape.span
        )
    )
    step = F.col("row_no") - shape.context_length
    split = F.when(step > 0, "actual").otherwise("context")
    return readings_df.select(
        KEY, step.alias("step"), split.alias("split"), "ts", *CHANNELS
    )


def _publish_windows(
    output_dir: str | None, name: str, windows_df: DataFrame
) -> DataFrame:
    # Parquet's legacy two-level lists write twice as fast as three-level ones, but can only be enabled via session config.
    with configured(
        windows_df.sparkSession, "spark.sql.parquet.writeLegacyFormat", "true"
    ):
        return OutputFolder(windows_df.sparkSession, output_dir).publish(
            name, windows_df, **WINDOW_LAYOUT
        )
