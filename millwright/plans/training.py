"""Jobs that train forecasters.

Runs are versioned by their as-of time. Each job persists its outcomes per machine, so a rerun trains only
the remaining machines and never saves a duplicate version. A rerun with different settings is rejected.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    DEFAULT_AS_OF,
    LONG_WINDOW_SHAPE,
    DEFAULT_PATCH_CONFIG,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    PatchConfig,
    WindowShape,
)
from millwright.functions.numeric import zero_if_negligible
from millwright.learning import linear
from millwright.learning.holdout import forecast_holdout, split_holdout
from millwright.learning.lines import fit_simple_regressions
from millwright.learning.runs import (
    to_registry_rows,
    run_resumable_training,
    filter_successful_fits,
    with_run_version,
)
from millwright.operators import forecasting
from millwright.operators.joins import join_dimension
from millwright.operators.loss_logs import replay_early_stopping
from millwright.operators.measures import aggregate_measures
from millwright.operators.registry import MODEL_KEY
from millwright.operators.scaling import channel_measures, scaler_arrays
from millwright.operators.training_set import (
    TrainingSet,
    count_outcomes,
    get_expected_outcomes,
)
from millwright.schemas import KEY, VERSION
from millwright.session import checkpoint_frame
from millwright.sources.tables import OutputFolder, read_table, recent_readings


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    waves: int = 1,
) -> DataFrame:
    """Run monthly training: fit a forecaster for every machine with readings and return each outcome.

    New model versions are appended to `models`. Outcomes are written to `training_runs`, and counts per status
    to `training_totals`. A machine that is skipped or fails does not affect the others.
    """
    output = OutputFolder(spark, output_dir)
    outcomes = run_resumable_training(
        recent_readings(spark, data_dir, as_of, lookback),
        lambda pending: linear.fit_forecasters(TrainingSet(pending, shape)),
        output.table("training_runs"),
        as_of,
        waves,
        lookback=lookback,
        shape=shape,
    )
    output.table("models").insert_new(to_registry_rows(outcomes), MODEL_KEY)
    output.table("training_totals").upsert(
        with_run_version(count_outcomes(outcomes), as_of), [VERSION]
    )
    saved_version = F.when(F.col("status") == "success", F.col(VERSION)).alias(VERSION)
    return outcomes.select(
        KEY,
        "status",
        "reason",
        "records",
        "sequences",
        saved_version,
        "train_loss",
        "val_loss",
    )


def training_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Count the machines that the monthly run would train, skip or fail on, without training any."""
    return count_outcomes(
        get_expected_outcomes(recent_readings(spark, data_dir, as_of, lookback), shape)
    )


def ridge_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    penalties: Sequence[float] = (0.1, 1.0, 10.0),
    registry: str = "ridge_models",
) -> DataFrame:
    """Grid search ridge `penalties` per machine and save the model with the lowest validation loss to `registry`."""
    output = OutputFolder(spark, output_dir)
    outcomes = run_resumable_training(
        recent_readings(spark, data_dir, as_of, lookback),
        lambda pending: linear.search_ridge_penalties(
            TrainingSet(pending, shape), penalties
        ),
        output.table("ridge_runs"),
        as_of,
        lookback=lookback,
        shape=shape,
        penalties=list(penalties),
    )
    output.table(registry).insert_new(to_registry_rows(outcomes), MODEL_KEY)
    return outcomes.select(KEY, F.inline("trials"))


def regression_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Fit a linear regression on the latest value per machine, channel and step; save with scalers to `line_models`."""
    outcomes = run_resumable_training(
        recent_readings(spark, data_dir, as_of, lookback),
        lambda pending: fit_simple_regressions(TrainingSet(pending, shape)),
        OutputFolder(spark, output_dir).table("line_models"),
        as_of,
        lookback=lookback,
        shape=shape,
    )
    regressions = outcomes.select(KEY, F.inline("lines"))
    return regressions.withColumns(
        {
            name: zero_if_negligible(F.col(name))
            for name in ("slope", "intercept", "val_mse")
        }
    )


def gradient_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    patching: PatchConfig = DEFAULT_PATCH_CONFIG,
    epochs: int = 20,
    registry: str = "patch_models",
) -> DataFrame:
    """Train a linear model on patch means per machine with AdamW, save it to `registry`, and return epoch losses."""
    output = OutputFolder(spark, output_dir)
    outcomes = run_resumable_training(
        recent_readings(spark, data_dir, as_of, lookback),
        lambda pending: linear.fit_patch_forecasters(
            TrainingSet(pending, shape), patching, epochs
        ),
        output.table("patch_runs"),
        as_of,
        lookback=lookback,
        shape=shape,
        patching=patching,
        epochs=epochs,
    )
    output.table(registry).insert_new(to_registry_rows(outcomes), MODEL_KEY)
    return _explode_loss_history(outcomes).drop(VERSION)


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    max_epochs: int = 20,
    patience: int = 5,
    waves: int = 4,
    registry: str = "early_stopped_models",
) -> DataFrame:
    """Train a model per machine with early stopping on validation loss, and save the best epoch to `registry`.

    Machines are trained and saved in `waves` batches, and losses are written to `epoch_losses`. Returns one row per
    epoch up to `max_epochs`, with null losses for epochs that did not run.
    """
    output = OutputFolder(spark, output_dir)
    outcomes = run_resumable_training(
        recent_readings(spark, data_dir, as_of, lookback),
        lambda pending: linear.descend_until_stalled(
            TrainingSet(pending, shape), max_epochs, patience
        ),
        output.table("early_stopped_runs"),
        as_of,
        waves,
        lookback=lookback,
        shape=shape,
        max_epochs=max_epochs,
        patience=patience,
    )
    output.table(registry).insert_new(to_registry_rows(outcomes), MODEL_KEY)
    output.table("epoch_losses").insert_new(_explode_loss_history(outcomes), MODEL_KEY)
    epochs = filter_successful_fits(outcomes).withColumn(
        "epoch_no", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    losses = epochs.withColumn("losses", F.try_element_at("history", "epoch_no"))
    is_best = F.col("epoch_no") == F.col("best_epoch")
    return losses.select(
        KEY, "epoch_no", "train_windows", "losses.*", is_best.alias("is_best")
    )


def early_stopping(
    spark: SparkSession, data_dir: str, *, patiences: Sequence[int] = (2, 5)
) -> DataFrame:
    """Simulate early stopping on logged training runs, returning the stop epoch and best epoch for each patience."""
    return replay_early_stopping(read_table(spark, data_dir, "epoch_losses"), patiences)


def train_long_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = LONG_WINDOW_SHAPE,
) -> DataFrame:
    """Train long-horizon models for machines with enough history and save them to `long_models`."""
    outcomes = _get_or_train_long_models(
        recent_readings(spark, data_dir, as_of, lookback),
        output_dir,
        as_of,
        lookback,
        shape,
    )
    return outcomes.select(
        KEY, "status", "records", "sequences", "naive_loss", "val_loss"
    )


def long_horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = LONG_WINDOW_SHAPE,
) -> DataFrame:
    """Forecast the full horizon in a single pass with the models in `long_models`, training any that are missing."""
    readings = recent_readings(spark, data_dir, as_of, lookback)
    models = filter_successful_fits(
        _get_or_train_long_models(readings, output_dir, as_of, lookback, shape)
    )
    windows = forecasting.build_full_windows(
        join_dimension(readings, models.select(KEY), "left_semi"), shape.context_length
    )
    model_inputs = forecasting.join_models(windows, models).select(
        "*", linear.unpooled_weights()
    )
    forecasts = model_inputs.select(
        "*", forecasting.origin_ts(), forecasting.predict(forecasting.scale_channels())
    )
    return forecasting.forecast_rows(forecasts, VERSION, "origin_ts")


def train_and_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    min_history: int = 110,
) -> DataFrame:
    """Hold out each machine's latest readings, train on the rest, and backtest the model read from `holdout_models`."""
    history, holdout_windows = split_holdout(
        recent_readings(spark, data_dir, as_of, lookback), shape
    )
    outcomes = run_resumable_training(
        history,
        lambda pending: linear.fit_forecasters(
            TrainingSet(pending, shape), validate=False
        ).drop("val_loss"),
        OutputFolder(spark, output_dir).table("holdout_models"),
        as_of,
        lookback=lookback,
        shape=shape,
    )
    return forecast_holdout(
        holdout_windows,
        filter_successful_fits(outcomes).filter(F.col("records") >= min_history),
        shape,
    )


def cold_start_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Train a global forecaster on machines that have a model, save it to `fleet_model`, and evaluate it on the rest.

    Returns the held-out readings and their forecasts for each machine without a model.
    """
    readings = forecasting.zero_fill_readings(
        recent_readings(spark, data_dir, as_of, lookback)
    )
    modelled_machines = checkpoint_frame(
        read_table(spark, data_dir, "models").select(KEY).distinct()
    )
    weights = linear.fit_fleet_forecaster(
        TrainingSet(readings, shape, modelled_machines)
    )
    fleet_model = OutputFolder(spark, output_dir).publish(
        "fleet_model", with_run_version(weights, as_of)
    )

    # Cold-start machines are usually few enough to broadcast. If not, the checkpoint limits the join to one shuffle.
    cold_start_machines = checkpoint_frame(
        readings.select(KEY)
        .distinct()
        .join(modelled_machines.hint("merge"), KEY, "left_anti")
    )
    history, holdout_windows = split_holdout(
        checkpoint_frame(
            join_dimension(readings, cold_start_machines, "left_semi", fact_bytes=32)
        ),
        shape,
    )
    channel_stats = aggregate_measures(history, [KEY], channel_measures())
    models = channel_stats.select(
        KEY, *scaler_arrays(), fleet_model.select("weights").scalar().alias("weights")
    )
    return forecast_holdout(holdout_windows, models, shape)


def _get_or_train_long_models(
    readings: DataFrame,
    output_dir: str | None,
    as_of: datetime,
    lookback: timedelta,
    shape: WindowShape,
) -> DataFrame:
    return run_resumable_training(
        readings,
        lambda pending: linear.fit_long_forecasters(TrainingSet(pending, shape)),
        OutputFolder(readings.sparkSession, output_dir).table("long_models"),
        as_of,
        lookback=lookback,
        shape=shape,
    )


def _explode_loss_history(outcomes: DataFrame) -> DataFrame:
    epochs = outcomes.select(
        *MODEL_KEY, F.posexplode("history").alias("index", "losses")
    )
    return epochs.select(*MODEL_KEY, (F.col("index") + 1).alias("epoch_no"), "losses.*")
