"""Serving jobs that generate forecasts and build dashboard datasets from published forecasts."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    CYCLE_INTERVAL,
    DEFAULT_AS_OF,
    LONG_WINDOW_SHAPE,
    SERVING_LOOKBACK,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    WindowShape,
)
from millwright.functions.channels import build_channel_columns
from millwright.functions.clock import as_utc, timestamp_literal
from millwright.functions.numeric import position_checksum, total
from millwright.operators import anomalies, forecasting, published, registry
from millwright.operators.registry import (
    MODEL_KEY,
    get_serving_models,
    find_unserved_machines,
)
from millwright.operators.replay import replay_forecast_cycles
from millwright.operators.series import get_latest_rows
from millwright.schemas import CHANNELS, FEATURES, KEY, VERSION
from millwright.session import checkpoint_frame, run_concurrently
from millwright.sources.layouts import (
    ANOMALY_LAYOUT,
    CSV_LAYOUT,
    FORECAST_LAYOUT,
    JSON_LAYOUT,
    add_date_column,
)
from millwright.sources.model_folder import read_model_files
from millwright.sources.saved_models import save_models
from millwright.sources.tables import (
    OutputFolder,
    has_table,
    filter_by_workspaces,
    read_lookback,
    read_table,
    recent_readings,
)

_END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


def forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Run one serving cycle, forecasting the next readings of each active machine with its serving model.

    Forecasts and their anomaly scores are appended to `forecast_log` idempotently, so rerunning a cycle adds no rows.
    Active machines without a model or a full context window are written to `skipped_workspaces`.
    """
    output = OutputFolder(spark, output_dir)
    readings = recent_readings(spark, data_dir, as_of, lookback)
    serving_models = get_serving_models(read_table(spark, data_dir, "models"), shape)
    made_at = timestamp_literal(as_of)
    run_date = as_utc(as_of).date()

    model_inputs = forecasting.join_models(
        forecasting.build_full_windows(readings, shape.context_length), serving_models
    )
    log_entries = anomalies.to_forecast_log_entries(
        anomalies.make_forecasts(model_inputs, made_at)
    )
    forecast_log = output.table("forecast_log", **FORECAST_LAYOUT)
    skipped_machines = find_unserved_machines(
        readings, serving_models, shape
    ).withColumn("made_at", made_at)
    run_concurrently(
        spark,
        lambda: forecast_log.insert_new(
            add_date_column(log_entries, "made_at"), published.FORECAST_KEY
        ),
        lambda: output.table("skipped_workspaces").replace(skipped_machines),
    )
    cycle_forecasts = forecast_log.read_dates(run_date, run_date).filter(
        F.col("made_at") == made_at
    )
    return forecasting.forecast_rows(cycle_forecasts, VERSION, "origin_ts")


def serve_mixed_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
) -> DataFrame:
    """Forecast each machine with its latest usable model, using that model's saved context length and horizon.

    Models are read from the `models` registry in the output folder, where training saves them. Models in `model_dir`
    or a `model_files` table are imported into the registry first. Invalid models are written to `unusable_models`, and
    machines with fewer readings than their model's context length to `short_contexts`.
    """
    output = OutputFolder(spark, output_dir)
    models_table = output.table("models")
    if (
        model_dir
        or has_table(spark, data_dir, "model_files")
        or not models_table.exists()
    ):
        parsed_models = checkpoint_frame(
            registry.parse_model_files(
                read_model_files(spark, data_dir, model_dir), shape=None
            )
        )
        save_models(models_table, parsed_models.filter(F.col("status") == "ok"))
        output.table("unusable_models").replace(
            parsed_models.filter(F.col("status") != "ok").select(*MODEL_KEY, "status")
        )
    serving_models = checkpoint_frame(
        get_latest_rows(
            models_table.read().filter(
                registry.has_scaler() & registry.matches_declared_shape()
            ),
            1,
            [VERSION],
        )
    )
    model_inputs = checkpoint_frame(
        forecasting.build_model_windows(
            recent_readings(spark, data_dir, as_of, lookback), serving_models
        )
    )
    model_inputs = model_inputs.withColumn(
        "points", F.greatest(F.size("window"), F.lit(0))
    )
    has_short_context = F.col("points") < F.col("context_length")
    output.table("short_contexts").replace(
        model_inputs.filter(has_short_context).select(
            *MODEL_KEY, "context_length", "points"
        )
    )
    predictions = forecasting.predict(forecasting.scale_channels())
    forecasts = model_inputs.filter(~has_short_context).select(
        "*", forecasting.origin_ts(), predictions
    )
    return forecasting.forecast_rows(
        forecasts, VERSION, "context_length", "horizon", "origin_ts"
    )


def replay_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    period: timedelta = TRAINING_LOOKBACK,
    interval: timedelta = CYCLE_INTERVAL,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Backfill `forecast_log` and `anomaly_log` for the `period` ending at `as_of`, e.g. after a serving outage.

    A machine is forecast in each cycle that follows one of its readings, using the model active at that time. Log
    entries within the period are overwritten and all others are preserved. Returns the checksum, maximum score and
    anomaly count of each forecast.
    """
    end = as_utc(as_of)
    start = end - period
    readings = read_lookback(spark, data_dir, "readings", end, period + lookback)
    validity_intervals = registry.get_validity_intervals(
        read_table(spark, data_dir, "models"), shape
    )
    forecasts = checkpoint_frame(
        replay_forecast_cycles(
            readings, validity_intervals, shape, (start, end), interval, lookback
        )
    )
    made_in_period, logged_in_period = (
        (F.col(ts_col) > timestamp_literal(start))
        & (F.col(ts_col) <= timestamp_literal(end))
        for ts_col in ("made_at", "logged_at")
    )

    output = OutputFolder(spark, output_dir)
    forecast_log = output.table("forecast_log", **FORECAST_LAYOUT)
    anomaly_entries = add_date_column(
        anomalies.to_anomaly_entries(forecasts), "origin_ts"
    )
    forecast_log.replace_where(
        made_in_period,
        add_date_column(anomalies.to_forecast_log_entries(forecasts), "made_at"),
        start.date(),
        end.date(),
    )
    output.table("anomaly_log", **ANOMALY_LAYOUT).replace_where(
        logged_in_period, anomaly_entries, (start - lookback).date(), end.date()
    )
    return (
        forecast_log.read_dates(start.date(), end.date())
        .filter(made_in_period)
        .select(
            KEY,
            F.col("made_at").alias("cycle_ts"),
            VERSION,
            "origin_ts",
            position_checksum(F.transform("predictions", total)).alias(
                "prediction_check"
            ),
            F.array_max("anomaly_scores").alias("max_score"),
            anomalies.count_flagged_channels().alias("anomalies"),
        )
    )


def extended_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    steps: int = LONG_WINDOW_SHAPE.horizon,
) -> DataFrame:
    """Forecast `steps` ahead autoregressively, feeding each machine's predictions back into its model."""
    readings = read_lookback(spark, data_dir, "readings", as_of, lookback)
    windows = forecasting.build_full_windows(readings, shape.context_length)
    model_inputs = forecasting.join_models(
        windows, get_serving_models(read_table(spark, data_dir, "models"), shape)
    )
    return forecasting.forecast_rows(
        forecasting.forecast_autoregressive(model_inputs, steps)
    )


def fleet_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Build a dashboard card with end values, trends, score and status for each machine that has a serving model.

    Each refresh fully overwrites the `fleet_cards` table.
    """
    modelled_machines = get_serving_models(
        read_table(spark, data_dir, "models"), shape
    ).select(KEY)
    cards = published.build_health_cards(
        modelled_machines, _read_forecast_log(spark, data_dir)
    )
    return OutputFolder(spark, output_dir).publish("fleet_cards", cards)


def forecast_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workspaces: Sequence[str] | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Look up the forecast for each of `workspaces` as of `at` (default: latest), reporting those that have none.

    If `workspaces` is omitted, the lookups are taken from `fault_labels`. Results are written to `forecast_answers`
    with an array of values per feature, and returned with a checksum of each array.
    """
    if workspaces is None:
        lookups = read_table(spark, data_dir, "fault_labels").select(
            KEY, timestamp_literal(at) if at else "ts"
        )
    else:
        workspace_ids = F.explode(F.lit(list(workspaces)).cast("array<string>"))
        lookups = spark.range(1).select(
            workspace_ids, timestamp_literal(at or _END_OF_TIME)
        )
    forecast_log = filter_by_workspaces(
        read_table(spark, data_dir, "forecast_log", last=at and as_utc(at).date()),
        workspaces,
    )
    results = published.lookup_forecasts_as_of(
        lookups.toDF(KEY, "asked_at"), forecast_log
    )
    results = results.withColumn(
        "asked_at", F.nullif("asked_at", timestamp_literal(_END_OF_TIME))
    )
    checksums = build_channel_columns(
        lambda index, _: position_checksum(F.col("predictions")[FEATURES[index]]),
        "_check",
    )
    published_results = OutputFolder(spark, output_dir).publish(
        "forecast_answers", results
    )
    return published_results.select(
        KEY, "asked_at", "status", "made_at", VERSION, "horizon", *checksums
    )


def forecast_by_feature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Write each machine's latest forecast to `forecast_documents` as JSON with an array per feature.

    Returns the written documents, read back and flattened to one row per feature and step.
    """
    documents = published.to_documents(
        published.latest_forecasts(
            filter_by_workspaces(_read_forecast_log(spark, data_dir), workspaces)
        )
    )
    published_documents = OutputFolder(spark, output_dir).publish(
        "forecast_documents", documents, **JSON_LAYOUT
    )
    return published.flatten_documents(published_documents)


def unscale_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all logged forecasts to physical units (amperes, g, degrees) and write them to `physical_forecasts`.

    Forecasts whose model has no valid scaler are kept with null values.
    """
    forecasts = published.deduplicate_forecasts(_read_forecast_log(spark, data_dir))
    forecasts_with_scaler = published.join_scaler(
        forecasts, read_table(spark, data_dir, "models")
    )
    physical_steps = forecasting.to_physical_steps(forecasts_with_scaler).select(
        KEY, "made_at", "step", VERSION, *CHANNELS
    )
    return OutputFolder(spark, output_dir).publish("physical_forecasts", physical_steps)


def horizon_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's predicted value at the final step of each machine's latest forecast."""
    latest_forecasts = published.latest_forecasts(_read_forecast_log(spark, data_dir))
    return published.get_end_values(
        published.join_scaler(latest_forecasts, read_table(spark, data_dir, "models"))
    )


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every channel of every logged forecast as rising, falling or stable."""
    return published.compute_trends(_read_forecast_log(spark, data_dir))


def report_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format each machine's latest forecast as chart labels and write them to the CSV table `forecast_report`."""
    labels = published.to_display_labels(
        published.latest_forecasts(_read_forecast_log(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).publish(
        "forecast_report", labels, **CSV_LAYOUT
    )


def machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a machine status from each logged forecast's alert text or scores, and flag status changes."""
    return published.build_status_history(_read_forecast_log(spark, data_dir))


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")
