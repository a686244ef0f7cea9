"""Streaming jobs.

Each job streams new files from a table in `data_dir` and writes its tables and checkpoint to `output_dir`. When
restarted with the same `output_dir`, it resumes from the checkpoint. It returns the contents of its output table when
the stream ends; the result does not depend on arrival order or micro-batch boundaries.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    CYCLE_INTERVAL,
    DEFAULT_AS_OF,
    SERVING_LOOKBACK,
    DEFAULT_DECODING_CONFIG,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    DecodingConfig,
    WindowShape,
)
from millwright.functions.clock import make_clock, format_model_version
from millwright.functions.numeric import total
from millwright.learning.linear import fit_forecasters
from millwright.learning.runs import (
    to_registry_rows,
    compare_candidates,
    run_resumable_training,
)
from millwright.operators.forecasting import forecast_rows
from millwright.operators.hourly import hourly_report
from millwright.operators.messages import build_progress_report
from millwright.operators.registry import (
    MODEL_KEY,
    get_serving_models,
    get_validity_intervals,
)
from millwright.operators.training_set import TrainingSet
from millwright.schemas import CHANNELS, KEY, VERSION
from millwright.sources.layouts import DATE_LAYOUT, DATE_COLUMN, READING_LAYOUT
from millwright.sources.outputs import OutputTable
from millwright.sources.readings import ReadingStore
from millwright.sources.saved_models import sync_registry
from millwright.sources.tables import (
    OutputFolder,
    drop_missing_workspace_ids,
    read_table,
    recent_readings,
    stream_files,
    table_path,
)
from millwright.streaming import rollups
from millwright.streaming.forecasts import (
    make_anomaly_log_handler,
    make_latest_forecast_handler,
)
from millwright.streaming.ingest import IngestHandler, deduplicate_stream
from millwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_alongside,
)
from millwright.streaming.serving import (
    ForecastStateTable,
    ForecastPublisher,
    StatusTracker,
)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
    source_format: str = "parquet",
    store: str | None = None,
    quarantine: str | None = None,
    decoding: DecodingConfig = DEFAULT_DECODING_CONFIG,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest raw messages into the reading store. Invalid messages are quarantined and never fail the job.

    `source` defaults to the `payloads` table; `store` and `quarantine` default to `readings` and `quarantine` in the
    output folder. The number of accepted messages is logged for every micro-batch.
    """
    out = OutputFolder(spark, output_dir)
    handler = IngestHandler(
        ReadingStore(spark, store or table_path(out.path, "readings")),
        OutputTable(
            spark, quarantine or table_path(out.path, "quarantine"), **DATE_LAYOUT
        ),
        decoding,
    )
    source_path = source or table_path(data_dir, "payloads")
    messages_df = stream_files(
        spark, source_path, "payloads", cadence.files_per_batch, source_format
    )
    run_stream(messages_df, handler, out.checkpoint("ingest"), cadence)
    return handler.readings.table.read().drop(DATE_COLUMN)


def ingest_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    report_every: timedelta = CYCLE_INTERVAL,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report accepted and rejected counts, the running total and the latest message per ingestion-time interval."""
    out = OutputFolder(spark, output_dir)
    rollup = rollups.make_message_count_rollup(
        out.table("ingest_progress", **DATE_LAYOUT), report_every
    )
    run_stream(
        _stream(spark, data_dir, "payloads", cadence),
        rollup,
        out.checkpoint("ingest_progress"),
        cadence,
    )
    return build_progress_report(rollup.totals())


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    repeat_horizon: timedelta | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate readings by series and event time into `distinct_readings`.

    Duplicates are detected however late they arrive. Setting `repeat_horizon` trades that for a cheaper check.
    """
    out = OutputFolder(spark, output_dir)
    table = out.table("distinct_readings", **READING_LAYOUT)
    stream_df, handler = deduplicate_stream(
        _stream(spark, data_dir, "readings", cadence), table, repeat_horizon
    )
    run_stream(stream_df, handler, out.checkpoint("distinct_readings"), cadence)
    return table.read().drop(DATE_COLUMN)


def stream_hourly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly channel means per machine. Late readings update their event-time hour in `hourly_sums`."""
    out = OutputFolder(spark, output_dir)
    rollup = rollups.hourly_sums(out.table("hourly_sums", **DATE_LAYOUT))
    readings_df = drop_missing_workspace_ids(
        _stream(spark, data_dir, "readings", cadence)
    )
    run_stream(readings_df, rollup, out.checkpoint("hourly_sums"), cadence)
    return hourly_report(rollup.totals())


def stream_active_workspaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lookback: timedelta = SERVING_LOOKBACK,
    slide: timedelta = timedelta(minutes=10),
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track active machines per sliding window in `lookback_counts`, and flag those with enough data to forecast."""
    out = OutputFolder(spark, output_dir)
    rollup = rollups.lookback_counts(
        out.table("lookback_counts", **DATE_LAYOUT), lookback, slide
    )
    readings_df = drop_missing_workspace_ids(
        _stream(spark, data_dir, "readings", cadence)
    )
    run_stream(readings_df, rollup, out.checkpoint("lookback_counts"), cadence)
    return (
        rollup.totals()
        .drop(DATE_COLUMN)
        .withColumn("can_forecast", F.col("reading_count") >= shape.context_length)
    )


def stream_silent_workspaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    until: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track in `silent_workspaces` the machines with no reading within `lookback` of the fleet's latest event time.

    Readings at or after `until` are deferred to a later run, so that clock skew on one sender cannot mark the whole
    fleet as silent. With `until=None` the cutoff is the processing time of each cycle.
    """
    out = OutputFolder(spark, output_dir)
    silent_table = out.table("silent_workspaces")
    handler = rollups.make_silent_machines_handler(
        out.table("last_seen"), silent_table, lookback, make_clock(until)
    )
    run_stream(
        drop_missing_workspace_ids(_stream(spark, data_dir, "readings", cadence)),
        handler,
        out.checkpoint("last_seen"),
        cadence,
    )
    return silent_table.read()


def stream_range_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts in `range_breaches` of readings outside the range of the model active at event time."""
    out = OutputFolder(spark, output_dir)
    table = out.table("range_breaches", **DATE_LAYOUT)
    rollup = rollups.range_breaches(
        table,
        lambda: get_validity_intervals(read_table(spark, data_dir, "models"), shape),
    )
    run_stream(
        _stream(spark, data_dir, "readings", cadence),
        rollup,
        out.checkpoint("range_breaches"),
        cadence,
    )
    return rollup.totals()


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    until: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the serving loop, updating `live_forecasts` for every machine with a model as readings arrive.

    `cadence` sets the cycle interval. Registry changes take effect in the next cycle, with or without new readings.
    Readings at or after `until` are deferred to a later run; with `until=None` the cutoff is the processing time of
    each cycle.
    """
    out = OutputFolder(spark, output_dir)
    read_models = partial(read_table, spark, data_dir, "models")
    state_table = ForecastStateTable(
        out, "live_forecasts", read_models, shape, make_clock(until), lookback
    )
    run_stream(
        _stream(spark, data_dir, "readings", cadence),
        state_table,
        out.checkpoint(state_table.name),
        cadence,
    )
    return forecast_rows(state_table.forecasts(), VERSION, "origin_ts")


def live_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    until: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the full monitoring loop: forecast as in `stream_forecast` and publish the results of each cycle.

    New forecasts go to `forecast_log`, where the dashboard jobs read them, and their anomalies to `anomaly_log`. Each
    cycle also updates `live_cards` and the tables of `serving_status`. Returns the dashboard card of every machine
    with a model.
    """
    publisher, _ = _build_monitors(
        spark, data_dir, output_dir, until, lookback, shape, cadence
    )
    end_columns = [f"{channel}_end" for channel in CHANNELS]
    return publisher.cards.read().select(
        KEY, VERSION, "status", "origin_ts", *end_columns, "max_score", "anomalies"
    )


def serving_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    until: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the `live_monitoring` loop and report which machines its latest cycle served or skipped, and why.

    The outcomes are stored in `serving_status`. `serving_loop` holds the loop's interval, lookback and totals.
    """
    _, status_tracker = _build_monitors(
        spark, data_dir, output_dir, until, lookback, shape, cadence
    )
    return status_tracker.status.read()


def stream_messages_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest and forecast in one job: route messages to `readings` or `quarantine` and update `message_forecasts`."""
    out = OutputFolder(spark, output_dir)
    read_models = partial(read_table, spark, data_dir, "models")
    order_columns = ("ts", "message_id")
    state_table = ForecastStateTable(
        out,
        "message_forecasts",
        read_models,
        shape,
        make_clock(None),
        order=order_columns,
        hold_early=False,
    )
    store = ReadingStore(spark, table_path(out.path, "readings"))
    handler = IngestHandler(
        store, out.table("quarantine", **DATE_LAYOUT), then=state_table
    )
    run_stream(
        _stream(spark, data_dir, "payloads", cadence),
        handler,
        out.checkpoint("message_forecasts"),
        cadence,
    )
    return forecast_rows(state_table.forecasts(), "origin_ts").drop("predicted_scaled")


def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each machine's latest published forecast in `latest_forecasts`.

    Malformed forecasts are written to `malformed_forecasts`.
    """
    out = OutputFolder(spark, output_dir)
    latest_table = out.machine_table("latest_forecasts")
    handler = make_latest_forecast_handler(
        latest_table, out.table("malformed_forecasts", **DATE_LAYOUT)
    )
    run_stream(
        _stream(spark, data_dir, "forecast_log", cadence),
        handler,
        out.checkpoint("latest_forecasts"),
        cadence,
    )
    return latest_table.read().select(
        KEY,
        "made_at",
        "origin_ts",
        VERSION,
        F.size("predictions").alias("horizon"),
        total(F.flatten("predictions")).alias("prediction_sum"),
    )


def stream_anomaly_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the published forecasts and log every channel predicted to go out of range in `forecast_excursions`."""
    out = OutputFolder(spark, output_dir)
    log_table = out.table("forecast_excursions", sort_by=["made_at"], **DATE_LAYOUT)
    handler = make_anomaly_log_handler(
        log_table, partial(read_table, spark, data_dir, "models")
    )
    run_stream(
        _stream(spark, data_dir, "forecast_log", cadence),
        handler,
        out.checkpoint("forecast_excursions"),
        cadence,
    )
    return log_table.read().drop(DATE_COLUMN)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
    min_gain: float = 0.02,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Retrain the fleet without interrupting serving, and promote the candidates that outperform the current models.

    The job runs its own serving loop, updating `promoted_forecasts` every `interval`, until the promoted models are in
    the `models` registry; other loops on that registry pick them up too. Candidates are staged in `candidate_models`,
    and the comparisons are written to `promotions`. Returns, per machine, the training status, both losses, the
    decision, the serving version before and after, and the version that produced its live forecast.
    """
    out = OutputFolder(spark, output_dir)
    registry = sync_registry(out, data_dir)
    state_table = ForecastStateTable(
        out,
        "promoted_forecasts",
        registry.read,
        shape,
        make_clock(as_of),
        SERVING_LOOKBACK,
    )
    readings_df = recent_readings(spark, data_dir, as_of, lookback)
    incumbents_df = get_serving_models(
        registry.read().filter(F.col(VERSION) < format_model_version(as_of)), shape
    )

    with stream_alongside(
        _stream(spark, data_dir, "readings", AVAILABLE_NOW),
        state_table,
        out.checkpoint(state_table.name),
        interval,
    ):
        training_results_df = run_resumable_training(
            readings_df,
            lambda pending_df: fit_forecasters(TrainingSet(pending_df, shape)),
            out.table("candidate_models"),
            as_of,
            lookback=lookback,
            shape=shape,
        )
        candidates_df = to_registry_rows(training_results_df)
        decisions_df = out.publish(
            "promotions",
            compare_candidates(
                readings_df, candidates_df, incumbents_df, shape, min_gain
            ),
        )
        registry.insert_new(
            candidates_df.join(
                decisions_df.filter(F.col("decision") != "kept"), KEY, "left_semi"
            ),
            MODEL_KEY,
        )

    def select_versions(models_df: DataFrame, name: str) -> DataFrame:
        return models_df.select(KEY, F.col(VERSION).alias(name))

    return (
        training_results_df.select(KEY, "status")
        .join(decisions_df, KEY, "left")
        .join(select_versions(incumbents_df, "previous_version"), KEY, "full")
        .join(
            select_versions(get_serving_models(registry.read(), shape), VERSION),
            KEY,
            "left",
        )
        .join(select_versions(state_table.forecasts(), "forecast_version"), KEY, "left")
        .fillna({"status": "no_readings", "decision": "kept"})
    )


def _stream(
    spark: SparkSession, data_dir: str, name: str, cadence: TriggerConfig
) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, name), name, cadence.files_per_batch
    )


def _build_monitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    until: datetime | None,
    lookback: timedelta,
    shape: WindowShape,
    cadence: TriggerConfig,
) -> tuple[ForecastPublisher, StatusTracker]:
    out = OutputFolder(spark, output_dir)
    read_models = partial(read_table, spark, data_dir, "models")
    state_table = ForecastStateTable(
        out, "monitored_forecasts", read_models, shape, make_clock(until), lookback
    )
    publisher = ForecastPublisher(out)
    status_tracker = StatusTracker(state_table, cadence.interval)
    state_table.publishers.append(publisher)
    state_table.observers.append(status_tracker)
    run_stream(
        _stream(spark, data_dir, "readings", cadence),
        state_table,
        out.checkpoint(state_table.name),
        cadence,
    )
    return publisher, status_tracker
