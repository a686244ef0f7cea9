"""Jobs that detect anomalies, maintain the anomaly log and report on it."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    ANOMALY_RETENTION,
    DEFAULT_AS_OF,
    SERVING_LOOKBACK,
    DEFAULT_WINDOW_SHAPE,
    TRAINING_LOOKBACK,
    WindowShape,
)
from millwright.functions.clock import as_utc, timestamp_literal
from millwright.operators import anomalies
from millwright.operators.alignment import compute_forecast_deviations
from millwright.operators.anomalies import ANOMALY_KEY
from millwright.operators.forecasting import build_full_windows, join_models
from millwright.operators.published import deduplicate_forecasts
from millwright.operators.registry import get_serving_models
from millwright.schemas import KEY
from millwright.session import checkpoint_frame
from millwright.sources.layouts import ANOMALY_LAYOUT, add_date_column
from millwright.sources.tables import (
    OutputFolder,
    drop_missing_workspace_ids,
    read_lookback,
    read_table,
)

# Maximum gap between a machine's consecutive anomalies for them to belong to the same episode.
EPISODE_GAP = timedelta(minutes=10)

logger = logging.getLogger(__name__)


def log_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Run forecasts, flag the channels predicted to leave their historical range, and log them.

    Anomalies already in `anomaly_log` are not inserted again. Returns this cycle's anomalies as stored in the log.
    """
    windows = build_full_windows(
        read_lookback(spark, data_dir, "readings", as_of, lookback),
        shape.context_length,
    )
    model_inputs = join_models(
        windows, get_serving_models(read_table(spark, data_dir, "models"), shape)
    )
    detected_df = checkpoint_frame(
        anomalies.to_anomaly_entries(
            anomalies.make_forecasts(model_inputs, timestamp_literal(as_of))
        )
    )
    log_table = OutputFolder(spark, output_dir).table("anomaly_log", **ANOMALY_LAYOUT)
    log_table.insert_new(add_date_column(detected_df, "origin_ts"), ANOMALY_KEY)
    recent_df = log_table.read_dates(
        (as_utc(as_of) - lookback).date(), as_utc(as_of).date()
    )
    return (
        recent_df.join(detected_df, list(ANOMALY_KEY), "left_semi")
        .select(*detected_df.columns)
        .drop("logged_at")
    )


def anomaly_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = ANOMALY_RETENTION,
) -> DataFrame:
    """Delete anomalies older than `retention` from the stored log, and report retained and expired counts per machine.

    Unexpired input rows missing from the stored log are appended first. If the log contains expired rows from an
    earlier run, it is then rewritten without them.
    """
    cutoff = as_utc(as_of) - retention
    is_expired = F.col("origin_ts") < timestamp_literal(cutoff)
    output = OutputFolder(spark, output_dir)
    log_table = output.table("anomaly_log", **ANOMALY_LAYOUT)
    expiry_candidates = read_table(spark, data_dir, "anomaly_log", last=cutoff.date())
    expired_counts = checkpoint_frame(
        expiry_candidates.filter(is_expired)
        .groupBy(KEY)
        .agg(F.count("*").alias("expired"))
    )
    if not output.is_folder(data_dir):
        unexpired_df = add_date_column(
            read_table(spark, data_dir, "anomaly_log", first=cutoff.date()).filter(
                ~is_expired
            ),
            "origin_ts",
        )
        log_table.append(
            unexpired_df.exceptAll(log_table.read().select(unexpired_df.columns))
            if log_table.exists()
            else unexpired_df
        )
    log_table.replace_where(
        is_expired, log_table.read(partitions=[]), None, cutoff.date()
    )
    logger.info("anomalies before %s have left %s", cutoff, log_table.path)

    retained_df = log_table.read().select(KEY, F.col("origin_ts").alias("kept_ts"))
    return (
        retained_df.unionByName(expired_counts, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.count("kept_ts").alias("kept"),
            F.coalesce(F.sum("expired"), F.lit(0)).alias("expired"),
            F.min("kept_ts").alias("oldest_kept_ts"),
            F.max("kept_ts").alias("newest_kept_ts"),
        )
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged forecasts in which at least 30% of a channel's steps fall outside the machine's historical range."""
    return anomalies.flag_forecasts(read_table(spark, data_dir, "forecast_log"))


def anomaly_severity(
    spark: SparkSession, data_dir: str, *, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """Score each logged forecast's deviation from the preceding readings and grade it Low, Medium or High."""
    forecast_log, models, readings = (
        read_table(spark, data_dir, name)
        for name in ("forecast_log", "models", "readings")
    )
    return compute_forecast_deviations(
        deduplicate_forecasts(forecast_log), models, readings, shape.context_length
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = ANOMALY_RETENTION,
) -> DataFrame:
    """Count the retained anomalies per machine and feature by severity, with details of the latest one."""
    anomaly_log = read_lookback(
        spark, data_dir, "anomaly_log", as_of, lookback, time="origin_ts"
    )
    return anomalies.summarise_anomalies(
        anomalies.deduplicate_anomalies(drop_missing_workspace_ids(anomaly_log))
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize anomalies from successive cycles into episodes, so that each incident is reported once."""
    return anomalies.sessionize_anomalies(_read_anomalies(spark, data_dir), max_gap)


def maintenance_ranking(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each week's `top` machines for maintenance, ranked by anomaly severity and count."""
    return anomalies.rank_machines_by_week(_read_anomalies(spark, data_dir), top)


def scaler_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Detect channels that have drifted outside their model's training range and need inspection or retraining."""
    readings = read_lookback(spark, data_dir, "readings", as_of, lookback)
    return anomalies.compute_range_drift(
        readings, get_serving_models(read_table(spark, data_dir, "models"), shape)
    )


def _read_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.deduplicate_anomalies(
        drop_missing_workspace_ids(read_table(spark, data_dir, "anomaly_log"))
    )
