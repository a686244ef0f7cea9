"""Jobs for the long-format points that time-series databases import and export."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.config import DEFAULT_AS_OF, SERVING_LOOKBACK, TRAINING_LOOKBACK
from millwright.operators import points
from millwright.schemas import MEASUREMENT
from millwright.sources.tables import (
    OutputFolder,
    drop_missing_workspace_ids,
    filter_by_workspaces,
    read_lookback,
    read_table,
)


def load_workspace_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measurement: str = MEASUREMENT,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot exported points into ordered six-channel rows per machine, and write them to `frames`."""
    points_df = drop_missing_workspace_ids(
        _read_recent_points(spark, data_dir, measurement, as_of, lookback)
    )
    return OutputFolder(spark, output_dir).publish(
        "frames", points.to_frames(filter_by_workspaces(points_df, workspaces))
    )


def unpivot_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Unpivot the readings into one point per finite value, and write them to `points`."""
    points_df = points.to_points(read_table(spark, data_dir, "readings"), measurement)
    return OutputFolder(spark, output_dir).publish("points", points_df)


def active_workspaces(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = MEASUREMENT,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = TRAINING_LOOKBACK,
    serving_lookback: timedelta = SERVING_LOOKBACK,
) -> DataFrame:
    """List the machines with points in the training lookback, and flag those also active in the serving lookback."""
    points_df = drop_missing_workspace_ids(
        _read_recent_points(spark, data_dir, measurement, as_of, lookback)
    )
    return points.discover_workspaces(points_df, as_of, serving_lookback)


def series_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = MEASUREMENT,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
) -> DataFrame:
    """Count recent points per series and field as an ingestion health check."""
    return points.count_points(
        _read_recent_points(spark, data_dir, measurement, as_of, lookback)
    )


def _read_recent_points(
    spark: SparkSession,
    data_dir: str,
    measurement: str,
    as_of: datetime,
    lookback: timedelta,
) -> DataFrame:
    return points.filter_by_measurement(
        read_lookback(spark, data_dir, "points", as_of, lookback), measurement
    )
