"""Operators for the long format exported by time-series databases: one point per series, timestamp and field."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.channels import build_channel_columns
from millwright.functions.clock import in_lookback
from millwright.functions.numeric import finite, is_finite
from millwright.operators.series import add_global_row_number, order_series
from millwright.schemas import CHANNELS, DELIVERY_COLUMNS, FEATURES, KEY, READING_KEY
from millwright.session import checkpoint_frame


def filter_by_measurement(points: DataFrame, measurement: str) -> DataFrame:
    """Filter points to one measurement (case-sensitive)."""
    return points.filter(F.col("measurement") == measurement)


def to_wide(points: DataFrame) -> DataFrame:
    """Pivot points to one row per series and timestamp, with the six channels in their fixed order.

    Other fields are ignored. Absent or null fields become 0; NaN and infinities become null, to be filled later.
    """

    def pivot_field(index: int, _: str) -> Column:
        raw_value = F.max(
            F.when(F.col("field_name") == FEATURES[index], F.col("field_value"))
        )
        return finite(F.coalesce(raw_value, F.lit(0.0)))

    return points.groupBy(*READING_KEY).agg(*build_channel_columns(pivot_field))


def to_frames(points: DataFrame) -> DataFrame:
    """Pivot points with `to_wide` and number each machine's rows in time order."""
    numbered = order_series(
        checkpoint_frame(to_wide(points)), ("ts", "sensor_type")
    ).rows
    return numbered.select(
        KEY, (F.col("position") + 1).alias("row_no"), "sensor_type", "ts", *CHANNELS
    )


def to_points(readings: DataFrame, measurement: str) -> DataFrame:
    """Unpivot readings to one point per finite channel value."""
    renamed = readings.withColumnsRenamed(dict(zip(CHANNELS, FEATURES)))
    points = renamed.unpivot(
        list(DELIVERY_COLUMNS), list(FEATURES), "field_name", "field_value"
    )
    return points.filter(is_finite("field_value")).select(
        F.lit(measurement).alias("measurement"),
        KEY,
        "sensor_type",
        "ingest_ts",
        "field_name",
        "ts",
        "field_value",
    )


def discover_workspaces(
    points: DataFrame, as_of: datetime, serving_lookback: timedelta
) -> DataFrame:
    """List machines, numbered by id, and flag those that are still active. Expects points older than `as_of`."""
    last_seen = points.groupBy(KEY).agg(F.max("ts").alias("last_ts"))
    is_active = in_lookback("last_ts", as_of, serving_lookback)
    return add_global_row_number(last_seen, "sort_no", [KEY]).select(
        KEY, "sort_no", "last_ts", is_active.alias("serving")
    )


def count_points(points: DataFrame) -> DataFrame:
    """Count the distinct timestamps per series and field, and how many of them have a finite value."""
    group_cols = [KEY, "sensor_type", "field_name"]
    per_timestamp = points.groupBy(*group_cols, "ts").agg(
        F.bool_or(is_finite("field_value")).alias("has_value")
    )
    return per_timestamp.groupBy(*group_cols).agg(
        F.count("*").alias("point_count"), F.count_if("has_value").alias("value_count")
    )
