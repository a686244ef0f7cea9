"""Sessionization, data readiness checks and data quality audits for machine readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.config import (
    SERVING_LOOKBACK,
    TRAINING_LOOKBACK,
    VALIDATION_LOOKBACK,
    WindowShape,
)
from millwright.functions.clock import (
    in_lookback,
    to_micros,
    micros_between,
    seconds_between,
)
from millwright.operators.joins import null_safe_join
from millwright.operators.measures import Measure, count_of, aggregate_measures
from millwright.operators.scaling import channel_measures
from millwright.operators.series import order_series, sessionize
from millwright.schemas import CHANNELS, KEY, READING_KEY

# A channel is considered stuck if it has at least this many finite values and they are all equal.
STUCK_SENSOR_THRESHOLD = 60


def number_readings(readings: DataFrame) -> DataFrame:
    """Assign each machine's readings a 1-based row number in time order, and add the gap since the previous reading."""
    return order_series(readings, previous="ts").rows.select(
        KEY,
        (F.col("position") + 1).alias("row_no"),
        "sensor_type",
        "ts",
        "ingest_ts",
        micros_between("previous", "ts").alias("gap_micros"),
    )


def check_readiness(
    readings: DataFrame, as_of: datetime, shape: WindowShape
) -> DataFrame:
    """Check whether each machine has enough recent readings for training, forecasting and validation."""
    requirements = {
        "train": (TRAINING_LOOKBACK, shape.span),
        "forecast": (SERVING_LOOKBACK, shape.context_length),
        "validate": (VALIDATION_LOOKBACK, shape.span),
    }
    counts = {
        f"{task}_rows": count_of(in_lookback("ts", as_of, lookback))
        for task, (lookback, _) in requirements.items()
    }
    ready_flags = {
        f"can_{task}": F.col(f"{task}_rows") >= min_rows
        for task, (_, min_rows) in requirements.items()
    }
    return aggregate_measures(readings, [KEY], counts).withColumns(ready_flags)


def find_shortest_lookback(
    readings: DataFrame,
    as_of: datetime,
    lookback_minutes: Sequence[int],
    min_readings: int,
) -> DataFrame:
    """Find each machine's shortest lookback with at least `min_readings` readings, counting all lookbacks in one scan."""
    lookback_minutes = sorted(lookback_minutes)
    counts = {
        f"in_{minutes}": count_of(in_lookback("ts", as_of, timedelta(minutes=minutes)))
        for minutes in lookback_minutes
    }
    conditions = [
        (minutes, F.col(f"in_{minutes}") >= min_readings)
        for minutes in lookback_minutes
    ]
    shortest_lookback = F.coalesce(
        *(F.when(has_enough, minutes) for minutes, has_enough in conditions)
    )
    points = F.coalesce(
        *(
            F.when(has_enough, F.col(f"in_{minutes}"))
            for minutes, has_enough in conditions
        ),
        f"in_{lookback_minutes[-1]}",
    )
    return aggregate_measures(readings, [KEY], counts).select(
        KEY,
        F.when(shortest_lookback.isNull(), "error")
        .otherwise("success")
        .alias("status"),
        shortest_lookback.alias("lookback_minutes"),
        points.alias("points"),
    )


def sessionize_readings(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Split each machine's readings into runs at gaps longer than `max_gap`, and add the downtime before each run."""
    partial_sessions = sessionize(
        readings, "ts", max_gap, {"reading_count": count_of()}
    )
    runs = partial_sessions.groupBy(KEY, F.col("session_no").alias("run_no")).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("reading_count").alias("reading_count"),
    )
    previous_end = F.lag("end_ts").over(Window.partitionBy(KEY).orderBy("run_no"))
    return runs.withColumns(
        {
            "run_seconds": seconds_between("start_ts", "end_ts"),
            "downtime_seconds": seconds_between(previous_end, "start_ts"),
        }
    )


def audit_readings(readings: DataFrame) -> DataFrame:
    """Count the data quality issues that affect training for each machine id, including null and empty ids."""
    ingest_lag = micros_between("ts", "ingest_ts")
    measures = {
        "reading_count": count_of(),
        "zero_values": Measure(
            F.sum, sum(count_of(F.col(name) == 0).value for name in CHANNELS)
        ),
        "late_rows": count_of(ingest_lag > to_micros(SERVING_LOOKBACK)),
        "ahead_rows": count_of(ingest_lag < 0),
        **channel_measures(),
    }
    distinct_counts = (
        readings.select(*READING_KEY)
        .distinct()
        .groupBy(KEY)
        .agg(F.count("*").alias("distinct_readings"))
    )
    reading_count = F.col("reading_count")
    finite_counts = [F.col(f"{name}_count") for name in CHANNELS]
    stuck_flags = [
        (F.col(f"{name}_count") >= STUCK_SENSOR_THRESHOLD)
        & (F.col(f"{name}_min") == F.col(f"{name}_max"))
        for name in CHANNELS
    ]
    return null_safe_join(
        aggregate_measures(readings, [KEY], measures), distinct_counts, [KEY]
    ).select(
        KEY,
        "reading_count",
        (reading_count - F.col("distinct_readings")).alias("repeats"),
        (reading_count * len(CHANNELS) - sum(finite_counts)).alias("missing_values"),
        "zero_values",
        "late_rows",
        "ahead_rows",
        sum((count == 0).cast("int") for count in finite_counts).alias("dead_channels"),
        sum(is_stuck.cast("int") for is_stuck in stuck_flags).alias("stuck_channels"),
    )
