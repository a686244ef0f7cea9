"""Skew-resistant ordering of per-machine time series that never sends a whole series to one task.

A window partitioned by machine would sort the busiest machine in a single task. Instead, rows are sorted within
short time slices, and a small table of slice sizes provides each slice's offset in its series.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.clock import to_micros, micros_between, period_no
from millwright.operators.measures import (
    Measure,
    Measures,
    count_of,
    aggregate_measures,
)
from millwright.schemas import KEY, READING_ORDER
from millwright.session import (
    checkpoint_frame,
    get_shuffle_partitions,
    get_tuning_value,
)

SLICE_WIDTH = timedelta(minutes=10)

_SLICE_KEY = [KEY, "slice_id"]


@dataclass(frozen=True)
class Series:
    """Rows numbered per machine, together with their slice metadata.

    `rows` has the input columns, the zero-based `position`, `series_rows` and the requested totals.
    `slices` has one row per machine and slice: `first_position`, `slice_rows`, `series_rows` and the totals.
    """

    rows: DataFrame
    slices: DataFrame

    def totals(self) -> DataFrame:
        """Return one row per machine with `series_rows` and the totals."""
        return self.slices.filter(
            (F.col("first_position") == 0) & (F.col("slice_rows") > 0)
        )


def order_series(
    df: DataFrame,
    order_by: Sequence[str] = READING_ORDER,
    *,
    totals: Measures | None = None,
    previous: str | None = None,
    counted: Column | None = None,
    machines: DataFrame | None = None,
    reach: Column | None = None,
) -> Series:
    """Number each machine's rows by `order_by`, which must start with a timestamp and have no ties.

    Args:
        totals: Measures to aggregate over each whole series.
        previous: A column that is non-decreasing in sort order. Its lagged value is added as `previous`.
        counted: A predicate for the rows that take up a position. Any other row gets the position of the next
            matching row.
        machines: The machines to keep. The filter is applied to the slices, which avoids another shuffle of the rows.
        reach: The number of positions a row requires, starting at its own. Rows with a non-null reach and the rows
            in their range are kept; most others are dropped after being counted.
    """
    spark = df.sparkSession
    totals = totals or {}
    sliced_df = df.filter(F.col(KEY).isNotNull()).withColumn(
        "slice_id", period_no(order_by[0], SLICE_WIDTH) * to_micros(SLICE_WIDTH)
    )
    slices = _aggregate_slices(sliced_df, totals, previous, counted, reach)

    max_slice_rows, total_rows = slices.agg(F.max("load"), F.sum("load")).first()
    skew_threshold = max(
        get_tuning_value(spark, "minSplitRows"),
        2 * (total_rows or 0) / get_shuffle_partitions(spark),
    )
    if (max_slice_rows or 0) > skew_threshold:
        sliced_df = _split_skewed_slices(
            sliced_df, slices.filter(F.col("load") > skew_threshold), order_by
        )
        slices = _aggregate_slices(sliced_df, totals, previous, counted, reach)

    if machines is not None:
        slices = slices.join(machines.select(KEY).hint("merge"), KEY, "left_semi")
    if reach is not None:
        slices = slices.filter(
            F.col("reach").isNotNull()
            | (F.col("first_position") < F.col("reached_before"))
        )
        # A shuffle hash join shares the window's shuffle and drops rows before the sort. Each task's hash table
        # holds only the keys of its own slices.
        sliced_df = sliced_df.join(
            slices.select(*_SLICE_KEY).hint("shuffle_hash"), _SLICE_KEY
        )

    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*order_by)
    local_position = (
        F.row_number().over(slice_window) - 1
        if counted is None
        else _sum_before(count_of(counted).value, slice_window)
    )
    slice_columns = {"position": local_position}
    series_columns = {"position": F.col("first_position") + F.col("position")}
    if previous:
        slice_columns["previous"] = F.lag(previous).over(slice_window)
        series_columns["previous"] = F.coalesce("previous", "carried")
    numbered_df = sliced_df.withColumns(slice_columns)
    if reach is not None:
        numbered_df = numbered_df.withColumn(
            "reached_in_slice", _max_before(F.col("position") + reach, slice_window)
        )
    # A sort-merge join reuses the window's shuffle and sort.
    numbered_df = numbered_df.join(slices.hint("merge"), _SLICE_KEY).withColumns(
        series_columns
    )
    if reach is not None:
        reach_end = F.greatest(
            "reached_before", F.col("first_position") + F.col("reached_in_slice")
        )
        numbered_df = numbered_df.filter(
            reach.isNotNull() | (F.col("position") < reach_end)
        )
        numbered_df = numbered_df.drop("reach", "reached_before", "reached_in_slice")
    return Series(
        numbered_df.drop("slice_id", "load", "slice_rows", "first_position", "carried"),
        slices,
    )


def _aggregate_slices(
    sliced_df: DataFrame,
    totals: Measures,
    previous: str | None,
    counted: Column | None,
    reach: Column | None,
) -> DataFrame:
    # Partitioning by machine is safe here: it has at most one row per time slice, however many readings it sends.
    machine_window = Window.partitionBy(KEY)
    ordered_window = machine_window.orderBy("slice_id")
    measures = {"load": count_of(), "slice_rows": count_of(counted), **totals}
    window_columns = {
        "first_position": _sum_before(F.col("slice_rows"), ordered_window),
        "series_rows": F.sum("slice_rows").over(machine_window),
        **{
            name: measure.merge(name).over(machine_window)
            for name, measure in totals.items()
        },
    }
    if previous:
        measures["carried"] = Measure(F.max, F.col(previous))
        window_columns["carried"] = F.lag("carried").over(ordered_window)
    if reach is not None:
        measures["reach"] = Measure(F.max, reach)
    slices = aggregate_measures(sliced_df, _SLICE_KEY, measures).withColumns(
        window_columns
    )
    if reach is not None:
        # Positions within a slice are not known yet, so measure the reach from the slice's end as an upper bound.
        max_reach_end = F.col("first_position") + F.col("slice_rows") + F.col("reach")
        slices = slices.withColumn(
            "reached_before", _max_before(max_reach_end, ordered_window)
        )
    return checkpoint_frame(slices)


def _split_skewed_slices(
    sliced_df: DataFrame, skewed_slices: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition skewed slices on the full sort key, as time alone cannot split a burst or a stuck clock."""
    start_micros, end_micros = skewed_slices.agg(
        F.min("slice_id"), F.max("slice_id") + to_micros(SLICE_WIDTH)
    ).first()
    candidate_df = sliced_df.filter(
        F.col(order_by[0]).between(
            F.timestamp_micros(F.lit(start_micros)),
            F.timestamp_micros(F.lit(end_micros)),
        )
    )
    # Safe to broadcast: each skewed slice exceeds a task's share of rows, so there are fewer of them than tasks.
    skewed_slices = F.broadcast(skewed_slices.select(*_SLICE_KEY))
    partitioned_df = _range_partition(
        candidate_df.join(skewed_slices, _SLICE_KEY, "left_semi"), [KEY, *order_by]
    )
    split_df = partitioned_df.withColumn(
        "slice_id", F.col("slice_id") + F.col("range_no")
    ).drop("range_no")
    return sliced_df.join(skewed_slices, _SLICE_KEY, "left_anti").unionByName(split_df)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Spark resamples the range bounds each time the DataFrame is evaluated. Checkpoint to keep them stable.
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return checkpoint_frame(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def add_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    partition_key: Column,
) -> DataFrame:
    """Add the running sum of `value` over the whole table.

    `partition_key` must be a low-cardinality integer that is non-decreasing along `order_by`, such as the day.
    Partitions are summed in parallel, and only their totals are collected and broadcast.
    """
    keyed_df = df.withColumn("part", partition_key)
    partition_ids, partition_totals = zip(
        *sorted(keyed_df.groupBy("part").agg(F.sum(value)).collect()) or [(0, 0)]
    )
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {"part": partition_ids, "offset": [0, *accumulate(partition_totals[:-1])]}
        )
    )
    local_running_sum = (
        _sum_before(value, Window.partitionBy("part").orderBy(*order_by)) + value
    )
    return (
        keyed_df.join(F.broadcast(offsets), "part")
        .withColumn(name, F.col("offset") + local_running_sum)
        .drop("part", "offset")
    )


def add_global_row_number(
    df: DataFrame, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based row number over the whole table, sorted by `order_by`, which must have no ties."""
    return add_running_total(
        _range_partition(df, order_by), name, F.lit(1), order_by, F.col("range_no")
    ).drop("range_no")


def get_latest_rows(
    df: DataFrame,
    limit: int,
    order_by: Sequence[str] = READING_ORDER,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return the latest `limit` rows for each key.

    Spark pushes a row-number limit below the shuffle, so a busy machine shuffles at most `limit` rows
    from each input split. That optimisation only applies to small limits; larger ones get a salted first pass.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*map(F.desc, order_by))
        )
        return (
            input_df.withColumn("age", recency_rank)
            .filter(F.col("age") <= limit)
            .drop("age")
        )

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df,
            *keys,
            F.pmod(F.xxhash64(*order_by), F.lit(get_shuffle_partitions(spark))),
        )
    return limit_per_group(df, *keys)


def sessionize(
    df: DataFrame,
    time_col: str,
    max_gap: timedelta,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return partial aggregates of each machine's rows, with their `session_no`, `start_ts` and `end_ts`.

    A session ends when no row follows within `max_gap`. Rows in the same time bucket of that width always share a
    session, so they are pre-aggregated (per value of `by`), and only the aggregates are sorted.
    """
    time_bounds = {
        "start_ts": Measure(F.min, F.col(time_col)),
        "end_ts": Measure(F.max, F.col(time_col)),
    }
    time_bucket = period_no(time_col, max(max_gap, timedelta.resolution)).alias(
        "period_no"
    )
    buckets = aggregate_measures(
        df, [KEY, time_bucket, *by], {**time_bounds, **measures}
    )
    ordered_window = Window.partitionBy(KEY).orderBy("start_ts", *by)
    previous_end_ts = F.max("end_ts").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets.withColumn(
        "opens",
        F.when(
            micros_between(previous_end_ts, "start_ts") <= to_micros(max_gap), 0
        ).otherwise(1),
    )
    session_no = F.sum("opens").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged_df.withColumn("session_no", session_no).drop("opens", "period_no")
