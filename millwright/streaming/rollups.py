"""Incremental aggregates that stay exact with arbitrarily late data.

A watermark would drop late rows, and without one Spark's state would grow unbounded. Instead, each batch appends
partial aggregates tagged with its batch number, at a cost independent of table size, and they are merged on read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import (
    Clock,
    timestamp_literal,
    to_micros,
    period_start,
    seconds_between,
)
from millwright.operators.anomalies import build_breach_aggregates
from millwright.operators.hourly import HOUR_KEY, hourly_measures, with_hour
from millwright.operators.joins import join_dimension
from millwright.operators.measures import (
    Measure,
    Measures,
    merge_aggregates,
    count_of,
    aggregate_measures,
)
from millwright.operators.messages import decode_messages, progress_measures
from millwright.operators.registry import MODEL_KEY, in_force
from millwright.schemas import KEY
from millwright.session import cached, checkpoint_frame
from millwright.sources.layouts import DATE_COLUMN, add_date_column
from millwright.sources.outputs import OutputTable
from millwright.streaming.runner import Batch, BatchHandler

BATCH_NO = "batch_no"


@dataclass(frozen=True)
class Rollup:
    """Incrementally aggregates `measures` by `keys`, after transforming each batch with `prepare`.

    Every `foldEvery` batches, partitions with new partial aggregates are compacted to one row per key. `settle` may
    rewrite the keys before merging. If a replay can assign a row different keys, `written_by` names the one stable
    key column: the aggregates for each of its values are then written together, so a replay adds all or none of them.
    """

    table: OutputTable
    keys: Sequence[str]
    measures: Measures
    prepare: Callable[[DataFrame], DataFrame]
    settle: Callable[[DataFrame], DataFrame] = lambda partials: partials
    written_by: str | None = None

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        if batch.number is None and self.table.exists():
            return
        # Compaction discards batch numbers, so it only runs when no stored batch can be replayed.
        if batch.folds(rows.sparkSession):
            self._fold()
        partials = _add_batch_no(
            aggregate_measures(self.prepare(rows), self.keys, self.measures),
            batch.number,
        )
        if self.written_by:
            batch.append_once(
                self.table,
                partials.repartition(self.written_by),
                [self.written_by, BATCH_NO],
            )
        else:
            batch.append_once(self.table, partials, [*self.keys, BATCH_NO])

    def totals(self) -> DataFrame:
        """Return the stored partial aggregates merged into one row per key."""
        return merge_aggregates(
            self.settle(self.table.read()), self.keys, self.measures
        )

    def _fold(self) -> None:
        stored = self.table.read()
        if self.table.split_by:
            stored = self.table.read(
                self.table.partitions_of(stored.filter(F.col(BATCH_NO).isNotNull()))
            )
        self.table.rewrite(
            _add_batch_no(
                merge_aggregates(self.settle(stored), self.keys, self.measures), None
            )
        )


def hourly_sums(table: OutputTable) -> Rollup:
    """Return a rollup of the sums used to compute the hourly means of the readings."""
    return Rollup(
        table,
        [*HOUR_KEY, DATE_COLUMN],
        hourly_measures(),
        lambda df: add_date_column(with_hour(df), "hour_start"),
    )


def lookback_counts(
    table: OutputTable, lookback: timedelta, slide: timedelta
) -> Rollup:
    """Return a rollup of reading counts per machine over `lookback` windows ending at each multiple of `slide`."""
    sliding_window = F.window(
        "ts",
        *(
            f"{to_micros(duration)} microseconds"
            for duration in (lookback, slide, -lookback % slide)
        ),
    )

    def prepare(readings: DataFrame) -> DataFrame:
        return add_date_column(
            readings.select(KEY, "ts", sliding_window).withColumn(
                "window_end", F.col("window.end")
            ),
            "window_end",
        )

    return Rollup(
        table, ["window_end", KEY, DATE_COLUMN], _activity_measures(), prepare
    )


def make_message_count_rollup(table: OutputTable, interval: timedelta) -> Rollup:
    """Return a rollup of accepted and rejected message counts per interval of ingestion time."""

    def prepare(payloads: DataFrame) -> DataFrame:
        messages = decode_messages(payloads).withColumn(
            "interval_start", period_start("ingest_ts", interval)
        )
        return add_date_column(messages, "interval_start")

    return Rollup(table, ["interval_start", DATE_COLUMN], progress_measures(), prepare)


def range_breaches(
    table: OutputTable, read_validity_periods: Callable[[], DataFrame]
) -> Rollup:
    """Return a rollup of daily counts of readings outside the range of the model active at their event time.

    The registry is reloaded for every batch. Models are matched to days first, so each reading joins only the models
    active on its day, regardless of how many versions its machine has.
    """

    def prepare(readings: DataFrame) -> DataFrame:
        with_day = readings.withColumn("day", period_start("ts", timedelta(days=1)))
        next_day = F.timestamp_micros(
            F.unix_micros("day") + to_micros(timedelta(days=1))
        )
        candidates = (
            with_day.select(KEY, "day")
            .distinct()
            .join(read_validity_periods().drop("weights"), KEY)
        )
        ranges = checkpoint_frame(candidates.filter(in_force(F.col("day"), next_day)))
        return add_date_column(
            join_dimension(with_day, ranges, on=[KEY, "day"]).filter(
                in_force(F.col("ts"))
            ),
            "ts",
        )

    return Rollup(table, [*MODEL_KEY, DATE_COLUMN], build_breach_aggregates(), prepare)


def make_silent_machines_handler(
    activity_table: OutputTable,
    silent_table: OutputTable,
    lookback: timedelta,
    clock: Clock,
) -> BatchHandler:
    """Return a handler that lists in `silent_table` the machines lagging the fleet's latest reading by over `lookback`.

    A future-dated reading is held in `activity_table`, keyed by its timestamp, and counts once the clock passes it.
    """

    def release_due_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "waits_for",
            F.when(
                F.col("waits_for") >= timestamp_literal(clock()), F.col("waits_for")
            ),
        )

    def prepare(readings: DataFrame) -> DataFrame:
        return release_due_rows(readings.withColumn("waits_for", F.col("ts")))

    rollup = Rollup(
        activity_table,
        [KEY, "waits_for"],
        _activity_measures(),
        prepare,
        release_due_rows,
        written_by=KEY,
    )

    def handle_batch(readings: DataFrame, batch: Batch) -> None:
        rollup(readings, batch)
        with cached(rollup.totals().filter(F.col("waits_for").isNull())) as machines:
            silent_seconds = seconds_between(
                "last_ts", machines.agg(F.max("last_ts")).scalar()
            )
            activity = machines.select(
                KEY, "last_ts", silent_seconds.alias("silent_seconds"), "reading_count"
            )
            silent_table.replace(
                activity.filter(F.col("silent_seconds") > lookback.total_seconds())
            )

    return handle_batch


def _activity_measures() -> Measures:
    return {"reading_count": count_of(), "last_ts": Measure(F.max, F.col("ts"))}


def _add_batch_no(partials: DataFrame, batch_no: int | None) -> DataFrame:
    return partials.withColumn(BATCH_NO, F.lit(batch_no).cast("bigint"))
