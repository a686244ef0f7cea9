"""The serving loop, which maintains the current forecast per machine and keeps downstream tables in sync."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.clock import (
    Clock,
    in_lookback,
    timestamp_literal,
    to_micros,
    micros_between,
)
from millwright.operators import anomalies, forecasting, published
from millwright.operators.registry import get_serving_models, get_serving_outcomes
from millwright.schemas import KEY, READING_ORDER, VERSION
from millwright.session import checkpoint_frame, run_concurrently
from millwright.sources.layouts import (
    ANOMALY_LAYOUT,
    DATE_COLUMN,
    FORECAST_LAYOUT,
    READING_LAYOUT,
    add_bucket_column,
    add_date_column,
)
from millwright.sources.outputs import upsert_by_key
from millwright.sources.tables import OutputFolder, drop_missing_workspace_ids
from millwright.streaming.runner import Batch


@dataclass(frozen=True)
class ServingCycle:
    """One iteration of the serving loop at time `now`.

    `changed` holds the new state rows of machines whose context or model changed, and `serving` holds all active
    models. `resumed` marks the first cycle of a run, whose work the previous run may have partially completed.
    """

    now: datetime
    arrived: DataFrame
    batch: Batch
    changed: DataFrame
    serving: DataFrame
    registry_changed: bool
    resumed: bool


CycleListener = Callable[[ServingCycle], None]


@dataclass
class ForecastStateTable:
    """Maintains the state table `name`, with one row per machine holding its latest readings and their forecast.

    The table is bucketed by machine, and a cycle reads and rewrites only the buckets of changed machines. A machine
    has no forecast if it has no model, or if its context is too short or spans more than `lookback`. Readings dated
    at or after the `clock` time are buffered in a separate table until they are due, unless `hold_early` is false.

    `publishers` are called before each cycle's state is saved, so an interrupted cycle's changes are redelivered to
    them after a restart. `observers` are called after the state is saved.
    """

    out: OutputFolder
    name: str
    read_models: Callable[[], DataFrame]
    shape: WindowShape
    clock: Clock
    lookback: timedelta | None = None
    order: Sequence[str] = READING_ORDER
    hold_early: bool = True
    publishers: list[CycleListener] = field(default_factory=list)
    observers: list[CycleListener] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.table = self.out.machine_table(self.name)
        self._early = self.out.table(f"{self.name}_early_readings", **READING_LAYOUT)
        self._registry_files: set[str] | None = None
        self._serving: DataFrame | None = None
        self._last_cycle: datetime | None = None

    def __call__(self, readings: DataFrame, batch: Batch) -> None:
        """Run one cycle. Only one context window of readings per machine is shuffled, regardless of batch size."""
        now = self.clock()
        incoming = readings.dropna(subset=KEY)
        due_readings, registry_changed = run_concurrently(
            self.out.spark,
            lambda: self._due(incoming, batch, now) if self.hold_early else incoming,
            self._reload_registry,
        )
        new_windows = forecasting.build_recent_windows(
            forecasting.zero_fill_readings(due_readings),
            self.shape.context_length,
            self.order,
        )
        new_windows = add_bucket_column(new_windows, self.table.split_by)
        stored = None
        if self.table.exists():
            new_windows = checkpoint_frame(new_windows)
            stored = self.table.read(
                None if registry_changed else self.table.partitions_of(new_windows)
            )
        changed = self._forecast(
            self._merged(new_windows, stored, everyone=registry_changed), now
        )
        if self.publishers or stored is not None:
            changed = checkpoint_frame(changed)

        cycle = ServingCycle(
            now,
            incoming,
            batch,
            changed,
            self._serving,
            registry_changed,
            self._last_cycle is None,
        )
        for publisher in self.publishers:
            publisher(cycle)
        if stored is None:
            self.table.append(changed)
        elif buckets := self.table.partitions_of(changed):
            self.table.rewrite(upsert_by_key(self.table.read(buckets), changed, [KEY]))
        if self.hold_early and batch.folds(self.out.spark):
            self._early.replace(
                self._early.read().filter(F.col("ts") >= timestamp_literal(now))
            )
        for observer in self.observers:
            observer(cycle)
        self._last_cycle = now

    def forecasts(self) -> DataFrame:
        """Return one row for each machine that has a forecast."""
        return _filter_with_forecast(self.table.read())

    def _due(self, readings: DataFrame, batch: Batch, now: datetime) -> DataFrame:
        """Buffer future-dated readings and return the rest, along with buffered readings that are now due."""
        is_due = F.col("ts") < timestamp_literal(now)
        batch.append_once(
            self._early,
            add_date_column(readings.filter(~is_due), "ts"),
            [KEY, *self.order],
        )
        buffered = self._early.read_dates(
            self._last_cycle and self._last_cycle.date(), now.date()
        ).drop(DATE_COLUMN)
        if self._last_cycle:
            buffered = buffered.filter(
                F.col("ts") >= timestamp_literal(self._last_cycle)
            )
        due_readings = readings.unionByName(buffered).filter(is_due)
        return (
            due_readings.dropDuplicates([KEY, *self.order])
            if batch.replayed
            else due_readings
        )

    def _reload_registry(self) -> bool:
        """Reload the serving models if the registry's files have changed, and return whether they have."""
        models = self.read_models()
        current_files = set(models.inputFiles())
        previous_files = self._registry_files
        if current_files != previous_files:
            self._serving, self._registry_files = (
                checkpoint_frame(get_serving_models(models, self.shape)),
                current_files,
            )
        return current_files != previous_files

    def _merged(
        self, new_windows: DataFrame, stored: DataFrame | None, everyone: bool
    ) -> DataFrame:
        """Merge new and stored windows into candidate contexts, keeping the stored `made_at` and `inputs`."""
        if stored is None:
            return new_windows.withColumns(
                {
                    "made_at": F.lit(None).cast("timestamp"),
                    "inputs": F.lit(None).cast("bigint"),
                }
            )
        stored = stored if everyone else stored.join(new_windows, KEY, "left_semi")
        combined = stored.select(*new_windows.columns, "made_at", "inputs").unionByName(
            new_windows, allowMissingColumns=True
        )
        # Deduplicate so that redelivered readings, such as those of a replayed batch, have no effect.
        newest_first = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("window"))), asc=False
        )
        return combined.groupBy(KEY).agg(
            F.reverse(F.slice(newest_first, 1, self.shape.context_length)).alias(
                "window"
            ),
            *(
                F.max(name).alias(name)
                for name in (self.table.split_by, "made_at", "inputs")
            ),
        )

    def _forecast(self, contexts: DataFrame, now: datetime) -> DataFrame:
        """Return new state rows for machines whose context or model differs from the stored forecast's inputs."""
        is_ready = F.size("window") == self.shape.context_length
        if self.lookback is not None:
            is_ready &= micros_between(
                F.element_at("window.ts", 1), forecasting.origin_ts()
            ) <= to_micros(self.lookback)
        input_hash = F.xxhash64("window", VERSION, "data_min", "data_max", "weights")
        changed = forecasting.join_models(contexts, self._serving, "left").filter(
            ~input_hash.eqNullSafe(F.col("inputs"))
        )
        return changed.select(
            KEY,
            "window",
            VERSION,
            "data_min",
            "data_max",
            forecasting.origin_ts(),
            # Keep `made_at` strictly increasing per machine, even if the clock does not advance.
            F.greatest(
                timestamp_literal(now), F.timestamp_micros(F.unix_micros("made_at") + 1)
            ).alias("made_at"),
            F.when(is_ready, forecasting.predict(forecasting.scale_channels())).alias(
                "predictions"
            ),
            input_hash.alias("inputs"),
            self.table.split_by,
        )


class ForecastPublisher:
    """Writes each new forecast to `forecast_log`, its anomalies to `anomaly_log` and its health card to `live_cards`."""

    def __init__(self, out: OutputFolder) -> None:
        self.cards = out.machine_table("live_cards")
        self._forecasts = out.table("forecast_log", **FORECAST_LAYOUT)
        self._anomalies = out.table("anomaly_log", **ANOMALY_LAYOUT)

    def __call__(self, cycle: ServingCycle) -> None:
        if not cycle.registry_changed and cycle.changed.isEmpty():
            return
        forecasts = checkpoint_frame(
            anomalies.with_context_stats(_filter_with_forecast(cycle.changed)).drop(
                "window"
            )
        )
        forecast_entries = add_date_column(
            anomalies.to_forecast_log_entries(forecasts), "made_at"
        )
        if cycle.resumed and self._forecasts.exists():
            # A retried cycle has a later `made_at`, so deduplicate its forecasts by content.
            (min_origin_ts,) = (
                forecasts.agg(F.min("origin_ts")).toArrow().column(0).to_pylist()
            )
            logged = self._forecasts.read_dates(
                (min_origin_ts or cycle.now).date(), None
            )
            forecast_entries = forecast_entries.join(
                logged, [KEY, "origin_ts", VERSION, "predictions"], "left_anti"
            )
        anomaly_entries = add_date_column(
            anomalies.to_anomaly_entries(forecasts), "origin_ts"
        )
        run_concurrently(
            self.cards.spark,
            lambda: self._forecasts.append(forecast_entries),
            lambda: self._anomalies.insert_new(anomaly_entries, anomalies.ANOMALY_KEY),
            lambda: self._update_cards(
                cycle, anomalies.to_forecast_log_entries(forecasts)
            ),
        )

    def _update_cards(self, cycle: ServingCycle, forecast_entries: DataFrame) -> None:
        detail_columns = {
            "origin_ts": F.col("origin_ts"),
            "anomalies": anomalies.count_flagged_channels(),
        }
        model_keys = cycle.serving.select(KEY, VERSION)
        if self.cards.exists():
            unchanged_cards = self.cards.read(
                None
                if cycle.registry_changed
                else self.cards.partitions_of(cycle.changed)
            )
            unchanged_cards = unchanged_cards.join(cycle.changed, KEY, "left_anti")
            if cycle.registry_changed:
                unchanged_cards = unchanged_cards.join(
                    model_keys, [KEY, VERSION], "left_semi"
                )
                model_keys = model_keys.join(unchanged_cards, KEY, "left_anti")
            else:
                model_keys = model_keys.join(cycle.changed, KEY, "left_semi")
        new_cards = add_bucket_column(
            published.build_health_cards(model_keys, forecast_entries, detail_columns),
            self.cards.split_by,
        )
        if not self.cards.exists():
            self.cards.append(new_cards)
        elif cycle.registry_changed:
            self.cards.replace(new_cards.unionByName(unchanged_cards))
        else:
            self.cards.rewrite(new_cards.unionByName(unchanged_cards))


class StatusTracker:
    """Records which machines each cycle served or skipped in `serving_status`, with a summary in `serving_loop`.

    The lookback window slides for the whole fleet, so every machine is recounted, using a narrow table of timestamps.
    """

    def __init__(self, state_table: ForecastStateTable, interval: timedelta) -> None:
        self.status = state_table.out.table("serving_status")
        self._summary = state_table.out.table("serving_loop")
        self._times = state_table.out.table(
            f"{state_table.name}_reading_times", **READING_LAYOUT
        )
        self._board = state_table
        self._interval = interval

    def __call__(self, cycle: ServingCycle) -> None:
        lookback = self._board.lookback
        key_columns = [KEY, *READING_ORDER]
        window_start = cycle.now - lookback
        recent = cycle.arrived.select(key_columns).filter(
            F.col("ts") >= timestamp_literal(window_start)
        )
        cycle.batch.append_once(self._times, add_date_column(recent, "ts"), key_columns)
        if cycle.batch.folds(self._times.spark):
            self._times.replace(
                self._times.read().filter(
                    F.col("ts") >= timestamp_literal(window_start)
                )
            )
        in_window = self._times.read_dates(
            window_start.date(), cycle.now.date()
        ).filter(in_lookback("ts", cycle.now, lookback))
        last_seen = self._board.table.read().select(
            KEY, F.col("origin_ts").alias("last_ts")
        )
        self.status.replace(
            drop_missing_workspace_ids(
                get_serving_outcomes(
                    last_seen, in_window, cycle.serving, self._board.shape
                )
            )
        )
        self._summary.replace(
            self.status.read().agg(
                timestamp_literal(cycle.now).alias("cycle_ts"),
                F.lit(self._interval.total_seconds()).alias("interval_seconds"),
                F.lit(lookback.total_seconds()).alias("lookback_seconds"),
                F.count(VERSION).alias("workspaces_with_model"),
                F.count_if(F.col("outcome") == "served").alias("workspaces_served"),
            )
        )


def _filter_with_forecast(state: DataFrame) -> DataFrame:
    return state.filter(F.col("predictions").isNotNull())
