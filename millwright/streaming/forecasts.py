"""Batch handlers that monitor the stream of published forecasts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.operators.anomalies import find_range_violations
from millwright.operators.published import (
    FORECAST_KEY,
    deduplicate_forecasts,
    is_well_formed,
    latest_forecasts,
    join_scaler,
)
from millwright.session import cached, checkpoint_frame
from millwright.sources.layouts import add_bucket_column, add_date_column
from millwright.sources.outputs import OutputTable
from millwright.streaming.runner import Batch, BatchHandler


def make_latest_forecast_handler(
    latest_table: OutputTable, malformed_table: OutputTable
) -> BatchHandler:
    """Return a handler that upserts each machine's latest well-formed forecast and quarantines malformed ones.

    Only the buckets of the machines in a batch are read and rewritten.
    """

    def handle_batch(forecasts: DataFrame, _: Batch) -> None:
        malformed_table.insert_new(
            add_date_column(forecasts.filter(~is_well_formed()), "made_at"),
            FORECAST_KEY,
        )
        updates = add_bucket_column(latest_forecasts(forecasts), latest_table.split_by)
        if not latest_table.exists():
            latest_table.append(updates)
        elif buckets := latest_table.partitions_of(
            updates := checkpoint_frame(updates)
        ):
            latest_table.rewrite(
                latest_forecasts(latest_table.read(buckets).unionByName(updates))
            )

    return handle_batch


def make_anomaly_log_handler(
    log_table: OutputTable, read_models: Callable[[], DataFrame]
) -> BatchHandler:
    """Return a handler that logs each channel forecast to be out of range. Redelivered forecasts add no rows."""

    def handle_batch(forecasts: DataFrame, _: Batch) -> None:
        with cached(read_models().drop("weights")) as models:
            violations = find_range_violations(
                join_scaler(deduplicate_forecasts(forecasts), models)
            )
            log_table.insert_new(
                add_date_column(violations, "made_at"), [*FORECAST_KEY, "feature"]
            )

    return handle_batch
