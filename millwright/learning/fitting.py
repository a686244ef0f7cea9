"""Fit one model per machine from per-block summaries, so that no task has to hold a long series in memory."""

import io
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.blocks import BLOCK_KEY
from millwright.operators.kernels import Record, map_partitions
from millwright.operators.training_set import TrainingSet
from millwright.schemas import KEY
from millwright.session import get_shuffle_partitions, get_tuning_value

Summariser = Callable[[Record], np.ndarray]

# Errors that a single machine's data can cause. Any other exception is a bug and fails the job.
_NUMERIC_ERRORS = (ArithmeticError, np.linalg.LinAlgError)


def fit_per_machine(
    blocks: DataFrame,
    summarise: Summariser,
    solve: Callable[[np.ndarray, int], tuple],
    schema: str,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> DataFrame:
    """Reduce each block with `summarise`, merge the summaries of each machine and `solve` them.

    `solve` also receives the series length, and returns the columns of `schema`. If a machine hits a numerical
    error, those columns are null and `error` holds the message; other machines are not affected.

    Summaries are merged by tree aggregation, starting within each input partition. Because a model is smaller than
    its summary, a machine is solved as soon as one task has merged all its blocks: immediately for a short series.
    """

    def merge_level(partials: DataFrame, get_summary: Summariser) -> DataFrame:
        def merge_partition(records: Iterator[Record]) -> Iterator[tuple]:
            for machine_id, group in groupby(records, attrgetter(KEY)):
                first = next(group)
                metadata = (
                    machine_id,
                    first.block_no,
                    first.series_rows,
                    first.series_blocks,
                )
                if first.solved:
                    yield *metadata, first.blocks_seen, True, None, first.error, first.fit
                    continue
                summary = get_summary(first)
                blocks_seen = first.blocks_seen
                for part in group:
                    summary = merge(summary, get_summary(part))
                    blocks_seen = blocks_seen + part.blocks_seen
                if blocks_seen == first.series_blocks:
                    yield *metadata, blocks_seen, True, None, *_try_solve(
                        solve, summary, first.series_rows
                    )
                else:
                    yield *metadata, blocks_seen, False, _serialize_summary(
                        summary
                    ), None, None

        output_schema = f"""
            {KEY} string, block_no bigint, series_rows bigint, series_blocks bigint,
            blocks_seen bigint, solved boolean, summary binary, error string, fit struct<{schema}>"""
        return map_partitions(
            partials.sortWithinPartitions(*BLOCK_KEY),
            merge_partition,
            output_schema,
            batch_rows=64,
        )

    partials = merge_level(
        blocks.withColumns({"blocks_seen": F.lit(1), "solved": F.lit(False)}), summarise
    )
    for num_buckets in _plan_merge_tree(
        get_shuffle_partitions(blocks.sparkSession),
        get_tuning_value(blocks.sparkSession, "mergeFanIn"),
    ):
        partials = merge_level(
            partials.repartition(KEY, F.col("block_no") % num_buckets),
            _deserialize_summary,
        )
    return partials.select(KEY, "error", "fit.*")


def join_fit_outcomes(training_set: TrainingSet, fits: DataFrame) -> DataFrame:
    """Left-join a training set's machines to their fits, setting the status to 'failed' if a fit has an `error`."""
    has_error = F.col("error").isNotNull()
    status_updates = {
        "status": F.when(has_error, "failed").otherwise(F.col("status")),
        "reason": F.when(has_error, "training_error").otherwise(F.col("reason")),
    }
    return (
        training_set.workspaces()
        .join(fits.hint("merge"), KEY, "left")
        .withColumns(status_updates)
    )


def sum_fleet_summaries(
    blocks: DataFrame, summarise: Summariser, dimensions: tuple[int, ...]
) -> np.ndarray:
    """Sum a fixed-size summary over all blocks of all machines. Only the total is collected to the driver."""

    def sum_partition(records: Iterator[Record]) -> Iterator[tuple]:
        yield (sum(map(summarise, records), np.zeros(dimensions)).ravel(),)

    partition_sums = map_partitions(blocks, sum_partition, "cells array<double>")
    cells = partition_sums.select(F.posexplode("cells").alias("cell", "part"))
    total = np.zeros(dimensions)
    for cell, value in cells.groupBy("cell").sum("part").collect():
        total.flat[cell] = value
    return total


def _plan_merge_tree(num_partitions: int, fan_in: int) -> list[int]:
    """Return the number of buckets per machine at each level of the merge tree. The last level has one."""
    num_buckets = -(-num_partitions // max(fan_in, 2))
    return (
        [num_buckets]
        if num_buckets == 1
        else [num_buckets, *_plan_merge_tree(num_buckets, fan_in)]
    )


def _try_solve(
    solve: Callable[[np.ndarray, int], tuple], summary: np.ndarray, series_rows: int
) -> tuple:
    """Return `(None, fit)` on success, or `(error, None)` on a numerical failure."""
    if not np.isfinite(summary).all():
        return "the scaled readings are not finite", None
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            return None, solve(summary, series_rows)
    except _NUMERIC_ERRORS as exc:
        return f"{type(exc).__name__}: {exc}", None


def _serialize_summary(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return buffer.getvalue()


def _deserialize_summary(part: Record) -> np.ndarray:
    return np.load(io.BytesIO(part.summary))
