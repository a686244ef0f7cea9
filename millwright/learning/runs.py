"""Resumable training runs and model promotion decisions."""

from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.config import WindowShape
from millwright.functions.clock import timestamp_literal, format_model_version
from millwright.functions.numeric import value_range
from millwright.operators.evaluation import (
    join_blocks_with_models,
    compute_physical_errors,
)
from millwright.operators.joins import join_dimension
from millwright.operators.kernels import Record, map_rows
from millwright.operators.registry import as_saved
from millwright.operators.training_set import split_point
from millwright.schemas import KEY, VERSION
from millwright.sources.outputs import OutputTable


def with_run_version(fits_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run's model version and training timestamp columns."""
    return fits_df.withColumns(
        {
            VERSION: F.lit(format_model_version(as_of)),
            "trained_at": timestamp_literal(as_of),
        }
    )


def filter_successful_fits(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcomes of machines that were trained successfully."""
    return outcomes_df.filter(F.col("status") == "success")


def to_registry_rows(outcomes_df: DataFrame) -> DataFrame:
    """Convert a run's successful fits to the model registry schema."""
    return as_saved(filter_successful_fits(outcomes_df))


def run_resumable_training(
    readings_df: DataFrame,
    fit: Callable[[DataFrame], DataFrame],
    checkpoint_table: OutputTable,
    as_of: datetime,
    num_batches: int = 1,
    **settings: object,
) -> DataFrame:
    """Fit the machines not yet in `checkpoint_table` for this version, and return all of the version's outcomes.

    The fleet is trained in `num_batches` batches, each saved before the next starts, so an interruption loses at most
    one batch. The `settings` that affect the result are saved with it; resuming with different ones raises an error.
    """
    settings_repr = repr(sorted(settings.items()))

    def read_completed() -> DataFrame:
        return checkpoint_table.read().filter(
            F.col(VERSION) == format_model_version(as_of)
        )

    if checkpoint_table.exists() and (
        conflict := read_completed()
        .filter(F.col("settings") != settings_repr)
        .select("settings")
        .first()
    ):
        raise ValueError(
            f"version {format_model_version(as_of)} was trained with other settings: {conflict.settings}"
        )
    for batch_index in range(num_batches):
        pending_df = (
            readings_df
            if num_batches == 1
            else readings_df.filter(
                F.pmod(F.xxhash64(KEY), F.lit(num_batches)) == batch_index
            )
        )
        if checkpoint_table.exists():
            pending_df = join_dimension(
                pending_df, read_completed().select(KEY), "left_anti"
            )
        checkpoint_table.append(
            with_run_version(fit(pending_df), as_of).withColumn(
                "settings", F.lit(settings_repr)
            )
        )
    return read_completed()


def compare_candidates(
    readings_df: DataFrame,
    candidates_df: DataFrame,
    incumbents_df: DataFrame,
    shape: WindowShape,
    min_gain: float,
) -> DataFrame:
    """Compare each candidate model with the incumbent and return a decision: 'added', 'promoted' or 'kept'.

    Both are evaluated on the candidate's held-out windows, exactly as in serving. Their scalers differ, so errors
    are computed in physical units and normalised by the month's value range. A candidate is promoted only if it
    reduces the loss by more than the fraction `min_gain`.
    """

    def compute_validation_errors(block: Record) -> Iterator[tuple]:
        errors = (
            compute_physical_errors(block, shape)[:, split_point(block, shape.span) :]
            / block.unit[:, None, None]
        )
        yield block.workspace_id, block.is_new, np.sum(errors**2), errors.size

    def mse_where(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("squared"))),
            F.sum(F.when(condition, F.col("errors"))),
        )

    ranges_df = candidates_df.select(
        KEY, F.zip_with("data_min", "data_max", value_range).alias("unit")
    )
    models_df = candidates_df.withColumn("is_new", F.lit(True)).unionByName(
        incumbents_df.withColumn("is_new", F.lit(False))
    )
    blocks_df = join_blocks_with_models(
        readings_df, models_df.join(ranges_df, KEY), shape
    )
    error_sums_df = map_rows(
        blocks_df,
        compute_validation_errors,
        f"{KEY} string, is_new boolean, squared double, errors bigint",
    )
    candidate_loss = mse_where(F.col("is_new"))
    incumbent_loss = mse_where(~F.col("is_new"))
    decision = (
        F.when(incumbent_loss.isNull(), "added")
        .when(candidate_loss < incumbent_loss * (1 - min_gain), "promoted")
        .otherwise("kept")
    )
    return error_sums_df.groupBy(KEY).agg(
        candidate_loss.alias("candidate_loss"),
        incumbent_loss.alias("incumbent_loss"),
        decision.alias("decision"),
    )
