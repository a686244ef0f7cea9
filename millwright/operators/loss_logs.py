"""Replay early stopping on the logged losses of past training runs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.numeric import finite
from millwright.operators.registry import MODEL_KEY


def replay_early_stopping(
    losses: DataFrame, patience_values: Sequence[int]
) -> DataFrame:
    """Return the stopping epoch and best epoch of each run for each patience value.

    An epoch is an improvement if its validation loss is finite and strictly below all earlier ones. A run has one row
    per epoch after deduplication, so the window partitions are small.
    """
    run_window = Window.partitionBy(*MODEL_KEY)
    epoch_window = run_window.orderBy("epoch_no")
    previous_best_loss = F.min("val_loss").over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs = losses.select(
        *MODEL_KEY, "epoch_no", finite("val_loss").alias("val_loss")
    ).distinct()
    numbered = epochs.withColumns(
        {
            "line": F.row_number().over(epoch_window),
            "lines": F.count("*").over(run_window),
            "improves": F.col("val_loss")
            < F.coalesce(previous_best_loss, F.lit(math.inf)),
        }
    )
    running_best = F.max(
        F.when(F.col("improves"), F.struct("line", "epoch_no", "val_loss"))
    ).over(epoch_window)
    per_patience = numbered.withColumn("best", running_best).withColumn(
        "patience", F.explode(F.lit(list(patience_values)))
    )
    should_stop = F.col("line") - F.coalesce("best.line", F.lit(0)) == F.col("patience")
    outcome = F.struct(
        should_stop.alias("stopped"),
        F.col("epoch_no").alias("stop_epoch"),
        (F.col("lines") - F.col("line")).alias("epochs_saved"),
        F.col("best.epoch_no").alias("best_epoch"),
        F.col("best.val_loss").alias("best_val_loss"),
    )
    stop_candidates = per_patience.filter(
        should_stop | (F.col("line") == F.col("lines"))
    )
    first_stops = stop_candidates.groupBy(*MODEL_KEY, "patience").agg(
        F.min_by(outcome, "line").alias("ending")
    )
    return first_stops.select(*MODEL_KEY, "patience", "ending.*")
