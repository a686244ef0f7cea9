"""Sliding windows over series of any length.

Windows at stride 1 are sixty times the size of the readings, so they are never shuffled. Each series is split into
fixed-size blocks, each overlapping the next by just enough rows to complete its last window. Every window belongs
to exactly one block, and the blocks of a high-volume machine are distributed across the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.channels import build_channel_array, build_channel_columns
from millwright.functions.clock import to_micros, period_start
from millwright.functions.numeric import floor_div
from millwright.operators.series import SLICE_WIDTH, Series
from millwright.schemas import KEY
from millwright.session import get_tuning_value

BLOCK_KEY = [KEY, "block_no"]


@dataclass(frozen=True)
class SeriesBlocks:
    """Series split into blocks. Block `b` holds the windows starting at positions `b * size` to `(b + 1) * size - 1`.

    `frame` has one row per block: `block_no`, `first_position`, `series_rows`, `series_blocks`, `values` (one
    array per channel) and, optionally, `times`.
    """

    frame: DataFrame
    slices: DataFrame
    size: int

    def block_of(self, position: Column) -> Column:
        """Return the number of the block containing the window that starts at `position`."""
        return floor_div(position, self.size)

    def join(self, other: DataFrame) -> DataFrame:
        """Join the blocks to `other` on machine and `block_no`, without reshuffling the blocks."""
        # Force a sort-merge join: Spark underestimates array sizes and might otherwise broadcast the blocks.
        return other.join(self.frame.hint("merge"), BLOCK_KEY)

    def with_facts(
        self,
        dimension: DataFrame,
        during: Callable[[Column, Column], Column] | None = None,
    ) -> DataFrame:
        """Join the blocks to per-machine dimension rows, such as models, replicating each row once per block.

        `during` tests whether a row is valid at any point between two timestamps. If it is given, the row is
        replicated only to blocks that may overlap its validity period.
        """
        block_ranges = self.slices.select(
            KEY,
            period_start(F.timestamp_micros("slice_id"), SLICE_WIDTH).alias("opens_at"),
            self.block_of(F.col("first_position") + self.size - 1).alias("from_block"),
            self.block_of(F.col("first_position") + F.col("slice_rows") - 1).alias(
                "to_block"
            ),
        ).filter(F.col("from_block") <= F.col("to_block"))
        if during is None:
            joined = block_ranges.join(dimension, KEY)
        else:
            # Including its overlap, block `b` ends before block `b + 2` starts.
            second_next_start = F.lead("opens_at", 2).over(
                Window.partitionBy(KEY).orderBy("from_block")
            )
            bounded_ranges = block_ranges.withColumn(
                "ends_by",
                F.timestamp_micros(
                    F.unix_micros(second_next_start) + to_micros(SLICE_WIDTH)
                ),
            )
            joined = bounded_ranges.join(dimension, KEY).filter(
                F.coalesce(during(F.col("opens_at"), F.col("ends_by")), F.lit(True))
            )
        repartitioned = joined.drop("opens_at", "ends_by").repartition(
            KEY, "from_block"
        )
        replicated = repartitioned.withColumn(
            "block_no", F.explode(F.sequence("from_block", "to_block"))
        )
        return self.join(replicated.drop("from_block", "to_block"))


def pack_blocks(
    series: Series,
    span: int,
    value_fn: Callable[[str], Column],
    with_times: bool = False,
) -> SeriesBlocks:
    """Pack readings into blocks for windows of `span` rows. `value_fn` maps a channel name to the value to store."""
    block_size = max(get_tuning_value(series.rows.sparkSession, "blockRows"), span)
    position = F.col("position")
    last_start = F.col("series_rows") - span
    first_block = floor_div(F.greatest(position - (span - 1), F.lit(0)), block_size)
    last_block = floor_div(F.least(position, last_start), block_size)
    time_columns = ["ts"] if with_times else []
    block_rows = series.rows.filter(last_start >= 0).select(
        KEY,
        "series_rows",
        F.explode(F.sequence(first_block, last_block)).alias("block_no"),
        F.struct(
            "position",
            *time_columns,
            *build_channel_columns(lambda _, name: value_fn(name)),
        ).alias("row"),
    )
    packed = block_rows.groupBy(*BLOCK_KEY).agg(
        F.max("series_rows").alias("series_rows"),
        F.sort_array(F.collect_list("row")).alias("rows"),
    )
    frame = packed.select(
        *BLOCK_KEY,
        (F.col("block_no") * block_size).alias("first_position"),
        "series_rows",
        (floor_div(last_start, block_size) + 1).alias("series_blocks"),
        build_channel_array(lambda name: F.col(f"rows.{name}")).alias("values"),
        *(F.col(f"rows.{name}").alias("times") for name in time_columns),
    )
    return SeriesBlocks(frame, series.slices, block_size)


def sliding_windows(values: np.ndarray, span: int) -> np.ndarray:
    """Return a block's windows as a zero-copy view of shape (channel, window, span)."""
    return sliding_window_view(values, span, axis=-1)
