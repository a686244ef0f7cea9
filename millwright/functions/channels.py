"""Helpers for reshaping channels between wide (column per channel), array and long (row per feature) formats."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import named
from millwright.schemas import CHANNELS, FEATURES


def build_channel_columns(
    build_expr: Callable[[int, str], Column], suffix: str = ""
) -> list[Column]:
    """Build six columns named after the channels. `build_expr` receives each channel's index and column name."""
    return [
        build_expr(index, name).alias(name + suffix)
        for index, name in enumerate(CHANNELS)
    ]


def build_channel_array(build_expr: Callable[[str], Column]) -> Column:
    """Build an array with one element per channel. `build_expr` receives each channel's column name."""
    return F.array(*map(build_expr, CHANNELS))


def feature_name(channel_no: Column | str = "channel_no") -> Column:
    """Return the `feature` column for a zero-based channel index."""
    return F.get(F.lit(list(FEATURES)), channel_no).alias("feature")


def explode_features(
    build_columns: Callable[[int, str], Mapping[str, Column]],
) -> Column:
    """Explode into six rows, one per channel, with `feature` and the columns returned by `build_columns`."""
    rows = [
        {"feature": F.lit(FEATURES[index]), **build_columns(index, name)}
        for index, name in enumerate(CHANNELS)
    ]
    return F.inline(F.array(*(F.struct(*named(row)) for row in rows)))
