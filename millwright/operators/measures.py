"""Partial aggregates that can be merged in any order across time slices, loads or micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """A per-row expression and the aggregate function (sum, min or max) that merges both rows and partial results."""

    merge: Callable[[Column | str], Column]
    value: Column


Measures = Mapping[str, Measure]


def count_of(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those that match `condition`."""
    return Measure(
        F.sum, F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def aggregate_measures(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Group by `keys` and compute each measure."""
    return df.groupBy(*keys).agg(
        *(merge(value).alias(name) for name, (merge, value) in measures.items())
    )


def merge_aggregates(
    partials: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Merge partial aggregates that share a key."""
    return partials.groupBy(*keys).agg(
        *(measure.merge(name).alias(name) for name, measure in measures.items())
    )
