"""Helpers for building select lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a mapping of names to expressions into a list of aliased columns."""
    return [column.alias(name) for name, column in columns.items()]


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to avoid re-evaluating it.

    The optimizer inlines an ordinary column's expression into every filter that uses it, but not a generator's.
    """
    return F.inline(F.array(F.struct(expr)))
