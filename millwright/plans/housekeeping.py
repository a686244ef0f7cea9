"""Maintenance jobs for the tables that other jobs write."""

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.layouts import (
    ANOMALY_LAYOUT,
    DATE_LAYOUT,
    DATE_COLUMN,
    FORECAST_LAYOUT,
    READING_LAYOUT,
)
from millwright.sources.tables import OutputFolder

_LAYOUTS = {
    "readings": READING_LAYOUT,
    "distinct_readings": READING_LAYOUT,
    "forecast_log": FORECAST_LAYOUT,
    "anomaly_log": ANOMALY_LAYOUT,
}
_DATE_AND_WRITE_ID_PATTERN = re.compile(
    rf"/{DATE_COLUMN}=([^/]+)/part-\d+-([-0-9a-f]{{36}})"
)


def compact_table(
    spark: SparkSession, data_dir: str, *, table: str = "readings", min_appends: int = 2
) -> DataFrame:
    """Compact the small files of a date-partitioned table and return the row count of each rewritten partition.

    A partition is rewritten if it has files from at least `min_appends` writes. Run this only while no other job is
    writing to the table.
    """
    target_table = OutputFolder(spark, data_dir).table(
        table, **_LAYOUTS.get(table, DATE_LAYOUT)
    )
    # Spark includes the write's UUID in the name of every part file.
    writes = {
        match.groups()
        for path in target_table.read().inputFiles()
        if (match := _DATE_AND_WRITE_ID_PATTERN.search(path))
    }
    dates_to_compact = [
        day
        for day, appends in Counter(day for day, _ in writes).items()
        if appends >= min_appends
    ]
    target_table.rewrite(target_table.read(dates_to_compact))
    return target_table.read(dates_to_compact).groupBy(DATE_COLUMN).count()
