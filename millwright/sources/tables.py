"""Table paths, input readers and job output directories.

A data directory stores each table as `<name>.parquet`: either a single Parquet file or a directory, optionally
partitioned by date. Jobs write with the same naming convention, so one job's output directory can be the next job's
data directory.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.functions.clock import (
    as_utc,
    in_lookback,
    utc_date,
    build_time_range_filter,
)
from millwright.schemas import KEY, TABLE_SCHEMAS
from millwright.session import get_checkpoint_dir, get_tuning_value
from millwright.sources.files import HadoopFileSystem
from millwright.sources.layouts import BUCKET_PREFIX, DATE_COLUMN
from millwright.sources.outputs import (
    OutputTable,
    dates_between,
    empty_frame,
    list_partition_values,
)


def table_path(base_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a data or output directory."""
    return f"{str(base_dir).rstrip('/')}/{name}.{file_format}"


def feed_path(path: str) -> str:
    """Return the path of a table's feed: the append-only log that streams read if the table's files get rewritten."""
    return f"{path.rstrip('/').removesuffix('.parquet')}_feed.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, pruning any date partitions outside `first` to `last`."""
    return _read_date_partitions(
        spark,
        data_dir,
        name,
        (first or last) and (lambda dates: dates_between(dates, first, last)),
    )


def read_matching_dates(
    spark: SparkSession, data_dir: str, name: str, rows: DataFrame, time: str
) -> DataFrame:
    """Read the rows of a table that could match `rows` on the `time` column, pruning all other date partitions."""
    micros = F.unix_micros(time)
    daily_bounds = (
        rows.groupBy(utc_date(time).cast("string"))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    df = _read_date_partitions(
        spark, data_dir, name, {day for day, _, _ in daily_bounds}.intersection
    )
    return df.filter(
        build_time_range_filter(time, [bounds[1:] for bounds in daily_bounds])
    )


def _read_date_partitions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    partition_filter: Callable[[list[str]], Iterable[str]] | None,
) -> DataFrame:
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    dates = (
        list_partition_values(HadoopFileSystem(spark, path), path, DATE_COLUMN)
        if partition_filter
        else []
    )
    paths = (
        [f"{path}/{DATE_COLUMN}={day}" for day in partition_filter(dates)]
        if dates
        else [path]
    )
    return (
        spark.read.schema(schema).parquet(*paths).select(schema.names)
        if paths
        else empty_frame(spark, schema)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    return HadoopFileSystem(spark, str(data_dir)).exists(table_path(data_dir, name))


def read_lookback(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_of: datetime,
    lookback: timedelta,
    time: str = "ts",
) -> DataFrame:
    """Read the rows of a table whose `time` column is in `[as_of - lookback, as_of)`."""
    end = as_utc(as_of)
    df = read_table(
        spark,
        data_dir,
        name,
        (end - lookback).date(),
        (end - timedelta.resolution).date(),
    )
    return df.filter(in_lookback(time, as_of, lookback))


def drop_missing_workspace_ids(rows: DataFrame) -> DataFrame:
    """Drop rows whose workspace ID is null or empty."""
    return rows.filter(F.col(KEY) != "")


def filter_by_workspaces(
    rows: DataFrame, workspaces: Sequence[str] | None
) -> DataFrame:
    """Filter rows to the given workspace IDs, or return all rows if `workspaces` is None."""
    return (
        rows if workspaces is None else rows.filter(F.col(KEY).isin(list(workspaces)))
    )


def recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Read the readings in the lookback period that have a workspace ID."""
    return drop_missing_workspace_ids(
        read_lookback(spark, data_dir, "readings", as_of, lookback)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving at `path` as a stream, using the declared schema of the table `name`.

    If the table has a feed, the feed is read instead so that rewritten rows are not processed again.
    """
    fs = HadoopFileSystem(spark, path)
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(feed_path(path)):
        path = feed_path(path)
    elif fs.is_file(path):
        # The file stream source requires a directory or a glob, so express a single file as a glob pattern.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.load(path).select(columns)


class OutputFolder:
    """A job's output directory: `path` if given, otherwise a new directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path)
            if path
            else f"{get_checkpoint_dir(spark).rstrip('/')}/millwright-{uuid4().hex}"
        )

    def is_folder(self, other: str) -> bool:
        """Return whether `other` is the same directory, as when a job updates its input tables in place."""
        return HadoopFileSystem(self.spark, self.path).qualified(
            self.path
        ) == HadoopFileSystem(self.spark, str(other)).qualified(str(other))

    def table(
        self, name: str, file_format: str = "parquet", **layout: Any
    ) -> OutputTable:
        """Return the output table `name`. `layout` is passed to `OutputTable` as keyword arguments."""
        return OutputTable(
            self.spark,
            table_path(self.path, name, file_format),
            file_format=file_format,
            **layout,
        )

    def machine_table(self, name: str) -> OutputTable:
        """Return the output table `name`, bucketed by workspace ID. An existing table keeps its bucket count."""
        existing_partition = HadoopFileSystem(self.spark, self.path).last_name(
            table_path(self.path, name), f"{BUCKET_PREFIX}*"
        )
        bucket_col = (
            existing_partition.partition("=")[0]
            if existing_partition
            else f"{BUCKET_PREFIX}{get_tuning_value(self.spark, 'machineBuckets')}"
        )
        return self.table(name, split_by=bucket_col, sort_by=[KEY])

    def publish(self, name: str, rows: DataFrame, **layout: Any) -> DataFrame:
        """Overwrite the table `name` with `rows` and return the result read back from storage."""
        table = self.table(name, **layout)
        table.replace(rows)
        return table.read()

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the streaming query `name`."""
        return f"{self.path}/checkpoints/{name}"
