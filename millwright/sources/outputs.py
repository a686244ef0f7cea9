"""Output tables, stored as plain directories of Parquet files that any reader can open.

All changes are Spark writes. Spark's overwrite modes delete the old files before the new ones are in place, so an
overwrite is first written in full to a staging directory next to the table. If the job fails while copying the staged
data into the table, the next run retries the copy. A table supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StructField,
    StructType,
    TimestampType,
)

from millwright.functions.clock import build_time_range_filter
from millwright.operators.joins import (
    can_broadcast,
    null_safe_join,
    upsert_range_partitioned,
)
from millwright.session import cached, checkpoint_frame, get_shuffle_partitions
from millwright.sources.files import HadoopFileSystem
from millwright.sources.layouts import BUCKET_PREFIX


@dataclass
class OutputTable:
    """A table at `path`, optionally partitioned by the date or bucket column `split_by` and sorted by `sort_by`.

    A directory that already contains data is only written to if this class created it, as indicated by the presence of
    its staging directory.
    """

    spark: SparkSession
    path: str
    split_by: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # Whether to repartition before writing. Disable to skip the shuffle when rows are already grouped by partition.
    gather: bool = True

    def __post_init__(self) -> None:
        parent_dir, _, name = self.path.rstrip("/").rpartition("/")
        self._files, self._staging = (
            HadoopFileSystem(self.spark, self.path),
            f"{parent_dir or '.'}/_staging/{name}",
        )
        self._schema: StructType | None = None
        for staged_path in (
            f"{self._staging}/{name}" for name in self._files.names(self._staging)
        ):
            if self._files.exists(f"{staged_path}/_STAGED") and not self._files.exists(
                f"{staged_path}/_COPIED"
            ):
                self._copy_over(staged_path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return (
            self._schema is not None
            or self._files.is_file(self.path)
            or bool(self._files.last_name(self.path))
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return list_partition_values(self._files, self.path, self.split_by)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in `rows` as strings."""
        return {
            value
            for (value,) in rows.select(F.col(self.split_by).cast("string"))
            .distinct()
            .collect()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The DataFrame is valid until they are overwritten."""
        schema = self._stored_schema()
        reader = (
            self.spark.read.schema(schema)
            .format(self.file_format)
            .options(**self.options)
        )
        if partitions is None:
            return reader.load(self.path).select(schema.names)
        paths = [
            f"{self.path}/{self.split_by}={value}"
            for value in set(partitions) & set(self.partitions())
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return reader.load(paths, basePath=self.path).select(schema.names)

    def read_dates(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read the partitions from `start_date` to `end_date` inclusive, without listing files in the others."""
        return self.read(dates_between(self.partitions(), start_date, end_date))

    def append(self, rows: DataFrame, bulk: bool = False) -> None:
        """Append rows. A `bulk` load is range-partitioned on the sort order across all shuffle partitions."""
        self.claim(rows)
        self._write(self._arranged(rows, bulk), "append")

    def insert_new(
        self, rows: DataFrame, key_cols: Sequence[str], bulk: bool = False
    ) -> None:
        """Insert the rows whose key is not yet in the table. The key must determine the partition."""
        if self.exists():
            rows = checkpoint_frame(rows)
            rows = null_safe_join(
                rows, self.stored_keys(rows, key_cols), key_cols, "left_anti"
            )
        self.append(rows, bulk)

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows, replacing all existing rows with the same key. The key must determine the partition.

        Only partitions that contain a matching key are rewritten. Rows for other partitions are appended.
        """
        if not self.exists():
            self.append(rows)
            return
        rows = checkpoint_frame(rows)
        if self.split_by is None:
            if self.stored_keys(rows, key_cols).isEmpty():
                self.append(rows)
            else:
                self.rewrite(upsert_by_key(self.read(), rows, key_cols))
            return
        self.merge(
            rows,
            key_cols,
            self.partitions_of(self.stored_keys(rows, key_cols, self.split_by)),
        )

    def merge(
        self, rows: DataFrame, key_cols: Sequence[str], affected_partitions: set[str]
    ) -> None:
        """Upsert rows, given the partitions that contain matching keys. `rows` must not be derived from this table."""
        is_affected = F.col(self.split_by).cast("string").isin(affected_partitions)
        if affected_partitions:
            self._replace_keys(
                self.read(affected_partitions), rows.filter(is_affected), key_cols
            )
        self.append(rows.filter(~is_affected))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        if self.exists():
            self.claim()
            self._overwrite(rows, "static")
        else:
            self.append(rows)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, which may be derived from the table itself."""
        if self.exists():
            self.claim(rows)
            self._overwrite(rows, "dynamic")
        else:
            self.append(rows)

    def replace_where(
        self,
        condition: Column,
        rows: DataFrame,
        start_date: date | None,
        end_date: date | None,
    ) -> None:
        """Replace existing rows matching `condition` with `rows`. All must be dated from `start_date` to `end_date`."""
        affected_partitions = (
            self.partitions_of(self.read_dates(start_date, end_date).filter(condition))
            if self.exists()
            else set()
        )
        if not affected_partitions:
            self.append(rows)
            return
        with cached(rows):
            merged_df = (
                self.read(affected_partitions | self.partitions_of(rows))
                .filter(~condition)
                .unionByName(rows)
            )
            if affected_partitions <= self.partitions_of(merged_df):
                self.rewrite(merged_df)
            else:
                # Dynamic partition overwrite cannot clear a partition for which it has no rows.
                self.replace(self.read().filter(~condition).unionByName(rows))

    def near(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Read the existing rows that could share a key with `rows`, pruning by partition and key timestamp range.

        Rows with a null in a key column are excluded unless `rows` also has a null in that column.
        """
        if self.split_by is None:
            return self.read()
        time_col = next(
            (
                name
                for name in key_cols
                if rows.schema[name].dataType == TimestampType()
            ),
            None,
        )
        micros = F.unix_micros(time_col) if time_col else F.lit(None)
        null_flags = F.struct(
            *(F.bool_or(F.isnull(name)).alias(name) for name in key_cols)
        ).alias("nulls")
        partition_stats = (
            rows.groupBy(F.col(self.split_by).cast("string"))
            .agg(F.min(micros), F.max(micros), null_flags)
            .collect()
        )
        existing_df = self.read(value for value, *_ in partition_stats)
        for name in key_cols:
            if not any(stats.nulls[name] for stats in partition_stats):
                existing_df = existing_df.filter(F.col(name).isNotNull())
        return (
            existing_df.filter(
                build_time_range_filter(
                    time_col, [stats[1:3] for stats in partition_stats]
                )
            )
            if time_col
            else existing_df
        )

    def claim(self, rows: DataFrame | None = None) -> None:
        """Check that the table is safe to write to, creating the staging directory if the table is new.

        Raises if the path contains data that this class did not create, or if writing `rows` would not match the
        existing columns or partitioning.
        """
        if not self.exists():
            self._files.make_folder(self._staging)
        elif not self._files.exists(self._staging):
            raise FileExistsError(
                f"{self.path} holds other data; choose another output folder"
            )
        elif rows is not None:
            partition_col = self._files.last_name(self.path).rpartition("=")[0] or None
            if partition_col != self.split_by or set(rows.columns) != set(
                self._stored_schema().names
            ):
                raise ValueError(
                    f"{self.path} has other columns or partitions: {self._stored_schema().names}"
                )

    def stored_keys(
        self, rows: DataFrame, key_cols: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        """Return `key_cols` and `extra_cols` for every existing row whose key appears in `rows`."""
        # Put the incoming keys on the right so a small batch can be broadcast without shuffling the existing keys.
        return null_safe_join(
            self.near(rows, key_cols).select(*key_cols, *extra_cols),
            rows.select(*key_cols),
            key_cols,
            "left_semi",
        )

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            sample_path = f"{self.path}/{self._files.last_name(self.path)}"
            data_fields = self.spark.read.load(
                sample_path, self.file_format, **self.options
            ).schema.fields
            partition_fields = (
                [StructField(self.split_by, self._split_type())]
                if self.split_by
                else []
            )
            self._schema = StructType([*data_fields, *partition_fields])
        return self._schema

    def _split_type(self) -> DataType:
        return IntegerType() if self.split_by.startswith(BUCKET_PREFIX) else DateType()

    def _replace_keys(
        self, existing_df: DataFrame, rows: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Upsert `rows` into the partitions in `existing_df` with a single shuffle.

        Uses a broadcast anti join if the incoming keys are small enough, and a range-partitioned upsert otherwise.
        """
        if can_broadcast(rows, key_cols, fact_bytes=32):
            self.rewrite(
                null_safe_join(
                    existing_df,
                    F.broadcast(rows.select(*key_cols)),
                    key_cols,
                    "left_anti",
                ).unionByName(rows)
            )
            return
        range_cols = list(
            dict.fromkeys(
                [
                    self.split_by,
                    *(name for name in self.sort_by if name in key_cols),
                    *key_cols,
                ]
            )
        )
        self.claim(rows)
        self._overwrite(
            upsert_range_partitioned(existing_df, rows, range_cols, self.sort_by),
            "dynamic",
            in_ranges=True,
        )

    def _overwrite(self, rows: DataFrame, mode: str, in_ranges: bool = False) -> None:
        staged_path = f"{self._staging}/{uuid4().hex}.{mode}"
        rows.write.options(
            **(self.options if self.file_format == "parquet" else {})
        ).parquet(staged_path)
        self._files.touch(f"{staged_path}/_STAGED")
        self._copy_over(staged_path, rows.schema, in_ranges)
        self._files.remove(f"{staged_path}/_STAGED")
        self._files.remove(staged_path)

    def _copy_over(
        self,
        staged_path: str,
        schema: StructType | None = None,
        in_ranges: bool = False,
    ) -> None:
        staged_df = self.spark.read.load(staged_path, "parquet", schema)
        output_df = (
            staged_df.sortWithinPartitions(self.split_by, *self.sort_by)
            if in_ranges
            else self._arranged(staged_df)
        )
        self._write(
            output_df,
            "overwrite",
            partitionOverwriteMode=staged_path.rpartition(".")[2],
        )
        self._files.touch(f"{staged_path}/_COPIED")

    def _arranged(self, rows: DataFrame, bulk: bool = False) -> DataFrame:
        """Repartition and sort rows so that a small partition gets one file and a large one is written by many tasks."""
        if self.split_by is None or not self.gather:
            return rows
        sort_cols = [self.split_by, *self.sort_by]
        if bulk:
            return rows.repartitionByRange(
                get_shuffle_partitions(self.spark), *sort_cols
            ).sortWithinPartitions(*sort_cols)
        return rows.hint("rebalance", self.split_by).sortWithinPartitions(*sort_cols)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.save(
            self.path, self.file_format, mode, self.split_by, **self.options, **options
        )
        if self.split_by and not self.partitions():
            # Spark writes no files for an empty partitioned table, but readers need one to infer the schema.
            placeholder_value = (
                "1970-01-01" if self._split_type() == DateType() else "0"
            )
            empty_df = empty_frame(self.spark, rows.drop(self.split_by).schema)
            empty_df.write.save(
                f"{self.path}/{self.split_by}={placeholder_value}",
                self.file_format,
                **self.options,
            )
        self._schema = rows.schema


def upsert_by_key(
    existing_df: DataFrame, rows: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the union of `rows` and the existing rows whose key does not appear in `rows`."""
    return null_safe_join(
        existing_df, rows.select(*key_cols), key_cols, "left_anti"
    ).unionByName(rows)


def list_partition_values(
    fs: HadoopFileSystem, path: str, partition_col: str | None
) -> list[str]:
    """Return a table's partition values as strings, parsed from its directory names."""
    return [name.partition("=")[2] for name in fs.names(path, f"{partition_col}=*")]


def dates_between(
    partition_values: Iterable[str], start_date: date | None, end_date: date | None
) -> list[str]:
    """Filter date partition values to those from `start_date` to `end_date` inclusive."""

    def parse_date_parts(value: str) -> tuple[int, ...]:
        # Use a tuple because faulty clocks can produce years outside the range that `date` supports.
        return tuple(map(int, value.rsplit("-", 2)))

    return [
        value
        for value in partition_values
        if (start_date is None or parse_date_parts(value) >= start_date.timetuple()[:3])
        and (end_date is None or parse_date_parts(value) <= end_date.timetuple()[:3])
    ]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )
