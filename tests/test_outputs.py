"""Tests that output tables remain plain Parquet after every write and the next run recovers an interrupted rewrite."""

from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millwright.operators.joins import upsert_range_partitioned
from millwright.plans.housekeeping import compact_table
from millwright.session import get_checkpoint_dir
from millwright.sources.layouts import DATE_COLUMN
from millwright.sources.outputs import OutputTable
from millwright.sources.readings import ReadingStore
from millwright.sources.tables import OutputFolder, read_table
from tests.tables import (
    append_input_tables,
    collect_sorted_rows,
    make_readings,
    settings,
    read_output_table,
)


@pytest.fixture
def table(spark, tmp_path):
    return OutputTable(spark, str(tmp_path / "items.parquet"), split_by=DATE_COLUMN)


@pytest.fixture
def items(spark):
    """Return a factory that builds a DataFrame from (key, value, day of June 2025) tuples."""

    def make_df(*rows):
        dated_rows = [(key, value, date(2025, 6, day)) for key, value, day in rows]
        return spark.createDataFrame(
            dated_rows, f"key string, value int, {DATE_COLUMN} date"
        ).coalesce(1)

    return make_df


def read_table_rows(table):
    return collect_sorted_rows(table.spark.read.parquet(table.path), "key", "value")


def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(table, items):
    table.append(
        items(("a", 1, 1), ("b", 2, 2), ("b", 3, 2), (None, 4, 2), ("c", 5, 2))
    )
    (first_day_file,) = table.read(["2025-06-01"]).inputFiles()
    table.upsert(
        items(("b", 20, 2), (None, 40, 2), ("d", 60, 3), ("e", 70, 1)), ["key"]
    )
    assert read_table_rows(table) == [
        (None, 40),
        ("a", 1),
        ("b", 20),
        ("c", 5),
        ("d", 60),
        ("e", 70),
    ]
    assert first_day_file in table.read().inputFiles()


def test_upsert_without_broadcast_handles_null_and_duplicate_keys(
    table, items, as_on_a_cluster
):
    table.append(
        items(
            ("a", 1, 1),
            ("b", 2, 2),
            ("b", 3, 2),
            (None, 4, 2),
            ("c", 5, 2),
            ("c", 5, 2),
        )
    )
    table.upsert(
        items(("b", 20, 2), ("b", 20, 2), (None, 40, 2), ("d", 60, 2)), ["key"]
    )
    assert read_table_rows(table) == [
        (None, 40),
        ("a", 1),
        ("b", 20),
        ("b", 20),
        ("c", 5),
        ("c", 5),
        ("d", 60),
    ]


@pytest.mark.parametrize("lane_rows", [20, 200])
def test_upsert_distributes_skewed_keys_across_partitions(
    spark, as_on_a_cluster, lane_rows
):
    existing_df = spark.range(8000).select(
        F.when(F.col("id") % 2 == 1, "kept").alias("key"), "id"
    )
    with settings(spark, {"spark.millwright.laneRows": lane_rows}):
        merged_df = upsert_range_partitioned(
            existing_df, existing_df.filter("id = 0"), ["key"], ["id"]
        )
        rows = merged_df.select("id", F.spark_partition_id()).collect()
    assert sorted(row_id for row_id, _ in rows) == [0, *range(1, 8000, 2)]
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2000


def test_insert_new_skips_existing_keys(table, items):
    table.insert_new(items(("a", 1, 1), (None, 2, 1)), ["key"])
    table.insert_new(items(("a", 9, 1), (None, 9, 1), ("b", 3, 1)), ["key"])
    assert read_table_rows(table) == [(None, 2), ("a", 1), ("b", 3)]


def test_existing_key_lookup_pushes_down_timestamp_filter(table, items, capsys):
    df = items(("a", 1, 1)).withColumn(
        "ts", F.lit(datetime(2025, 6, 1, 7, tzinfo=timezone.utc))
    )
    table.append(df)
    with settings(table.spark, {"spark.sql.maxMetadataStringLength": 1000}):
        table.near(df, ["key", "ts"]).explain()
    assert "LessThanOrEqual(ts,2025-06-01 07:00" in capsys.readouterr().out


def test_next_run_recovers_interrupted_rewrite(spark, table, items, monkeypatch):
    original_write = OutputTable._write

    def write_partially_then_interrupt(self, df, mode, **options):
        original_write(self, df.filter("key = 'a'"), mode, **options)
        raise KeyboardInterrupt

    table.append(items(("a", 1, 1), ("b", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(OutputTable, "_write", write_partially_then_interrupt)
        table.upsert(items(("a", 2, 1)), ["key"])
    OutputTable(spark, table.path, DATE_COLUMN).append(items(("c", 3, 1)))
    assert read_table_rows(OutputTable(spark, table.path, DATE_COLUMN)) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]


@pytest.mark.parametrize("behind", ["table", "feed"])
def test_replay_recovers_failed_table_or_feed_write(
    spark, tmp_path, monkeypatch, behind
):
    def fail_write(*args):
        raise OSError("stopped by the test")

    readings_df = read_table(
        spark,
        append_input_tables(tmp_path / "data", readings=make_readings("m", range(2))),
        "readings",
    )
    store = ReadingStore(spark, str(tmp_path / "readings.parquet"))
    monkeypatch.setattr(getattr(store, behind), "_write", fail_write)
    with pytest.raises(OSError, match="stopped by the test"):
        store.add(readings_df)
    ReadingStore(spark, store.table.path).add(readings_df, may_repeat=True)
    for table_name in ("readings", "readings_feed"):
        assert collect_sorted_rows(
            read_output_table(spark, tmp_path, table_name), "acc_x"
        ) == [(0.0,), (1.0,)]


def test_replace_can_empty_a_partition_or_the_whole_table(table, items):
    table.append(items(("a", 1, 1), ("b", 2, 2), ("c", 3, 2)))
    table.replace_where(F.col("value") < 3, items(("d", 4, 3)), None, None)
    assert read_table_rows(table) == [("c", 3), ("d", 4)]
    table.replace(table.read().limit(0))
    assert read_table_rows(table) == []
    assert not list(Path(table.path).parent.glob("_staging/*/*"))


def test_compaction_merges_files_in_fragmented_partitions(
    spark, table, items, tmp_path
):
    table.append(items(("a", 1, 1), ("b", 2, 2)))
    table.append(items(("c", 3, 2)))
    assert collect_sorted_rows(
        compact_table(spark, str(tmp_path), table="items"), DATE_COLUMN, "count"
    ) == [(date(2025, 6, 2), 2)]
    assert read_table_rows(table) == [("a", 1), ("b", 2), ("c", 3)]
    assert len(table.read().inputFiles()) == 2


@pytest.mark.parametrize(
    "change", [OutputTable.append, OutputTable.replace, OutputTable.rewrite]
)
def test_rejects_write_to_directory_with_unmanaged_data(table, items, change):
    items(("a", 1, 1)).write.partitionBy(DATE_COLUMN).parquet(table.path)
    with pytest.raises(FileExistsError):
        change(table, items(("b", 2, 1)))
    assert read_table_rows(table) == [("a", 1)]


def test_rejects_schema_or_partitioning_mismatch(spark, table, items):
    table.append(items(("a", 1, 1)))
    with pytest.raises(ValueError, match="other columns"):
        OutputTable(spark, table.path, DATE_COLUMN).append(
            items(("b", 2, 1)).drop("value")
        )
    with pytest.raises(ValueError, match="or partitions"):
        OutputTable(spark, table.path).append(items(("b", 2, 1)))


def test_extreme_partition_dates_can_be_written_read_and_pruned(spark, table):
    df = spark.sql(
        f"SELECT value, date_from_unix_date(value) AS {DATE_COLUMN} FROM VALUES -800000, 0, 4000000 t(value)"
    )
    table.append(df)
    reopened_table = OutputTable(spark, table.path, DATE_COLUMN)
    reopened_table.insert_new(df, ["value"])
    assert (
        dict(OutputTable(spark, table.path, DATE_COLUMN).read().dtypes)[DATE_COLUMN]
        == "date"
    )
    assert collect_sorted_rows(
        reopened_table.read_dates(date(1970, 1, 1), None), "value"
    ) == [(0,), (4000000,)]
    assert collect_sorted_rows(
        reopened_table.read_dates(None, date(1970, 1, 1)), "value"
    ) == [(-800000,), (0,)]


def test_existing_table_keeps_its_bucket_count(spark, tmp_path):
    output_folder = OutputFolder(spark, tmp_path)
    with settings(spark, {"spark.millwright.machineBuckets": 3}):
        output_folder.machine_table("cards").append(
            spark.sql("SELECT 'm' AS workspace_id, 1 AS bucket_of_3")
        )
    assert output_folder.machine_table("cards").split_by == "bucket_of_3"


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = OutputFolder(spark).path
    second_path = OutputFolder(spark).path
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )
