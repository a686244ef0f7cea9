"""Test that ordering, block packing and joins are independent of partitioning and spread skewed keys across tasks."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.operators.blocks import pack_blocks, sliding_windows
from millwright.operators.joins import join_dimension
from millwright.operators.kernels import map_rows
from millwright.operators.measures import count_of
from millwright.operators.series import (
    get_latest_rows,
    add_global_row_number,
    order_series,
    sessionize,
)
from tests.tables import (
    ago,
    to_arrow_table,
    reading,
    collect_sorted_rows,
    make_readings,
    settings,
)

FEW_EXAMPLES_SETTINGS = examples(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
AGE_STRATEGY = st.sampled_from([0, 0, 0, 1, 599, 600, 601, 10**9])
DELIVERIES_STRATEGY = st.lists(
    st.tuples(st.sampled_from("aab"), AGE_STRATEGY, st.sampled_from([None, "x"])),
    min_size=12,
    max_size=60,
)
FACTS_SCHEMA = "workspace_id string, fact int"


def frame(spark, readings):
    return spark.createDataFrame(to_arrow_table("readings", readings))


def get_max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@FEW_EXAMPLES_SETTINGS
@given(deliveries=DELIVERIES_STRATEGY)
def test_order_series_sorts_by_event_time_sensor_and_ingest_time(
    spark, as_on_a_cluster, deliveries
):
    readings = [
        reading(
            workspace_id,
            ago(seconds=age),
            i,
            sensor_type=sensor_type,
            ingest_ts=ago(seconds=-i),
        )
        for i, (workspace_id, age, sensor_type) in enumerate(deliveries)
    ]
    readings.sort(
        key=lambda row: (row["ts"], row["sensor_type"] or "", row["ingest_ts"])
    )
    expected = []
    for workspace_id in "ab":
        series = [row for row in readings if row["workspace_id"] == workspace_id]
        previous_ts = [None, *(row["ts"] for row in series)]
        expected += [
            (workspace_id, position, len(series), row["acc_x"], previous_ts[position])
            for position, row in enumerate(series)
        ]
    ordered_df = order_series(frame(spark, readings[::-1]), previous="ts").rows
    assert (
        collect_sorted_rows(
            ordered_df, "workspace_id", "position", "series_rows", "acc_x", "previous"
        )
        == expected
    )


@pytest.mark.parametrize("stuck_clock", [False, True])
def test_order_series_spreads_skewed_key_across_partitions(
    spark, as_on_a_cluster, stuck_clock
):
    readings = [
        {**row, "ts": ago(days=1)} if stuck_clock else row
        for row in make_readings("busy", range(4000), step=30)
    ]
    ordered_df = order_series(frame(spark, readings)).rows
    assert ordered_df.filter("position != acc_x").isEmpty()
    assert get_max_partition_fraction(ordered_df) < 0.45


@pytest.mark.parametrize("length", [59, 60, 123, 124, 400])
def test_each_window_belongs_to_exactly_one_block(spark, as_on_a_cluster, length):
    blocks = pack_blocks(
        order_series(frame(spark, make_readings("m", range(length), step=45))),
        60,
        F.col,
    )
    dimension_df = spark.createDataFrame([("m", 7), ("other", 8)], FACTS_SCHEMA)
    windows_df = map_rows(
        blocks.with_facts(dimension_df),
        lambda block: (
            (window.tolist(), block.fact)
            for window in sliding_windows(block.values, 60)[0]
        ),
        "window array<double>, fact int",
    )
    assert collect_sorted_rows(windows_df, "window", "fact") == [
        (list(range(start, start + 60)), 7) for start in range(length - 59)
    ]
    assert all(
        size <= 64 + 59
        for (size,) in blocks.frame.select(F.size(F.col("values")[0])).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_on_a_cluster, how):
    readings_df = frame(
        spark,
        make_readings("busy", range(900))
        + make_readings("unknown", range(400))
        + make_readings("quiet", range(9)),
    )
    dimension_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("quiet", 3), ("idle", 4)], FACTS_SCHEMA
    )
    joined_df = join_dimension(readings_df, dimension_df, how)
    assert Counter(joined_df.collect()) == Counter(
        readings_df.join(dimension_df, "workspace_id", how).collect()
    )
    if how == "inner":
        assert get_max_partition_fraction(joined_df) < 0.6


def test_dimension_is_broadcast_only_below_threshold(spark):
    readings_df = frame(spark, make_readings("m", range(5)))
    dimension_df = spark.range(100).select(
        F.col("id").cast("string").alias("workspace_id")
    )
    for threshold, expect_salted in ((30_000, False), (20_000, True)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                "lane"
                in join_dimension(readings_df, dimension_df)
                ._jdf.queryExecution()
                .toString()
            ) == expect_salted


@pytest.mark.parametrize("count", [3, 1200])
def test_get_latest_rows_returns_last_n_per_workspace(spark, as_on_a_cluster, count):
    latest_df = get_latest_rows(
        frame(
            spark, make_readings("long", range(1300)) + make_readings("short", range(2))
        ),
        count,
    )
    expected = [("long", value) for value in range(1300 - count, 1300)] + [
        ("short", 0),
        ("short", 1),
    ]
    assert collect_sorted_rows(latest_df, "workspace_id", "acc_x") == expected


def test_global_row_number_follows_code_point_order(spark, as_on_a_cluster):
    names = [f"{prefix}{i}" for prefix in ("a", "B", "é", " ") for i in range(50)]
    numbered_df = add_global_row_number(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "place",
        ["name"],
    )
    assert collect_sorted_rows(numbered_df, "place", "name") == list(
        enumerate(sorted(names), 1)
    )


def test_gap_equal_to_limit_does_not_end_session(spark):
    readings = [
        reading("m", ago(seconds=age)) for age in (0, 120, 240, 360.000001, 361)
    ]
    partial_counts_df = sessionize(
        frame(spark, readings), "ts", timedelta(seconds=120), {"rows": count_of()}
    )
    sessions_df = partial_counts_df.groupBy("session_no").agg(
        F.sum("rows").alias("rows")
    )
    assert collect_sorted_rows(sessions_df, "session_no", "rows") == [(1, 2), (2, 3)]
