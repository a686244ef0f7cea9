"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwright.plans import live
from millwright.plans.housekeeping import compact_table
from millwright.schemas import READING_KEY
from millwright.streaming.runner import TriggerConfig
from tests.awkward_fleet import make_cyclic_values
from tests.compare import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.tables import (
    ago,
    crash_after_writing,
    append_input_tables,
    make_raw_message,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
    read_output_table,
    wait_for_column_values,
)

SINGLE_FILE_CADENCE = TriggerConfig(files_per_batch=1)

SOURCE_TABLE_BY_JOB = {
    live.stream_ingest: "payloads",
    live.ingest_progress: "payloads",
    live.stream_messages_to_forecast: "payloads",
    live.stream_hourly_means: "readings",
    live.stream_active_workspaces: "readings",
    live.stream_silent_workspaces: "readings",
    live.stream_range_breaches: "readings",
    live.stream_forecast: "readings",
    live.live_monitoring: "readings",
    live.stream_latest_forecasts: "forecast_log",
    live.stream_anomaly_log: "forecast_log",
}


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path):
    """Return a function that runs a job on out-of-order files, fails the second micro-batch midway and replays it."""
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"

    def run(job, source_table):
        first_part, *remaining_parts = map(
            pq.read_table,
            sorted(Path(awkward_dir, f"{source_table}.parquet").iterdir()),
        )
        append_input_tables(
            data_dir,
            **{
                source_table: first_part,
                "models": pq.read_table(Path(awkward_dir, "models.parquet")),
            },
        )
        job(spark, data_dir, out_dir)
        for part in remaining_parts:
            append_input_tables(data_dir, **{source_table: part})
        with crash_after_writing():
            job(spark, data_dir, out_dir, cadence=SINGLE_FILE_CADENCE)
        return job(spark, data_dir, out_dir, cadence=SINGLE_FILE_CADENCE)

    return run


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, run_with_a_crash, job
):
    assert_same_rows(
        run_with_a_crash(job, SOURCE_TABLE_BY_JOB[job]),
        run_duckdb_query(awkward_dir, get_reference_sql(job)),
    )
    if job is live.live_monitoring:
        status_df = read_output_table(spark, tmp_path / "out", "serving_status")
        assert_same_rows(
            status_df,
            run_duckdb_query(awkward_dir, get_reference_sql(live.serving_status)),
        )
    if job in (live.stream_ingest, live.stream_messages_to_forecast):
        written_message_ids = [
            collect_sorted_rows(
                read_output_table(spark, tmp_path / "out", name), "message_id"
            )
            for name in ("readings", "quarantine")
        ]
        assert sorted(sum(written_message_ids, [])) == collect_sorted_rows(
            spark.read.parquet(f"{awkward_dir}/payloads.parquet"), "message_id"
        )


def test_dedup_keeps_one_source_row_per_key_across_restart(
    spark, awkward_dir, run_with_a_crash
):
    deduplicated_df = run_with_a_crash(live.stream_dedup, "readings")
    source_df = spark.read.parquet(f"{awkward_dir}/readings.parquet")
    assert_same_rows(
        deduplicated_df.select(*READING_KEY), source_df.select(*READING_KEY).distinct()
    )
    assert deduplicated_df.exceptAll(source_df).isEmpty()


def test_dedup_within_watermark_retains_state_across_restart(spark, tmp_path):
    def append_and_deduplicate(*readings):
        data_dir = append_input_tables(tmp_path / "data", readings=readings)
        return live.stream_dedup(
            spark, data_dir, tmp_path / "out", repeat_horizon=timedelta(hours=1)
        )

    first_reading = reading(
        "m", ago(days=400), 1.0, sensor_type=None, ingest_ts=ago(minutes=30)
    )
    with crash_after_writing():
        append_and_deduplicate(first_reading)
    deduplicated_df = append_and_deduplicate(
        {**first_reading, "ingest_ts": ago(minutes=1), "acc_x": 2.0},
        reading("m", ago(minutes=1), 3.0),
    )
    assert collect_sorted_rows(deduplicated_df, "acc_x") == [(1.0,), (3.0,)]


def test_ingest_logs_counts_and_feeds_downstream_job(spark, tmp_path, caplog):
    payloads = [
        '{"workspace_id": "m", "current": 1}',
        '{"workspace_id": "m", "current": 2}',
        "made-up garbage",
    ]
    for batch_index in range(2):
        messages = [
            make_raw_message(3 * batch_index + i, payload)
            for i, payload in enumerate(payloads)
        ]
        with caplog.at_level(logging.INFO, "millwright"):
            live.stream_ingest(
                spark,
                append_input_tables(tmp_path / "landing", payloads=messages),
                tmp_path / "store",
            )
        compact_table(spark, str(tmp_path / "store"))
        means_df = live.stream_hourly_means(
            spark, tmp_path / "store", tmp_path / "means"
        )
    assert caplog.messages.count("accepted 2 messages and quarantined 1") == 2
    assert collect_sorted_rows(means_df, "motor_current_mean", "num_points_used") == [
        (1.5, 4)
    ]


def test_running_stream_loads_new_model_without_new_readings(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=make_readings("m", range(50), end=ago(minutes=1)),
        models=[model("m")],
    )
    out_dir = tmp_path / "out"

    def wait_for_model_version(version):
        wait_for_column_values(
            lambda: read_output_table(spark, out_dir, "live_forecasts"),
            "model_version",
            [(version,)],
        )

    with ThreadPoolExecutor() as pool:
        forecast_future = pool.submit(
            live.stream_forecast,
            spark,
            data_dir,
            out_dir,
            cadence=TriggerConfig(True, timedelta(seconds=0.2)),
        )
        try:
            wait_for_model_version("20250501_000000")
            append_input_tables(
                data_dir,
                models=[model("m", "20250601_000000", weights=[[0.02] * 50] * 10)],
            )
            wait_for_model_version("20250601_000000")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [
        value for (value,) in collect_sorted_rows(forecast_future.result(), "predicted")
    ] == pytest.approx([24.5] * 60)


def test_new_reading_clears_workspace_silent_status(spark, tmp_path):
    def append_and_get_silent_workspaces(*readings):
        data_dir = append_input_tables(tmp_path / "data", readings=readings)
        return collect_sorted_rows(
            live.stream_silent_workspaces(
                spark, data_dir, tmp_path / "out", until=None
            ),
            "workspace_id",
        )

    future_reading = reading(
        "fast clock", datetime.now(timezone.utc) + timedelta(days=1)
    )
    hourly_readings = [
        reading("a", ago(hours=5)),
        reading("b", ago(hours=4)),
        reading("c", ago(hours=3)),
    ]
    assert append_and_get_silent_workspaces(*hourly_readings, future_reading) == [
        ("a",)
    ]
    assert append_and_get_silent_workspaces(reading("a", ago(hours=2))) == [("b",)]


def test_window_ends_align_to_slide_interval(spark, tmp_path):
    data_dir = append_input_tables(tmp_path, readings=[reading("m", ago(minutes=12))])
    counts_df = live.stream_active_workspaces(
        spark, data_dir, lookback=timedelta(minutes=25), slide=timedelta(minutes=10)
    )
    assert collect_sorted_rows(counts_df, "window_end") == [
        (ago(minutes=10),),
        (ago(minutes=0),),
        (ago(minutes=-10),),
    ]


def test_malformed_forecasts_are_quarantined(spark, tmp_path):
    forecast = {"workspace_id": "m", "origin_ts": ago(hours=1), "model_version": "v"}
    forecast_log = [
        {**forecast, "made_at": ago(seconds=9), "predictions": [[1.0] * 6]},
        {**forecast, "made_at": ago(seconds=1)},
    ]
    latest_df = live.stream_latest_forecasts(
        spark,
        append_input_tables(tmp_path / "data", forecast_log=forecast_log),
        tmp_path / "out",
    )
    assert collect_sorted_rows(latest_df, "made_at") == [(ago(seconds=9),)]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "malformed_forecasts"), "made_at"
    ) == [(ago(seconds=1),)]


def test_retraining_promotes_only_improved_models(spark, tmp_path):
    cycle_values = make_cyclic_values(10, period=10)
    perfect_weights = [
        [float(position == 40 + step) for position in range(50)] for step in range(10)
    ]
    readings = [
        row
        for workspace_id in ("weak", "perfect", "new")
        for row in make_readings(workspace_id, cycle_values * 20)
    ] + make_readings("short", cycle_values)
    models = [
        model("weak", low=-5.0),
        model("perfect", low=-5.0, weights=perfect_weights),
        model("short"),
        model("idle"),
    ]
    data_dir = append_input_tables(tmp_path / "data", readings=readings, models=models)
    old_version = "20250501_000000"
    new_version = "20250701_000000"
    version_columns = ("previous_version", "model_version", "forecast_version")
    for _ in range(2):
        report_df = live.retrain_and_promote(spark, data_dir, tmp_path / "out")
        assert collect_sorted_rows(
            report_df, "workspace_id", "status", "decision", *version_columns
        ) == [
            ("idle", "no_readings", "kept", old_version, old_version, None),
            ("new", "success", "added", None, new_version, new_version),
            ("perfect", "success", "kept", old_version, old_version, old_version),
            ("short", "skipped", "kept", old_version, old_version, None),
            ("weak", "success", "promoted", old_version, new_version, new_version),
        ]
    assert read_output_table(spark, tmp_path / "out", "models").count() == 6
