"""Test the live serving loop's triggers, outputs and incremental writes."""

from datetime import timedelta
from pathlib import Path

from millwright.plans import live, serving
from tests.awkward_fleet import make_cyclic_values
from tests.tables import (
    ago,
    crash_after_writing,
    append_input_tables,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
    settings,
    read_output_table,
    wait_for_column_values,
)

DOUBLE_LAST_WEIGHTS = [[0.0] * 49 + [2.0]] * 10


def list_part_files(base_dir, table_name):
    return set(Path(base_dir, f"{table_name}.parquet").rglob("part-*"))


def test_new_reading_rewrites_only_one_bucket(spark, tmp_path):
    workspace_ids = [f"m{i}" for i in range(60)]
    readings = [
        row
        for workspace_id in workspace_ids
        for row in make_readings(workspace_id, range(50), end=ago(minutes=1))
    ]
    data_dir = append_input_tables(
        tmp_path / "data", readings=readings, models=map(model, workspace_ids)
    )
    out_dir = tmp_path / "out"
    live.stream_forecast(spark, data_dir, out_dir)
    files_before = list_part_files(out_dir, "live_forecasts")
    forecasts_df = live.stream_forecast(
        spark,
        append_input_tables(data_dir, readings=make_readings("m7", [70])),
        out_dir,
    )
    assert (
        len(files_before),
        len(files_before - list_part_files(out_dir, "live_forecasts")),
    ) == (8, 1)
    assert collect_sorted_rows(
        forecasts_df.groupBy("predicted").count(), "predicted", "count"
    ) == [(49.0, 59 * 60), (70.0, 60)]


def test_partial_sums_are_appended_per_batch_and_compacted_periodically(
    spark, tmp_path
):
    out_dir, file_counts = tmp_path / "out", []
    with settings(spark, {"spark.millwright.foldEvery": 3}):
        for value in range(4):
            data_dir = append_input_tables(
                tmp_path / "data",
                readings=[reading("m", ago(seconds=9 - value), value)],
            )
            means_df = live.stream_hourly_means(spark, data_dir, out_dir)
            file_counts.append(len(list_part_files(out_dir, "hourly_sums")))
    assert file_counts == [1, 2, 3, 2]
    assert collect_sorted_rows(means_df, "acc_x_mean", "num_points_used") == [(1.5, 4)]


def test_future_dated_readings_are_deferred_until_their_event_time(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=make_readings("m", range(50), end=ago(seconds=-19)),
        models=[model("m")],
    )
    out_dir, outcomes = tmp_path / "out", []
    for elapsed_seconds in (0, 30, 7200):
        outcomes += collect_sorted_rows(
            live.serving_status(
                spark, data_dir, out_dir, until=ago(seconds=-elapsed_seconds)
            ),
            "outcome",
            "points",
        )
    assert outcomes == [("insufficient_data", 40), ("served", 50), ("idle", 0)]
    assert collect_sorted_rows(
        read_output_table(spark, out_dir, "forecast_log"), "origin_ts"
    ) == [(ago(seconds=-19),)]
    loop_df = read_output_table(spark, out_dir, "serving_loop")
    assert collect_sorted_rows(
        loop_df, "interval_seconds", "lookback_seconds", "workspaces_with_model"
    ) == [(10, 3600, 1)]


def test_compaction_evicts_only_expired_timestamps(spark, tmp_path):
    readings = [
        reading("m", ago(minutes=-minutes_ahead)) for minutes_ahead in (-30, 10, 50)
    ]
    data_dir = append_input_tables(tmp_path / "data", readings=readings, models=[])
    out_dir = tmp_path / "out"
    with settings(spark, {"spark.millwright.foldEvery": 1}):
        live.serving_status(spark, data_dir, out_dir)
        status_df = live.serving_status(
            spark,
            append_input_tables(data_dir, readings=make_readings("m", [1])),
            out_dir,
            until=ago(minutes=-40),
        )
    assert collect_sorted_rows(status_df, "points", "last_ts") == [
        (2, ago(minutes=-10))
    ]
    assert collect_sorted_rows(
        read_output_table(spark, out_dir, "monitored_forecasts_early_readings"), "ts"
    ) == [(ago(minutes=-50),)]
    assert (
        read_output_table(spark, out_dir, "monitored_forecasts_reading_times").count()
        == 3
    )


def test_future_dated_reading_does_not_mark_other_workspaces_silent_prematurely(
    spark, tmp_path
):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=[reading("slow", ago(minutes=1)), reading("fast", ago(hours=-2))],
    )
    runs = (
        live.stream_silent_workspaces(
            spark, data_dir, tmp_path / "out", until=ago(hours=-elapsed_hours)
        )
        for elapsed_hours in (0, 3)
    )
    assert [collect_sorted_rows(silent_df, "workspace_id") for silent_df in runs] == [
        [],
        [("slow",)],
    ]


def test_live_monitoring_updates_dashboard_and_logs_exactly_once_after_crash(
    spark, tmp_path
):
    readings = (
        make_readings("m", [10] * 50, end=ago(minutes=1))
        + make_readings("short", range(9))
        + make_readings("unmodelled", range(60))
    )
    store_dir = append_input_tables(
        tmp_path,
        readings=readings,
        models=[model("m", weights=DOUBLE_LAST_WEIGHTS), model("short")],
    )
    live.live_monitoring(spark, store_dir, store_dir)
    append_input_tables(store_dir, readings=make_readings("m", [90]))
    with crash_after_writing("anomaly_log"):
        live.live_monitoring(spark, store_dir, store_dir, until=ago(seconds=-10))
    dashboard_df = live.live_monitoring(
        spark, store_dir, store_dir, until=ago(seconds=-20)
    )

    assert collect_sorted_rows(dashboard_df, "workspace_id", "status", "anomalies") == [
        ("m", "critical", 6),
        ("short", "loading", None),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, store_dir, "forecast_log"), "made_at"
    ) == [(ago(seconds=0),), (ago(seconds=-10),)]
    anomaly_rows = collect_sorted_rows(
        read_output_table(spark, store_dir, "anomaly_log"),
        "actual",
        "predicted",
        "deviation_pct",
        "severity",
    )
    assert anomaly_rows == [(90, 180, 100, "High")] * 6
    assert collect_sorted_rows(
        serving.fleet_health(spark, store_dir), "workspace_id", "acc_x_end"
    ) == [("m", 1.8), ("short", None)]
    assert collect_sorted_rows(
        read_output_table(spark, store_dir, "serving_status"), "workspace_id", "outcome"
    ) == [
        ("m", "served"),
        ("short", "insufficient_data"),
        ("unmodelled", "no_model"),
    ]

    dashboard_df = live.live_monitoring(
        spark,
        append_input_tables(store_dir, models=[model("unmodelled")]),
        store_dir,
        until=ago(seconds=-30),
    )
    assert collect_sorted_rows(dashboard_df, "workspace_id", "acc_x_end") == [
        ("m", 1.8),
        ("short", None),
        ("unmodelled", 0.59),
    ]
    assert read_output_table(spark, store_dir, "forecast_log").count() == 3


def test_new_readings_are_served_during_retraining(spark, tmp_path, monkeypatch):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=make_readings("m", make_cyclic_values(90), end=ago(minutes=1)),
        models=[model("m")],
    )
    original_fit = live.fit_forecasters

    def fit_after_reading_is_served(training_set):
        append_input_tables(data_dir, readings=make_readings("m", [5]))
        wait_for_column_values(
            lambda: read_output_table(spark, tmp_path / "out", "promoted_forecasts"),
            "origin_ts",
            [(ago(seconds=1),)],
        )
        return original_fit(training_set)

    monkeypatch.setattr(live, "fit_forecasters", fit_after_reading_is_served)
    report_df = live.retrain_and_promote(
        spark, data_dir, tmp_path / "out", interval=timedelta(seconds=0.2)
    )
    assert collect_sorted_rows(report_df, "status", "forecast_version") == [
        ("success", "20250701_000000")
    ]
