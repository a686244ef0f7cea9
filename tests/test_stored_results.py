"""Test the persisted outputs of batch jobs and that reruns are idempotent."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.config import DecodingConfig, PatchConfig, WindowShape
from millwright.operators.points import to_wide
from millwright.plans import (
    anomalies,
    exports,
    ingest,
    models,
    preparation,
    serving,
    training,
    validation,
)
from millwright.schemas import FEATURES
from tests.awkward_fleet import make_cyclic_values
from tests.compare import assert_same_rows
from tests.tables import (
    REPEAT_LAST_WEIGHTS,
    ago,
    append_input_tables,
    make_raw_message,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
    read_output_table,
)


def test_json_backfill_updates_only_matching_readings(spark, tmp_path):
    resent_reading = reading("m", ago(days=2), 1.0)
    other_reading = reading("m", ago(days=2), 2.0, sensor_type="other")
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=[
            resent_reading,
            {**resent_reading, "ingest_ts": ago(days=1)},
            other_reading,
        ],
    )
    payload = json.dumps(
        {"workspace_id": "m", "timestamp": ago(days=2).isoformat(), "accX": 9}
    )
    backlog_dir = tmp_path / "backlog"
    out_dir = tmp_path / "out"
    backlog_dir.mkdir()
    (backlog_dir / "a.json").write_text(
        json.dumps(make_raw_message(1, payload), default=datetime.isoformat)
    )
    merged_df = ingest.backfill_merge(
        spark, data_dir, out_dir, backlog=str(backlog_dir), backlog_format="json"
    )
    assert collect_sorted_rows(merged_df, "acc_x", "action") == [(9.0, "updated")]
    assert collect_sorted_rows(
        read_output_table(spark, out_dir, "readings"), "sensor_type", "acc_x"
    ) == [("other", 2.0), ("unknown", 9.0)]


def test_decoding_can_use_arrival_time_and_keep_missing_channels_null(spark, tmp_path):
    payload = json.dumps({"timestamp": ago(days=5).isoformat(), "current": "1.5"})
    data_dir = append_input_tables(
        tmp_path, payloads=[make_raw_message(1, payload, ago(days=1))]
    )
    columns = ("workspace_id", "ts", "motor_current", "acc_x")
    assert collect_sorted_rows(ingest.parse_payloads(spark, data_dir), *columns) == [
        ("unknown", ago(days=5), 1.5, 0.0)
    ]
    strict_df = ingest.parse_payloads(
        spark,
        data_dir,
        decoding=DecodingConfig(trust_device_clock=False, absent_is_zero=False),
    )
    assert collect_sorted_rows(strict_df, *columns) == [
        ("unknown", ago(days=1), 1.5, None)
    ]


def test_invalid_decimal_strings_are_rejected(spark, tmp_path):
    # The malformed values are synthetic test data.
    values = [
        "1f",
        "0x1p3",
        "1_0",
        "1,5",
        "",
        "1e",
        "٣",
        "true",
        "+.5",
        "5.",
        " -2E+1 ",
    ]
    messages = [
        make_raw_message(i, json.dumps({"accZ": value}))
        for i, value in enumerate(values)
    ]
    data_dir = append_input_tables(tmp_path, payloads=messages)
    assert collect_sorted_rows(ingest.parse_payloads(spark, data_dir), "acc_z") == [
        (-20.0,),
        (0.5,),
        (5.0,),
    ]
    assert (
        collect_sorted_rows(ingest.rejected_payloads(spark, data_dir), "reason")
        == [("processing_error",)] * 8
    )


def test_lookback_scan_stores_all_readings_and_prunes_date_partitions(
    spark, awkward_dir, tmp_path
):
    recent_df = ingest.scan_lookback(
        spark, awkward_dir, tmp_path, workspaces=["twin", "nobody"]
    )
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "event_date=2025-06-30"
    }
    assert collect_sorted_rows(recent_df, "workspace_id") == [("twin",)] * 61
    stored_df = read_output_table(spark, tmp_path, "readings").drop(
        "message_id", "event_date"
    )
    assert_same_rows(stored_df, spark.read.parquet(f"{awkward_dir}/readings.parquet"))


def test_unpivot_and_pivot_round_trip_readings(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        readings=make_readings("m", make_cyclic_values(30))
        + make_readings(None, [0.0]),
    )
    restored_df = to_wide(exports.unpivot_readings(spark, data_dir))
    assert_same_rows(
        restored_df,
        spark.read.parquet(f"{data_dir}/readings.parquet").drop("ingest_ts"),
        tolerance=0,
    )


def test_stored_windows_have_expected_values_for_custom_shapes(spark, tmp_path):
    readings = make_readings(
        "m", [0, 1, 2, 3, 4], end=ago(seconds=100)
    ) + make_readings("m", [5, 6, 7, 8, 9, 10])
    data_dir = append_input_tables(tmp_path / "data", readings=readings)
    out_dir = tmp_path / "out"
    shape = WindowShape(4, 1)

    def read_unscaled_values(table_name, condition, *columns):
        rows = collect_sorted_rows(
            read_output_table(spark, out_dir, table_name).filter(condition),
            "seq_no",
            *columns,
        )
        return [
            [(10 * np.array(values)).round().tolist() for values in row[1:]]
            for row in rows
        ]

    preparation.training_sequences(spark, data_dir, out_dir, shape=shape)
    assert read_unscaled_values(
        "sequences", "feature = 'accX'", "context", "target"
    ) == [[list(range(n, n + 4)), [n + 4]] for n in range(7)]
    preparation.contiguous_sequences(
        spark, data_dir, out_dir, shape=shape, max_gap=timedelta(seconds=60)
    )
    assert read_unscaled_values(
        "contiguous_sequences", "true", "context", "target"
    ) == [[[list(range(n, n + 4))] * 6, [[n + 4]] * 6] for n in (0, 5, 6)]
    preparation.patch_sequences(
        spark, data_dir, out_dir, shape=WindowShape(6, 1), patching=PatchConfig(2, 3)
    )
    assert read_unscaled_values(
        "patches", "feature = 'accX' AND seq_no = 0", "patches"
    ) == [[[[1, 2], [4, 5]]]]


def test_checksums_cover_contexts_of_any_length(spark, tmp_path):
    data_dir = append_input_tables(tmp_path, readings=make_readings("m", range(101)))
    report_df = preparation.training_sequences(
        spark, data_dir, shape=WindowShape(100, 1)
    )
    expected = sum((position + 1) * position / 100 for position in range(100))
    assert (
        collect_sorted_rows(report_df, "context_check", "target_check")
        == [(pytest.approx(expected), 1.0)] * 6
    )


def test_loads_saved_models_from_directory(spark, tmp_path):
    model_dir = tmp_path / "saved models"
    # The newer model's corrupt bytes are synthetic test data.
    weights_by_name = {
        "öl pump_20250101_000000": json.dumps(REPEAT_LAST_WEIGHTS).encode(),
        "öl pump_20250201_000000": b"\xff",
    }
    for name, weights in weights_by_name.items():
        (model_dir / f"model_{name}").mkdir(parents=True)
        (model_dir / f"model_{name}" / "weights.json").write_bytes(weights)
        (model_dir / f"scaler_{name}.json").write_text(
            json.dumps({"data_min": [0] * 6, "data_max": [2] * 6})
        )
    report_df = models.load_model_folder(
        spark, "unused", tmp_path / "out", model_dir=str(model_dir)
    )
    assert collect_sorted_rows(report_df, "model_version", "status", "loaded") == [
        ("20250101_000000", "ok", True),
        ("20250201_000000", "bad_model", False),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "models"), "data_max", "weights"
    ) == [([2] * 6, REPEAT_LAST_WEIGHTS)]


def test_empty_files_in_model_directory_are_reported_as_invalid(spark, tmp_path):
    content_by_path = {
        "model_a%20 b_20250101_000000/weights.json": json.dumps(REPEAT_LAST_WEIGHTS),
        "scaler_a%20 b_20250101_000000.json": "",
        "model_c_20250101_000000/weights.json": "",
        "model_d_20250101_000000/weights.bin": "not opened",
    }
    for relative_path, content in content_by_path.items():
        (tmp_path / "saved" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / relative_path).write_text(content)
    report_df = models.load_model_folder(
        spark, "unused", model_dir=str(tmp_path / "saved")
    )
    expected = [("a%20 b", "bad_scaler"), ("c", "no_scaler"), ("d", "no_scaler")]
    assert collect_sorted_rows(report_df, "workspace_id", "status") == expected


def test_single_run_serves_models_with_different_window_shapes(spark, tmp_path):
    store_dir = tmp_path / "plant"
    workspaces_by_shape = {
        WindowShape(8, 3): ("small", "stalled"),
        WindowShape(50, 10): ("large",),
    }
    for shape, workspace_ids in workspaces_by_shape.items():
        readings = [
            row
            for workspace_id in workspace_ids
            for row in make_readings(
                workspace_id, make_cyclic_values(80), end=ago(days=20)
            )
        ]
        data_dir = append_input_tables(tmp_path / workspace_ids[0], readings=readings)
        training.train_models(
            spark, data_dir, store_dir, shape=shape, as_of=ago(days=shape.horizon)
        )
    recent_readings = (
        make_readings("small", make_cyclic_values(9))
        + make_readings("stalled", make_cyclic_values(7))
        + make_readings("large", make_cyclic_values(70))
    )
    data_dir = append_input_tables(store_dir, readings=recent_readings)
    forecasts_df = serving.serve_mixed_shapes(spark, data_dir, store_dir)
    counts_df = forecasts_df.groupBy(
        "workspace_id", "context_length", "horizon"
    ).count()
    assert collect_sorted_rows(counts_df, *counts_df.columns) == [
        ("large", 50, 10, 60),
        ("small", 8, 3, 18),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, store_dir, "short_contexts"), "workspace_id", "points"
    ) == [("stalled", 7)]
    single_shape_df = serving.forecast_cycle(spark, data_dir, shape=WindowShape(8, 3))
    assert_same_rows(
        forecasts_df.filter("horizon = 3").select(single_shape_df.columns),
        single_shape_df,
    )


def test_forecast_lookup_supports_latest_and_point_in_time_queries(spark, tmp_path):
    predictions_by_time = {
        ago(days=9): [[1.0] * 6] * 2,
        ago(seconds=30): [[2.0] * 6],
        ago(seconds=20): [[2.0] * 5],
    }
    forecast = {"workspace_id": "m", "origin_ts": ago(days=10), "model_version": "v"}
    data_dir = append_input_tables(
        tmp_path / "data",
        forecast_log=[
            {**forecast, "made_at": t, "predictions": p}
            for t, p in predictions_by_time.items()
        ],
    )
    for as_of, checksum in (
        (None, 2.0),
        (ago(seconds=30), 2.0),
        (ago(seconds=31), 3.0),
    ):
        lookup_df = serving.forecast_lookup(
            spark, data_dir, tmp_path / "out", workspaces=["m", "M"], at=as_of
        )
        expected = [("M", as_of, "error", None), ("m", as_of, "success", checksum)]
        assert (
            collect_sorted_rows(
                lookup_df, "workspace_id", "asked_at", "status", "acc_x_check"
            )
            == expected
        )
    stored_responses = collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "forecast_answers"),
        "message",
        "predictions.accX",
    )
    assert stored_responses == [(None, [1.0, 1.0]), ("no forecast yet", None)]


def test_forecast_cycle_reports_skipped_workspaces_and_updates_dashboard(
    spark, tmp_path
):
    readings = (
        make_readings("served", [10] * 49 + [95])
        + make_readings("short", range(49))
        + make_readings("unmodelled", range(70))
    )
    data_dir = append_input_tables(
        tmp_path,
        readings=readings,
        models=[model("served"), model("short"), model("idle")],
    )
    for as_of in (ago(seconds=0), ago(seconds=-10)):
        assert (
            collect_sorted_rows(
                serving.forecast_cycle(spark, data_dir, data_dir, as_of=as_of),
                "predicted",
            )
            == [(95.0,)] * 60
        )
    assert read_output_table(spark, data_dir, "forecast_log").count() == 2
    skipped_rows = collect_sorted_rows(
        read_output_table(spark, data_dir, "skipped_workspaces"),
        "workspace_id",
        "reason",
    )
    assert skipped_rows == [("short", "insufficient_data"), ("unmodelled", "no_model")]
    dashboard_rows = collect_sorted_rows(
        serving.fleet_health(spark, data_dir), "workspace_id", "status"
    )
    assert dashboard_rows == [
        ("idle", "loading"),
        ("served", "critical"),
        ("short", "loading"),
    ]


def test_backtest_computes_metrics_and_stores_predicted_actual_pairs(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=make_readings("m", [50] * 50 + [40, 80] * 5),
        models=[model("m"), model("other")],
    )
    (scaled_metrics,) = validation.backtest(
        spark, data_dir, tmp_path / "out", workspaces=["m"]
    ).collect()
    assert (
        scaled_metrics.avg_mae,
        scaled_metrics.avg_rmse,
        scaled_metrics.accuracy,
    ) == pytest.approx((0.2, 0.05**0.5, 68.75))
    features_df = read_output_table(spark, tmp_path / "out", "backtests").select(
        F.inline("features")
    )
    assert collect_sorted_rows(
        features_df.filter("feature = 'tempB'"),
        "pairs.predicted_scaled",
        "pairs.actual_scaled",
    ) == [([0.5] * 10, [0.4, 0.8] * 5)]
    physical_metrics = validation.backtest(
        spark, data_dir, workspaces=["m"], physical_units=True
    ).first()
    assert (physical_metrics.avg_mae, physical_metrics.accuracy) == pytest.approx(
        (20, 68.75)
    )


def test_forecasts_are_exported_as_json_and_csv_with_header(spark, tmp_path):
    forecast = {
        "workspace_id": 'a "b", c ',
        "made_at": ago(seconds=1.88),
        "predictions": [[0.125] * 6, [0.5] * 6],
    }
    data_dir = append_input_tables(
        tmp_path / "data",
        forecast_log=[{**forecast, "origin_ts": ago(hours=1), "model_version": "v"}],
    )
    serving.forecast_by_feature(spark, data_dir, tmp_path / "out")
    (json_file,) = (tmp_path / "out").rglob("part-*.json")
    assert json.loads(json_file.read_text()) == {
        "workspace_id": 'a "b", c ',
        "made_at": "2025-06-30T23:59:58.120000Z",
        "horizon": 2,
        "predictions": dict.fromkeys(FEATURES, [0.125, 0.5]),
    }
    serving.report_labels(spark, data_dir, tmp_path / "out")
    (csv_file,) = (tmp_path / "out").rglob("part-*.csv")
    assert csv_file.read_text().splitlines()[:2] == [
        "workspace_id,feature_label,step_label,time_label,value_label",
        '"a ""b"", c ",CURRENT,T+1,2025-06-30T23:59:58.120000Z,0.13',
    ]


def test_retention_supports_mid_day_cutoff(spark, tmp_path):
    entries = [
        {
            "workspace_id": "m",
            "feature": "accX",
            "origin_ts": ago(hours=age),
            "logged_at": ago(hours=age),
        }
        for age in (100, 37, 36, 35, -5)
    ]
    data_dir = append_input_tables(tmp_path / "data", anomaly_log=entries)
    out_dir = tmp_path / "out"
    report_df = anomalies.anomaly_retention(
        spark, data_dir, out_dir, retention=timedelta(hours=36)
    )
    assert collect_sorted_rows(report_df, "kept", "expired") == [(3, 2)]
    assert collect_sorted_rows(
        read_output_table(spark, out_dir, "anomaly_log"), "origin_ts"
    ) == [(ago(hours=age),) for age in (36, 35, -5)]
