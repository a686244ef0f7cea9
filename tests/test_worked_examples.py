"""Test each job against hand-calculated results, using inputs that lie exactly on its boundary conditions."""

import json
import math

from pytest import approx

from millwright.config import SERVING_LOOKBACK
from millwright.operators.alignment import prune_to_slices_after, prune_to_slices_before
from millwright.plans import anomalies, faults, ingest, models, training, validation
from millwright.sources.tables import read_table
from tests.tables import (
    REPEAT_LAST_WEIGHTS,
    ago,
    append_input_tables,
    make_raw_message,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
)

MAY, JUNE = "20250501_000000", "20250601_000000"


def forecast(origin_ts, predictions):
    return {
        "workspace_id": "m",
        "made_at": origin_ts,
        "origin_ts": origin_ts,
        "model_version": MAY,
        "predictions": predictions,
    }


def test_backtest_uses_latest_model_as_of_window_origin(spark, tmp_path):
    # The three window origins are 25, 23 and 21 seconds ago.
    registry = [
        model("m", MAY, trained_at=ago(seconds=23)),
        model("m", JUNE, high=200, trained_at=ago(seconds=21)),
    ]
    errors_df = validation.rolling_backtest(
        spark,
        append_input_tables(
            tmp_path, readings=make_readings("m", range(62)), models=registry
        ),
    )
    assert collect_sorted_rows(
        errors_df.filter("step = 4"), "model_version", "windows", "mae", "rmse", "bias"
    ) == [
        (MAY, 1, approx(0.04), approx(0.04), approx(-0.04)),
        (JUNE, 1, approx(0.02), approx(0.02), approx(-0.02)),
    ]


def test_forecast_steps_join_to_readings_within_one_hour_after_origin(spark, tmp_path):
    values_by_offset = {0: 0.0, 1: 47.0, 2: math.nan, 3600: 64.0, 3601: 0.0}
    readings = [
        reading("m", ago(hours=2, seconds=-seconds), value)
        for seconds, value in values_by_offset.items()
    ]
    forecast_log = [
        forecast(ago(hours=2), [[value] * 6 for value in (0.5, 0.55, 0.6, 0.65)])
    ] * 2
    data_dir = append_input_tables(
        tmp_path, readings=readings, models=[model("m")], forecast_log=forecast_log
    )
    outcomes_df = validation.forecast_outcomes(spark, data_dir)
    assert (
        collect_sorted_rows(outcomes_df, "pairs", "mae", "rmse")
        == [(2, approx(3.5), approx(12.5**0.5))] * 6
    )


def test_severity_is_scored_against_last_fifty_readings_as_of_origin(spark, tmp_path):
    readings = make_readings("m", [10] * 49, end=ago(days=30), step=900)
    readings += [reading("m", ago(hours=1), 510.0), reading("m", ago(minutes=59), 90.0)]
    forecast_log = [
        forecast(
            ago(hours=1, microseconds=offset), [[0.617, 0.618, 0.918, 0.919, 5, -0.382]]
        )
        for offset in (0, 1)
    ]
    severity_df = anomalies.anomaly_severity(
        spark,
        append_input_tables(
            tmp_path, readings=readings, models=[model("m")], forecast_log=forecast_log
        ),
    )
    assert collect_sorted_rows(
        severity_df, "feature", "context_mean", "severity_score", "severity"
    ) == [
        ("accX", approx(0.118), approx(0.5), "Medium"),
        ("accY", approx(0.118), approx(0.8), "Medium"),
        ("accZ", approx(0.118), approx(0.801), "High"),
        ("current", approx(0.118), approx(0.499), "Low"),
        ("tempA", approx(0.118), 1.0, "High"),
        ("tempB", approx(0.118), approx(0.5), "Medium"),
    ]


def test_pruning_keeps_only_readings_near_forecast_origin(spark, tmp_path):
    burst_ages = {"m": (9, 5, 2, 0.5, -0.5, -3), "other": (0.5, -0.5)}
    readings = [
        row
        for machine in burst_ages
        for age in burst_ages[machine]
        for row in make_readings(machine, [age] * 30, ago(hours=age))
    ]
    data_dir = append_input_tables(
        tmp_path, readings=readings, forecast_log=[forecast(ago(hours=0), [])]
    )
    origins_df, readings_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("forecast_log", "readings")
    )
    assert (
        collect_sorted_rows(
            prune_to_slices_before(origins_df, readings_df, 50), "workspace_id", "acc_x"
        )
        == [("m", 0.5)] * 30 + [("m", 2)] * 30
    )
    assert (
        collect_sorted_rows(
            prune_to_slices_after(origins_df, readings_df, SERVING_LOOKBACK),
            "workspace_id",
            "acc_x",
        )
        == [("m", -0.5)] * 30
    )


def test_anomaly_requires_three_steps_strictly_out_of_range(spark, tmp_path):
    double_last_weights = [0.0] * 49 + [2.0]
    registry = [
        model(
            f"{steps} steps",
            weights=[double_last_weights] * steps + REPEAT_LAST_WEIGHTS[steps:],
        )
        for steps in (2, 3)
    ]
    readings = [
        row
        for saved_model in registry
        for row in make_readings(
            saved_model["workspace_id"], [10] * 49 + [[60] + [50] * 5]
        )
    ]
    anomalies_df = anomalies.log_anomalies(
        spark, append_input_tables(tmp_path, readings=readings, models=registry)
    )
    assert collect_sorted_rows(anomalies_df, *anomalies_df.columns) == [
        ("3 steps", "current", ago(seconds=1), 0.3, 60, 120, 60, 100, 1, "High")
    ]


def test_early_stopping_treats_tied_nan_and_null_losses_as_no_improvement(
    spark, tmp_path
):
    losses = [
        (1, 0.5),
        (2, 0.5),
        (2, 0.5),
        (3, 0.4),
        (5, math.nan),
        (6, None),
        (7, 0.1),
    ]
    epoch_losses = [
        {"workspace_id": "m", "model_version": MAY, "epoch_no": epoch, "val_loss": loss}
        for epoch, loss in losses
    ]
    report_df = training.early_stopping(
        spark, append_input_tables(tmp_path, epoch_losses=epoch_losses)
    )
    assert collect_sorted_rows(
        report_df,
        "patience",
        "stopped",
        "stop_epoch",
        "epochs_saved",
        "best_epoch",
        "best_val_loss",
    ) == [
        (2, True, 6, 1, 3, 0.4),
        (5, False, 7, 0, 7, 0.1),
    ]


def test_score_equal_to_threshold_does_not_alert(spark, tmp_path):
    fault_types = {
        50: "overheating",
        70: "vibration",
        80: "normal",
        81: "high_current",
        99: None,
    }
    readings = [
        row
        for spike in fault_types
        for row in make_readings(f"m{spike}", [100] + [0] * 50 + [spike])
    ]
    labels = [
        {"workspace_id": f"m{spike}", "ts": ago(seconds=1), "fault_type": fault_type}
        for spike, fault_type in fault_types.items()
    ]
    metrics_df = faults.detector_evaluation(
        spark, append_input_tables(tmp_path, readings=readings, fault_labels=labels * 2)
    )
    assert collect_sorted_rows(metrics_df, *metrics_df.columns) == [
        (0.5, 2, 1, 1, 0, approx(2 / 3), approx(2 / 3)),
        (0.7, 1, 1, 2, 0, 0.5, approx(1 / 3)),
        (0.8, 1, 0, 2, 1, 1.0, approx(1 / 3)),
    ]


def test_refresh_replaces_same_version_and_ignores_older_or_corrupt_models(
    spark, tmp_path
):
    weights_json = json.dumps([[0.1] * 50] * 10)
    scaler_json = json.dumps({"data_min": [0] * 6, "data_max": [1] * 6})
    # The truncated weights file is a synthetic test case.
    saved_weights = {
        f"tie_{MAY}": weights_json,
        "older_20250401_000000": weights_json,
        f"damaged_{JUNE}": weights_json[:-1],
        f"new_{JUNE}": weights_json,
    }
    file_contents = {
        f"model_{name}/weights.json": saved_weights[name] for name in saved_weights
    } | {f"scaler_{name}.json": scaler_json for name in saved_weights}
    model_files = [
        {"file_path": path, "created_at": ago(days=1), "file_text": text}
        for path, text in file_contents.items()
    ]
    data_dir = append_input_tables(
        tmp_path,
        model_files=model_files,
        models=map(model, ("tie", "older", "damaged")),
    )
    report_df = models.refresh_models(spark, data_dir)
    assert collect_sorted_rows(report_df, *report_df.columns) == [
        ("damaged", MAY, MAY, "kept", 10),
        ("new", JUNE, None, "added", approx(50)),
        ("older", MAY, MAY, "kept", 10),
        ("tie", MAY, MAY, "replaced", approx(50)),
    ]


def test_regression_fits_linear_and_constant_series(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        readings=make_readings("m", [[value] + [7] * 5 for value in range(101)]),
    )
    fits_df = training.regression_forecaster(spark, data_dir).filter(
        "step = 3 AND feature IN ('current', 'accX')"
    )
    assert collect_sorted_rows(
        fits_df, "feature", "train_windows", "slope", "intercept", "val_mse"
    ) == [
        ("accX", 33, 0, 0, 0),
        ("current", 33, approx(1), approx(0.03), 0),
    ]


def test_timestamp_must_not_mix_iso_8601_basic_and_extended_formats(spark, tmp_path):
    timestamps = [
        "2025-06-30T21:00:00Z",
        "20250630T230000+0200",
        "2025-0630T21:0000Z",
        "20250630T21:00:00Z",
    ]
    data_dir = append_input_tables(
        tmp_path,
        payloads=[
            make_raw_message(message_id, json.dumps({"timestamp": ts}))
            for message_id, ts in enumerate(timestamps)
        ],
    )
    parsed_rows = collect_sorted_rows(
        ingest.parse_payloads(spark, data_dir), "message_id", "ts"
    )
    assert [ts for _, ts in parsed_rows] == [
        ago(hours=3),
        ago(hours=3),
        ago(hours=0),
        ago(hours=0),
    ]


def test_integer_workspace_id_of_any_length_is_parsed_without_precision_loss(
    spark, tmp_path
):
    workspace_ids = [7, 1234567890123456789012345678901234567890123, "1.5E40"]
    data_dir = append_input_tables(
        tmp_path,
        payloads=[
            make_raw_message(message_id, json.dumps({"workspace_id": workspace_id}))
            for message_id, workspace_id in enumerate(workspace_ids)
        ],
    )
    assert collect_sorted_rows(
        ingest.parse_payloads(spark, data_dir), "message_id", "workspace_id"
    ) == list(enumerate(map(str, workspace_ids)))
