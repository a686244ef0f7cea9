"""Edge-case test data for a small fleet. Every row, including the corrupted text, is synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np

from millwright.schemas import CHANNELS, FEATURES
from tests.tables import (
    ago,
    append_input_tables,
    make_raw_message,
    model,
    reading,
    make_readings,
)

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
CHANNEL_BASELINES = np.array([12.0, 0.3, -0.2, 0.25, 45.0, 42.0])
CHANNEL_AMPLITUDES = np.array([2.0, 0.1, 0.1, 0.1, 3.0, 3.0])


def make_cyclic_values(
    count: int, seed: int = 0, period: float = 17
) -> list[list[float]]:
    """Generate `count` rows of six channels, each following a noisy sine wave."""
    rng = np.random.default_rng(seed)
    phases = np.add.outer(2 * np.pi * np.arange(count) / period, rng.uniform(0, 6, 6))
    return (
        (
            CHANNEL_BASELINES
            + CHANNEL_AMPLITUDES * (np.sin(phases) + rng.normal(0, 0.1, (count, 6)))
        )
        .round(3)
        .tolist()
    )


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables to `data_dir` and return its path."""
    rng = np.random.default_rng(7)
    readings = _generate_readings(rng)
    models = _generate_models(rng)
    tables = {
        "readings": readings,
        "models": models,
        "payloads": _generate_payloads(readings),
        "points": _generate_points(readings),
        "model_files": _generate_model_files(rng),
        "forecast_log": _forecasts(rng, readings),
        "epoch_losses": _generate_losses(rng),
        "anomaly_log": _anomalies(rng),
        "fault_labels": _generate_labels(rng, readings),
    }
    for name, rows in tables.items():
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        for part in range(3):
            append_input_tables(data_dir, **{name: shuffled[part::3]})
    return str(data_dir)


def _random_choice(rng: np.random.Generator, options: tuple | list) -> object:
    return options[rng.integers(len(options))]


def _generate_readings(rng: np.random.Generator) -> list[dict]:
    busy_readings = [
        *make_readings(
            "busy", make_cyclic_values(90, 1), end=ago(days=30, seconds=-60)
        ),
        *make_readings("busy", make_cyclic_values(130, 2), end=ago(days=2), step=120),
        *make_readings("busy", make_cyclic_values(59, 3), end=ago(hours=5)),
        *make_readings(
            "busy", make_cyclic_values(420, 4), end=ago(seconds=-3), step=0.5
        ),
    ]
    for row in busy_readings[::13]:
        row[_random_choice(rng, CHANNELS)] = _random_choice(
            rng, (*MISSING_VALUES, 0.0, 99.0)
        )
    delay = timedelta(days=20, microseconds=1)
    late_duplicates = [
        {**row, "ingest_ts": row["ts"] + delay, "temp_a": 50.5}
        for row in busy_readings[::29]
    ]
    stuck_clock_readings = [
        {**row, "ts": ago(minutes=2)}
        for row in make_readings("stuck clock", make_cyclic_values(330, 5))
    ]
    dual_sensor_readings = make_readings("Twin", make_cyclic_values(70, 6), step=4)
    bad_timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
        ago(days=-365),
        ago(seconds=0),
    )
    return [
        *busy_readings,
        *late_duplicates,
        *stuck_clock_readings,
        *dual_sensor_readings,
        *({**row, "sensor_type": None, "acc_x": 0.9} for row in dual_sensor_readings),
        *make_readings("twin", make_cyclic_values(61, 7), step=20),
        *make_readings("twin ", make_cyclic_values(60, 8), step=8),
        *make_readings(
            "ölpumpe-süd", make_cyclic_values(50, 9), end=ago(minutes=11), step=60
        ),
        *make_readings("short", make_cyclic_values(49, 10)),
        *(
            {**row, "acc_y": _random_choice(rng, MISSING_VALUES)}
            for row in make_readings("dead channel", make_cyclic_values(80, 11))
        ),
        *make_readings("constant", [0.1] * 30 + [[None] * 6] + [0.1] * 40),
        *make_readings("no model", make_cyclic_values(125, 12)),
        *make_readings("silent", make_cyclic_values(65, 13), end=ago(days=9)),
        *make_readings("", make_cyclic_values(62, 14)),
        *make_readings(None, make_cyclic_values(62, 15)),
        *(
            reading("wrong clock", ts, ingest_ts=ago(hours=hours))
            for hours, ts in enumerate(bad_timestamps)
        ),
    ]


def _generate_valid_model(
    rng: np.random.Generator, machine: str, version: str, gain: float = 1.0
) -> dict:
    weights = (gain * rng.dirichlet(np.ones(50), 10) * 1024).round() / 1024
    bounds = {
        "data_min": (CHANNEL_BASELINES - CHANNEL_AMPLITUDES).tolist(),
        "data_max": (CHANNEL_BASELINES + CHANNEL_AMPLITUDES).tolist(),
    }
    return model(machine, version, weights=weights.tolist(), **bounds)


def _generate_models(rng: np.random.Generator) -> list[dict]:
    machines = (
        "busy",
        "stuck clock",
        "Twin",
        "twin ",
        "ölpumpe-süd",
        "short",
        "dead channel",
        "silent",
        "a--b",
        "",
    )
    return [
        *(
            _generate_valid_model(rng, machine, "20250501_000000")
            for machine in machines
        ),
        _generate_valid_model(rng, "busy", "20250628_220000"),
        {
            **_generate_valid_model(rng, "busy", "20250629_000000"),
            "trained_at": ago(seconds=30),
        },
        {
            **_generate_valid_model(rng, "busy", "20250630_000000", gain=2.2),
            "trained_at": ago(seconds=100),
        },
        model("busy", "20250630_120000", weights=[[math.nan] * 50] * 10),
        model("Twin", "20250602_000000", weights=[[0.02] * 50] * 9 + [None]),
        model("Twin", "20250603_000000", data_min=[0.0] * 5),
        model("twin", data_max=[1.0] * 5 + [None]),
        model("short", "20250604_000000", weights=[[0.02] * 49 + [-math.inf]] * 10),
        model("silent", "20250605_000000", weights=None),
        model("constant", low=0.1, high=0.1),
    ]


def _generate_payloads(readings: list[dict]) -> list[dict]:
    def encode_payload(machine: str | None, ts: datetime, values: list[float]) -> str:
        return json.dumps(
            {
                "workspace_id": machine,
                "timestamp": ts.isoformat(),
                **dict(zip(FEATURES, values)),
            }
        )

    new_payloads = [
        encode_payload("busy", ago(seconds=-(index // 2)), values)
        for index, values in enumerate(make_cyclic_values(120, 16))
    ]
    duplicate_payloads = [
        encode_payload(row["workspace_id"], row["ts"], [7.5] * 6)
        for row in readings[::40]
    ]
    edge_case_payloads = [
        None,
        "",
        "  ",
        "{}",
        "[1]",
        "null",
        "link up",
        '"workspace_id": "busy"}',
        '{"current": 1',
        "{'current': 1}",
        '{"current": 1,}',
        '{"current": null}',
        '{"accX": "n/a"}',
        '{"accY": "true"}',
        '{"tempA": [1]}',
        '{"workspace_id": 17, "current": " 1.5e1 ", "TEMPA": "x", "timestamp": "2025-13-41T25:61:00Z"}',
        '{"workspace_id": null, "sensor_type": null, "current": true, "timestamp": "2025-07-01T05:30:00+05:30"}',
    ]
    return [
        make_raw_message(n, text, ago(minutes=-(n // 3) * 37.1))
        for n, text in enumerate(new_payloads + duplicate_payloads + edge_case_payloads)
    ]


def _generate_points(readings: list[dict]) -> list[dict]:
    readings_by_key = {
        (row["workspace_id"], row["sensor_type"], row["ts"]): row
        for row in readings[::3]
    }
    points = [
        {
            **row,
            "measurement": "sensor_data" if index % 11 else "Sensor_Data",
            "field_name": field,
            "field_value": row[channel],
        }
        for index, row in enumerate(readings_by_key.values())
        for channel, field in [("temp_a", "TempA"), *zip(CHANNELS, FEATURES)][
            : 1 + index % 9
        ]
    ]
    return points + points[::7]


def _generate_model_files(rng: np.random.Generator) -> list[dict]:
    weights = json.dumps(_generate_valid_model(rng, "", "20250101_000000")["weights"])
    scaler = json.dumps({"data_min": [0] * 6, "data_max": [1.5] * 6})
    artifacts = {
        "busy_20250701_000000": (weights[:-9], scaler),
        "busy_20250630_000000": (weights, scaler),
        "Twin_20250101_000000": (weights, scaler),
        "twin_20250620_000000": (weights, scaler),
        "twin_20250621_000000": (weights, scaler),
        "scale_model_rig_20250231_000000": (weights, scaler),
        "short_20250622_000000": (None, scaler),
        "silent_20250622_000000": (weights + " left over", scaler),
        "silent_20250623_000000": (weights, f"[{scaler}]"),
        "silent_20250624_000000": (weights, '{"data_min": [0, 0], "data_max": [1, 1]}'),
        "silent_20250625_000000": ("[[1, 2]]", ""),
    }
    files = {
        **{
            f"model_{name}/weights.json": contents[0]
            for name, contents in artifacts.items()
        },
        **{f"scaler_{name}.json": contents[1] for name, contents in artifacts.items()},
        "model_busy_20250630_000000/config.json": "{}",
        "model_twin_20250620_000000/config.json": json.dumps(
            {"context_length": 50, "prediction_length": 10}
        ),
        "model_twin_20250621_000000/config.json": json.dumps(
            {"context_length": 50, "prediction_length": 9}
        ),
        "model_lonely_20250620_000000/weights.json": weights,
        "scaler_orphan_20250620_000000.json": scaler,
        "model_backup/weights.json": weights,
        "model_a_old_copy/deep/notes.txt": "",
        "model__20250620_000000/weights.json": weights,
        "archive/model_busy_20250801_000000/weights.json": weights,
    }
    return [
        {"file_path": path, "created_at": ago(days=1), "file_text": text}
        for path, text in files.items()
    ]


def _forecasts(rng: np.random.Generator, readings: list[dict]) -> list[dict]:
    malformed = (
        None,
        [],
        [[0.5] * 5],
        [[0.5] * 5 + [math.nan]],
        [[0.5] * 6, None],
        [[None] * 6],
    )
    alerts = (
        None,
        None,
        "",
        " ",
        "OK",
        "Highway",
        "Medium load",
        "critical",
        "Warning: Critical",
    )
    scores = (None, [], [math.nan, None], [0.5], [0.2, 0.7], [0.71, math.inf])
    forecasts = []
    for index, row in enumerate(
        row for row in readings[::9] if row["workspace_id"] is not None
    ):
        predictions = (
            rng.integers(-40, 200, (240 if index % 31 == 0 else 10, 6)) / 160 * 32
        ).round() / 32
        forecasts.append(
            {
                "workspace_id": row["workspace_id"],
                "made_at": ago(seconds=500 - index * 1.25),
                "origin_ts": row["ts"],
                "model_version": _random_choice(
                    rng,
                    ("20250501_000000",) * 4 + ("20250602_000000", "20250603_000000"),
                ),
                "predictions": (
                    _random_choice(rng, malformed)
                    if index % 8 == 3
                    else predictions.tolist()
                ),
                "anomaly_scores": _random_choice(rng, scores),
                "alert_status": _random_choice(rng, alerts),
            }
        )
    return forecasts + forecasts[::5]


def _generate_losses(rng: np.random.Generator) -> list[dict]:
    rows = [
        {
            "workspace_id": "busy",
            "model_version": f"run {run}",
            "epoch_no": epoch,
            "train_loss": 1.0,
            "val_loss": loss,
        }
        for run in range(25)
        for epoch in range(1, 1 + run % 13 + 1)
        if (
            loss := _random_choice(
                rng, (*MISSING_VALUES, "lost", 0.5, 0.4, 0.4, 0.3, 1 / epoch)
            )
        )
        != "lost"
    ]
    return rows + rows[::4]


def _anomalies(rng: np.random.Generator) -> list[dict]:
    entries = [
        {
            "workspace_id": _random_choice(
                rng, ("busy",) * 7 + (None, "", *"abcdefghijklÄ")
            ),
            "origin_ts": ago(
                days=_random_choice(rng, (0, 1, 90, 90, 91)),
                minutes=5 * int(rng.integers(-6, 7)),
            ),
            "feature": _random_choice(rng, FEATURES),
            "logged_at": ago(seconds=index),
            "actual": _random_choice(rng, (None, 0.0, -2.0, 4.0, math.inf)),
            "predicted": _random_choice(rng, (math.nan, 1.0, 5.5)),
            "severity_score": _random_choice(
                rng, (*MISSING_VALUES, 0.49, 0.5, 0.8, 0.81)
            ),
        }
        for index in range(400)
    ]
    return entries + entries[::10]


def _generate_labels(rng: np.random.Generator, readings: list[dict]) -> list[dict]:
    label_keys = dict.fromkeys(
        (row["workspace_id"], row["ts"]) for row in readings[::2]
    )
    fault_types = ("normal",) * 4 + ("high_current", "vibration", "overheating", None)
    labels = [
        {
            "workspace_id": machine,
            "ts": ts,
            "fault_type": _random_choice(rng, fault_types),
        }
        for machine, ts in [*label_keys, ("no readings", ago(days=1))]
        if machine is not None
    ]
    return labels + labels[::6]
