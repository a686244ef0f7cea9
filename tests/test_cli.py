"""Tests for parsing command-line options into job arguments."""

import json

import pytest

from millwright import cli
from millwright.schemas import FEATURES
from tests.awkward_fleet import make_cyclic_values
from tests.tables import (
    ago,
    append_input_tables,
    make_raw_message,
    collect_sorted_rows,
    make_readings,
    read_output_table,
)


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    assert all(job_name in parser.format_help() for job_name in cli.discover_jobs())
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_passes_timestamp_duration_and_config_options_to_job(spark, tmp_path, capsys):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=make_readings("m", range(9), end=ago(days=1), step=60),
    )
    options = [
        "--as-of",
        "2025-06-30T01:59:00+02:00",
        "--lookback",
        "5m",
        "--context-length",
        "3",
    ]
    cli.main(["latest_context", data_dir, *options, "--save", str(tmp_path / "report")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "row_no", "acc_x"
    ) == [(1, 4), (2, 5), (3, 6)]
    assert "workspace_id" in capsys.readouterr().out


def test_ingest_train_and_forecast_end_to_end_in_one_directory(spark, tmp_path):
    series = make_cyclic_values(210)
    payloads = [
        json.dumps({"workspace_id": "press", **dict(zip(FEATURES, values))})
        for values in series[:200]
    ]
    messages = [
        make_raw_message(i, payload, ago(seconds=200 - i))
        for i, payload in enumerate(payloads)
    ]
    plant_dir = str(tmp_path / "plant")
    report_dir = str(tmp_path / "report")
    cli.main(
        [
            "stream_ingest",
            append_input_tables(tmp_path / "landing", payloads=messages),
            "--output-dir",
            plant_dir,
        ]
    )
    for job_name in ("train_models", "forecast_cycle", "fleet_health"):
        cli.main([job_name, plant_dir, "--output-dir", plant_dir])
    cli.main(
        [
            "stream_forecast",
            plant_dir,
            "--output-dir",
            plant_dir,
            "--until",
            "none",
            "--save",
            report_dir,
        ]
    )
    assert collect_sorted_rows(
        read_output_table(spark, plant_dir, "fleet_cards"), "workspace_id", "made_at"
    ) == [("press", ago(seconds=0))]
    predictions = collect_sorted_rows(
        spark.read.parquet(report_dir).filter("feature = 'current'"),
        "step",
        "predicted",
    )
    assert [value for _, value in predictions] == pytest.approx(
        [values[0] for values in series[200:]], abs=0.7
    )


def test_parses_lists_flags_and_none():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["ridge_forecaster", "d", "--penalties", "0.5", "2"]
    ).penalties == [0.5, 2.0]
    args = parse_args(
        ["stream_forecast", "d", "--follow", "--until", "none", "--interval", "30s"]
    )
    assert (args.follow, args.until, args.interval.seconds) == (True, None, 30)


def test_rejects_malformed_duration(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["backtest", "d", "--lookback", "soon"])
    assert "--lookback" in capsys.readouterr().err
