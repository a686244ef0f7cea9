"""Tests that served forecasts are joined to the correct readings and only matched readings are reshuffled."""

import math
from datetime import timedelta

import pytest

from millwright.plans import validation
from tests.compare import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.tables import (
    CLUSTER_LIKE_CONF,
    ago,
    append_input_tables,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
    settings,
)
from tests.test_shuffles import run_with_shuffle_row_count


def forecast(machine, origin_ts, num_steps, delay=0, **overrides):
    return {
        "workspace_id": machine,
        "made_at": origin_ts + timedelta(microseconds=delay),
        "origin_ts": origin_ts,
        "model_version": "20250501_000000",
        "predictions": [[step / 100] * 6 for step in range(num_steps)],
        **overrides,
    }


def test_unmatched_readings_are_shuffled_once(spark, tmp_path):
    readings = make_readings("m", [0.0] * 5000)
    forecast_log = [forecast("m", row["ts"], 10) for row in readings[::100]]
    data_dir = append_input_tables(
        tmp_path, readings=readings, models=[model("m")], forecast_log=forecast_log
    )
    outcomes, shuffled_row_count = run_with_shuffle_row_count(
        spark,
        lambda: collect_sorted_rows(
            validation.forecast_outcomes(spark, data_dir), "pairs", "mae"
        ),
    )
    assert outcomes == [(500, pytest.approx(4.5))] * 6
    assert len(readings) < shuffled_row_count < 1.5 * len(readings)


@pytest.mark.parametrize("chosen", [{}, CLUSTER_LIKE_CONF])
def test_forecast_steps_match_readings_across_slices_gaps_and_dirty_rows(
    spark, tmp_path, chosen
):
    # Synthetic data quality issues: missing IDs and values, duplicates, a stuck clock and a stalled machine.
    regular = make_readings(
        "m", [[n, None, math.nan, n % 7, -n, n % 3 or None] for n in range(900)], step=5
    )
    stuck_clock = [
        reading("stuck", ago(hours=1), n, ingest_ts=ago(seconds=n), sensor_type=None)
        for n in range(900)
    ]
    sparse = make_readings("slow", range(20), step=700)
    duplicates = [{**row, "ingest_ts": ago()} for row in regular[::50]]
    forecast_log = [
        *(
            forecast("m", regular[i]["ts"], num_steps)
            for i, num_steps in ((0, 300), (3, 1), (383, 1), (500, 12), (895, 10))
        ),
        *(forecast("stuck", ago(minutes=61), 10 * i, delay=i) for i in range(45)),
        *[forecast("slow", sparse[2]["ts"], 10)] * 2,
        forecast("slow", sparse[-1]["ts"], 10),
        forecast("m", regular[700]["ts"], 10, model_version="lost"),
        forecast("m", regular[701]["ts"], 10, predictions=None),
        *(forecast(machine, ago(hours=1), 10) for machine in (None, "", "silent")),
    ]
    readings = (
        regular
        + stuck_clock
        + sparse
        + duplicates
        + make_readings(None, range(5))
        + make_readings("", range(5))
    )
    models = [model(machine) for machine in ("m", "stuck", "slow", "", "silent")]
    data_dir = append_input_tables(
        tmp_path, readings=readings, models=models, forecast_log=forecast_log
    )
    with settings(spark, chosen):
        outcomes = validation.forecast_outcomes(spark, data_dir).toArrow()
    pair_counts = {
        row["workspace_id"]: row["pairs"]
        for row in outcomes.to_pylist()
        if row["feature"] == "current"
    }
    assert pair_counts == {"m": 318, "stuck": 9900, "slow": 5, "": 5}
    assert_same_rows(
        outcomes,
        run_duckdb_query(data_dir, get_reference_sql(validation.forecast_outcomes)),
    )
