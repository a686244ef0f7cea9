"""Tests that rerunning a job into the same directory after new input arrives gives the same rows as a fresh run."""

import json
from datetime import timedelta

import pytest

from millwright.config import WindowShape
from millwright.plans import anomalies, ingest, live, serving, training
from tests.awkward_fleet import make_cyclic_values
from tests.tables import (
    ago,
    append_input_tables,
    make_raw_message,
    model,
    reading,
    collect_sorted_rows,
    make_readings,
    read_output_table,
)


def make_resent_message(message_id, ts, value):
    return make_raw_message(
        message_id,
        json.dumps({"workspace_id": "m", "timestamp": ts.isoformat(), "accX": value}),
    )


def make_anomaly(age_days):
    return {
        "workspace_id": "m",
        "feature": "accX",
        "origin_ts": ago(days=age_days),
        "logged_at": ago(days=age_days),
    }


def test_later_backfill_does_not_revert_earlier_backfill(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data", readings=[reading("m", ago(days=day), 1.0) for day in (1, 2)]
    )
    output_dir = tmp_path / "out"
    for day in (1, 2):
        backlog_dir = append_input_tables(
            tmp_path / f"backlog{day}",
            payloads=[make_resent_message(day, ago(days=day), 10 * day)],
        )
        ingest.backfill_merge(
            spark, data_dir, output_dir, backlog=f"{backlog_dir}/payloads.parquet"
        )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "readings"), "acc_x"
    ) == [(10.0,), (20.0,)]


def test_stream_over_store_counts_backfilled_readings_once(spark, tmp_path):
    timestamps = [ago(seconds=60 - second) for second in range(12)]
    plant_dir = str(tmp_path / "plant")
    messages = [
        make_resent_message(message_id, ts, 1)
        for message_id, ts in enumerate([*timestamps[:5], *timestamps[4:]])
    ]
    live.stream_ingest(
        spark,
        append_input_tables(tmp_path / "landing", payloads=messages[:5]),
        plant_dir,
    )
    live.stream_hourly_means(spark, plant_dir, plant_dir)
    backlog_path = f"{append_input_tables(tmp_path / 'backlog', payloads=messages[5:])}/payloads.parquet"
    merged_df = ingest.backfill_merge(spark, plant_dir, plant_dir, backlog=backlog_path)
    assert collect_sorted_rows(merged_df, "action") == [("inserted",)] * 7 + [
        ("updated",)
    ]
    assert collect_sorted_rows(
        live.stream_hourly_means(spark, plant_dir, plant_dir), "num_points_used"
    ) == [(12,)]
    assert read_output_table(spark, plant_dir, "readings").count() == 12


def test_retention_rerun_deletes_newly_expired_partitions(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data", anomaly_log=[make_anomaly(days) for days in (1, 85, 95)]
    )
    output_dir = tmp_path / "out"
    anomalies.anomaly_retention(spark, data_dir, output_dir)
    report_df = anomalies.anomaly_retention(
        spark, str(output_dir), output_dir, as_of=ago(days=-10)
    )
    assert collect_sorted_rows(report_df, "kept", "expired") == [(1, 1)]
    assert [
        partition_dir.name
        for partition_dir in (output_dir / "anomaly_log.parquet").glob("event_date=*")
    ] == ["event_date=2025-06-30"]


@pytest.mark.parametrize(
    "changed", [{"shape": WindowShape(8, 3)}, {"lookback": timedelta(days=1)}]
)
def test_rejects_resuming_model_version_with_different_settings(
    spark, tmp_path, changed
):
    data_dir = append_input_tables(
        tmp_path / "data", readings=make_readings("m", make_cyclic_values(40))
    )
    training.train_models(spark, data_dir, tmp_path / "out")
    with pytest.raises(ValueError, match="other settings"):
        training.train_models(spark, data_dir, tmp_path / "out", **changed)


def test_replay_overwrites_only_log_entries_in_its_period(spark, tmp_path):
    doubling_model = model("m", weights=[[0.0] * 49 + [2.0]] * 10)
    readings = [
        row
        for hours in (1, 30)
        for row in make_readings("m", [10] * 49 + [90], end=ago(hours=hours, seconds=5))
    ]
    data_dir = append_input_tables(
        tmp_path / "data", readings=readings, models=[doubling_model]
    )
    output_dir = tmp_path / "out"
    assert collect_sorted_rows(
        serving.replay_serving(spark, data_dir, output_dir), "cycle_ts", "anomalies"
    ) == [
        (ago(hours=30), 6),
        (ago(hours=1), 6),
    ]
    append_input_tables(
        data_dir, readings=[reading("m", ago(hours=1, seconds=1), 20.0)]
    )
    rerun_df = serving.replay_serving(
        spark, data_dir, output_dir, period=timedelta(hours=2)
    )
    assert collect_sorted_rows(rerun_df, "prediction_check", "anomalies") == [
        (pytest.approx(55 * 6 * 0.4), 0)
    ]
    expected_origins = [(ago(hours=30, seconds=5),), (ago(hours=1, seconds=1),)]
    assert (
        collect_sorted_rows(
            read_output_table(spark, output_dir, "forecast_log"), "origin_ts"
        )
        == expected_origins
    )
    assert (
        collect_sorted_rows(
            read_output_table(spark, output_dir, "anomaly_log"), "origin_ts"
        )
        == expected_origins[:1] * 6
    )
