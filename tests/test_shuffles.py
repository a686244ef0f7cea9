"""Test how many times jobs shuffle the readings when automatic broadcast joins are disabled."""

import json
from uuid import uuid4

from millwright.plans import ingest, training
from tests.awkward_fleet import make_cyclic_values
from tests.tables import (
    append_input_tables,
    make_raw_message,
    model,
    collect_sorted_rows,
    make_readings,
    settings,
    read_output_table,
)


def run_with_shuffle_row_count(spark, action):
    """Run an action with automatic broadcast joins disabled and return its result and shuffle write record count."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return result, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in executed_stage_ids
    )


def test_cold_start_does_not_reshuffle_readings_when_reusing_split(spark, tmp_path):
    readings = make_readings("teacher", make_cyclic_values(5000)) + make_readings(
        "newcomer", make_cyclic_values(70, 1)
    )
    data_dir = append_input_tables(
        tmp_path,
        readings=readings,
        models=[model("teacher"), model("teacher", "20250502_000000")],
    )
    workspace_rows, shuffle_row_count = run_with_shuffle_row_count(
        spark,
        lambda: collect_sorted_rows(
            training.cold_start_forecast(spark, data_dir), "workspace_id"
        ),
    )
    assert workspace_rows == [("newcomer",)] * 60
    moment_matrix_entries = 51 * 60
    assert (
        len(readings) < shuffle_row_count - moment_matrix_entries < 2.2 * len(readings)
    )


def test_large_backfill_shuffles_existing_rows_only_for_copy_lookup_and_rewrite(
    spark, tmp_path
):
    readings = make_readings("m", [1.0] * 5000)
    resent_messages = [
        {"workspace_id": "m", "timestamp": readings[i]["ts"].isoformat(), "accX": 9}
        for i in (0, -1)
    ]
    payloads = [
        make_raw_message(i, json.dumps(message), readings[i]["ts"])
        for i, message in zip((0, -1), resent_messages)
    ]
    data_dir = append_input_tables(
        tmp_path / "data", readings=readings, payloads=payloads
    )
    out_dir = tmp_path / "out"
    merged_rows, shuffle_row_count = run_with_shuffle_row_count(
        spark,
        lambda: collect_sorted_rows(
            ingest.backfill_merge(spark, data_dir, out_dir), "acc_x", "action"
        ),
    )
    assert merged_rows == [(9.0, "updated")] * 2
    assert (
        collect_sorted_rows(read_output_table(spark, out_dir, "readings"), "acc_x")
        == [(1.0,)] * 4998 + [(9.0,)] * 2
    )
    assert len(readings) < shuffle_row_count < 4.5 * len(readings)
