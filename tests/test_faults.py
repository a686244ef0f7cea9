"""Tests for fault injection and for the trained detectors' performance on labelled faults."""

import numpy as np
import pandas as pd
import pytest

from millwright.learning import baselines, fault_types
from millwright.operators.faults import FAULT_TYPES
from millwright.plans import faults
from millwright.schemas import CHANNELS
from tests.awkward_fleet import make_cyclic_values
from tests.brute_force import read_input_table
from tests.compare import assert_same_rows
from tests.tables import (
    ago,
    to_arrow_table,
    append_input_tables,
    collect_sorted_rows,
    make_readings,
    read_output_table,
)

DELIVERY_COLUMNS = ["workspace_id", "sensor_type", "ingest_ts", "ts"]


def test_injected_faults_have_expected_rate_and_magnitude_and_preserve_other_values(
    spark, sample_dir
):
    before = (
        read_input_table(sample_dir, "readings")
        .query("workspace_id > ''")
        .sort_values(DELIVERY_COLUMNS, ignore_index=True)
    )
    after = (
        faults.inject_faults(spark, sample_dir)
        .toPandas()
        .sort_values(DELIVERY_COLUMNS, ignore_index=True)
    )
    channel_means = (
        before[list(CHANNELS)]
        .replace([np.inf, -np.inf], np.nan)
        .groupby(before.workspace_id)
        .transform("mean")
    )
    assert dict(after.fault_type.value_counts()) == pytest.approx(
        dict.fromkeys(FAULT_TYPES, len(before) / 60), abs=4 * (len(before) / 60) ** 0.5
    )
    effects = [("high_current", lambda mean: (1.5 * mean, 2 * mean), 2)] + [
        ("vibration", lambda mean: (2 * mean, 3 * mean), 3)
    ] * 3
    for channel, (fault_type, bounds_fn, decimals) in zip(
        CHANNELS,
        effects + [("overheating", lambda mean: (mean + 10, mean + 20), 1)] * 2,
    ):
        fault_mask = after.fault_type == fault_type
        low, high = np.sort(
            bounds_fn(channel_means[channel].fillna(0)[fault_mask]), axis=0
        )
        assert (
            after[channel][fault_mask]
            .between(low - 10**-decimals, high + 10**-decimals)
            .all()
        )
        assert after[channel][fault_mask].equals(
            after[channel][fault_mask].round(decimals)
        )
        pd.testing.assert_series_equal(
            after[channel][~fault_mask], before[channel][~fault_mask]
        )


def test_fault_injection_depends_on_seed_not_file_layout(spark, tmp_path):
    readings = make_readings("m", [2.0] * 2000)
    single_file_dir = append_input_tables(tmp_path / "one", readings=readings)
    for file_index in range(3):
        multi_file_dir = append_input_tables(
            tmp_path / "three", readings=readings[::-1][file_index::3]
        )
    injected_df = faults.inject_faults(spark, single_file_dir)
    assert_same_rows(
        injected_df, faults.inject_faults(spark, multi_file_dir), tolerance=0
    )
    reseeded_df = faults.inject_faults(spark, single_file_dir, seed=1)
    assert collect_sorted_rows(injected_df, "ts", "fault_type") != collect_sorted_rows(
        reseeded_df, "ts", "fault_type"
    )
    assert injected_df.where(
        "fault_type = 'vibration' AND acc_x = acc_y AND acc_y = acc_z"
    ).isEmpty()


def test_classifier_predicts_held_out_faults_and_labels_new_readings(
    spark, sample_dir, tmp_path
):
    predictions = (
        faults.fault_classifier(spark, sample_dir, tmp_path).toArrow().to_pandas()
    )
    readings = read_input_table(sample_dir, "readings").query("workspace_id > ''")
    assert (
        len(predictions)
        == readings.ts.between(ago(days=1), ago(days=0), inclusive="left").sum()
    )
    assert predictions.confidence.between(0, 1).all()
    labelled = predictions.merge(
        read_input_table(sample_dir, "fault_labels").dropna().drop_duplicates()
    )
    f1_by_class = dict(
        collect_sorted_rows(
            read_output_table(spark, tmp_path, "fault_classifier_quality"),
            "fault_type",
            "f1",
        )
    )
    for fault_type in fault_types.CLASSES:
        y_pred = labelled.predicted_type == fault_type
        y_true = labelled.fault_type == fault_type
        assert f1_by_class[fault_type] == pytest.approx(
            2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())
        )
        assert f1_by_class[fault_type] > 0.8

    values = make_cyclic_values(40)
    values[25][0] *= 1.9
    unseen_df = fault_types.with_fault_features(
        spark.createDataFrame(to_arrow_table("readings", make_readings("new", values)))
    )
    classified_df = fault_types.classify(
        unseen_df, read_output_table(spark, tmp_path, "fault_classifier")
    )
    predicted_types = [
        fault_type
        for _, fault_type in collect_sorted_rows(classified_df, "ts", "predicted_type")
    ]
    assert predicted_types == ["normal"] * 25 + ["high_current"] + ["normal"] * 14


def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, as_on_a_cluster, tmp_path
):
    train_labels = (
        read_input_table(awkward_dir, "fault_labels")
        .query("ts < @ago(days=1)")
        .to_dict("records")
    )
    append_input_tables(
        tmp_path,
        readings=spark.read.parquet(f"{awkward_dir}/readings.parquet").toArrow(),
        fault_labels=train_labels,
    )
    predictions_df = faults.fault_classifier(spark, awkward_dir)
    assert predictions_df.where(
        "predicted_type IS NULL OR NOT confidence BETWEEN 0 AND 1"
    ).isEmpty()
    assert_same_rows(predictions_df, faults.fault_classifier(spark, str(tmp_path)))


def test_unsupervised_scores_separate_faults_and_apply_to_new_readings(
    spark, sample_dir, tmp_path
):
    scores = faults.learned_anomaly_scores(spark, sample_dir, tmp_path).toPandas()
    labelled = scores.dropna(subset="fault_type")
    is_fault = labelled.fault_type != "normal"
    roc_auc = (
        labelled.anomaly_score.rank()[is_fault].mean() - (is_fault.sum() + 1) / 2
    ) / (~is_fault).sum()
    assert roc_auc > 0.93

    profiles_df = read_output_table(spark, tmp_path, "normal_profiles")
    profile = profiles_df.where("array_size(array_compact(baselines)) = 6").first()
    unseen_readings = make_readings(
        profile.workspace_id, [profile.baselines, [None] * 6, [1e308] * 6]
    )
    unseen_readings += make_readings("stranger", [5.0], end=ago(days=-1))
    scored_df = baselines.score_readings(
        spark.createDataFrame(to_arrow_table("readings", unseen_readings)), profiles_df
    )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "ts", "anomaly_score")
    ] == [0, 0, 1, 0]


def test_every_edge_case_reading_gets_one_score(spark, awkward_dir, as_on_a_cluster):
    scores = faults.learned_anomaly_scores(spark, awkward_dir).toPandas()
    readings = read_input_table(awkward_dir, "readings").query("workspace_id > ''")
    assert (
        len(scores)
        == readings.ts.between(ago(days=30), ago(days=0), inclusive="left").sum()
    )
    assert scores.anomaly_score.between(0, 1).all()
