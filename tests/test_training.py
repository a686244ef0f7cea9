"""Test the linear trainers against full-series NumPy reference fits, and check rerun and failure handling."""

from datetime import timedelta

import numpy as np
import pytest

from millwright.config import DEFAULT_AS_OF, WindowShape
from millwright.learning import linear
from millwright.plans import training
from millwright.schemas import FEATURES
from tests.awkward_fleet import make_cyclic_values
from tests.brute_force import (
    CONTEXT_MEAN_WEIGHTS,
    loss,
    load_monthly_series,
    impute_and_scale,
    build_training_samples,
)
from tests.compare import assert_same_rows
from tests.tables import (
    append_input_tables,
    model,
    collect_sorted_rows,
    make_readings,
    read_output_table,
)


def close(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-12)


def read_model_weights(spark, output_dir, table_name):
    return dict(
        collect_sorted_rows(
            read_output_table(spark, output_dir, table_name), "workspace_id", "weights"
        )
    )


def group_by_machine(report_df, sort_column):
    return dict(
        iter(report_df.toPandas().sort_values(sort_column).groupby("workspace_id"))
    )


def pivot_to_matrix(pdf, value_column):
    return (
        pdf.pivot(index="feature", columns="step", values=value_column)
        .loc[list(FEATURES)]
        .to_numpy()
    )


def test_saved_models_reproduce_reported_losses_and_beat_context_mean_baseline(
    spark, sample_dir, tmp_path
):
    report_pdf = (
        training.train_models(spark, sample_dir, tmp_path)
        .toPandas()
        .set_index("workspace_id")
    )
    samples = build_training_samples(sample_dir)
    saved_weights = read_model_weights(spark, tmp_path, "models")
    record_counts = {
        machine: values.shape[1]
        for machine, values in load_monthly_series(sample_dir).items()
    }
    assert report_pdf.records.to_dict() == record_counts
    assert (
        set(saved_weights)
        == set(samples)
        == set(report_pdf.index[report_pdf.status == "success"])
    )
    for machine, splits in samples.items():
        reported_losses = list(report_pdf.loc[machine, ["train_loss", "val_loss"]])
        assert reported_losses == close(
            [loss(split, saved_weights[machine]) for split in splits]
        )
    assert report_pdf.val_loss.mean() < 0.6 * np.mean(
        [loss(val, CONTEXT_MEAN_WEIGHTS) for _, val in samples.values()]
    )
    status_counts = collect_sorted_rows(
        read_output_table(spark, tmp_path, "training_totals"), "status", "workspaces"
    )
    assert {
        status: count for status, count in status_counts if count
    } == report_pdf.status.value_counts().to_dict()


def test_reports_training_status_per_machine(spark, tmp_path):
    readings = [
        *make_readings("59 rows", make_cyclic_values(59)),
        *make_readings("60 rows", make_cyclic_values(60)),
        *make_readings("61 rows", make_cyclic_values(61)),
        *make_readings("dead", [[1.0] * 5 + [None]] * 70),
        *make_readings("overflow", [1.7e308, -1.7e308] * 35),
    ]
    report_df = training.train_models(
        spark, append_input_tables(tmp_path, readings=readings)
    )
    assert collect_sorted_rows(
        report_df, "workspace_id", "status", "reason", "sequences", "model_version"
    ) == [
        ("59 rows", "skipped", "insufficient_data", 0, None),
        ("60 rows", "skipped", "no_sequences", 1, None),
        ("61 rows", "success", None, 2, "20250701_000000"),
        ("dead", "failed", "empty_channel", 11, None),
        ("overflow", "failed", "training_error", 11, None),
    ]


def test_rerun_is_idempotent_and_later_run_retains_older_versions(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "data", readings=make_readings("m", make_cyclic_values(40))
    )
    output_dir = tmp_path / "out"
    for as_of in (DEFAULT_AS_OF, DEFAULT_AS_OF, DEFAULT_AS_OF + timedelta(days=1)):
        assert (
            training.train_models(
                spark, data_dir, output_dir, as_of=as_of, shape=WindowShape(8, 3)
            ).count()
            == 1
        )
    saved_models = collect_sorted_rows(
        read_output_table(spark, output_dir, "models"), "model_version", "weights"
    )
    assert [(version, np.shape(weights)) for version, weights in saved_models] == [
        ("20250701_000000", (3, 8)),
        ("20250702_000000", (3, 8)),
    ]


def test_ridge_fits_match_numpy_least_squares(
    spark, awkward_dir, as_on_a_cluster, tmp_path
):
    trials = group_by_machine(
        training.ridge_forecaster(spark, awkward_dir, tmp_path), "penalty"
    )
    samples = build_training_samples(awkward_dir)
    saved_weights = read_model_weights(spark, tmp_path, "ridge_models")
    assert set(trials) == set(samples)
    for machine, (train, val) in samples.items():
        augmented_matrices = [
            np.vstack([train, np.eye(50, 60) * penalty**0.5])
            for penalty in (0.1, 1, 10)
        ]
        fits = [
            np.linalg.lstsq(matrix[:, :50], matrix[:, 50:])[0].T
            for matrix in augmented_matrices
        ]
        losses = np.array([[loss(train, fit), loss(val, fit)] for fit in fits])
        assert trials[machine][["train_loss", "val_loss"]].to_numpy() == close(losses)
        assert list(np.flatnonzero(trials[machine].chosen)) == [losses[:, 1].argmin()]
        assert np.array(saved_weights[machine]) == close(fits[losses[:, 1].argmin()])


def test_gradient_training_matches_numpy_adamw(
    spark, awkward_dir, as_on_a_cluster, tmp_path
):
    epoch_losses = group_by_machine(
        training.gradient_training(spark, awkward_dir, tmp_path), "epoch_no"
    )
    samples = build_training_samples(awkward_dir)
    saved_weights = read_model_weights(spark, tmp_path, "patch_models")
    assert set(epoch_losses) == set(samples)
    for machine, splits in samples.items():
        inputs = [
            np.stack(
                [split[:, 2 * k - 1 : 2 * k + 4].mean(axis=1) for k in range(1, 24)], 1
            )
            for split in splits
        ]
        weights, first_moment, second_moment, expected_losses = (
            np.full((23, 10), 1 / 23),
            0,
            0,
            [],
        )
        for epoch in range(1, 21):
            errors = inputs[0] @ weights - splits[0][:, 50:]
            gradient = 2 * inputs[0].T @ errors / errors.size
            gradient /= max(1, np.sqrt((gradient**2).sum()))
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
            )
            weights = weights - 0.001 * (direction + 0.01 * weights)
            expected_losses.append(
                [
                    np.mean((x @ weights - split[:, 50:]) ** 2)
                    for x, split in zip(inputs, splits)
                ]
            )
        assert epoch_losses[machine][["train_loss", "val_loss"]].to_numpy() == close(
            np.array(expected_losses)
        )
        assert loss(splits[1], saved_weights[machine]) == close(expected_losses[-1][1])


def test_early_stopping_uses_patience_of_five_and_saves_best_weights(
    spark, sample_dir, tmp_path
):
    runs = group_by_machine(
        training.train_with_early_stopping(spark, sample_dir, tmp_path), "epoch_no"
    )
    samples = build_training_samples(sample_dir)
    saved_weights = read_model_weights(spark, tmp_path, "early_stopped_models")
    epoch_counts, best_losses = [], []
    for machine, (train, val) in samples.items():
        run = runs[machine]
        losses = run.val_loss.dropna().to_numpy()
        improvement_flags = "".join(
            "+" if value < min(losses[:i], default=np.inf) else "-"
            for i, value in enumerate(losses)
        )
        assert list(run.epoch_no) == list(range(1, 21)) and set(run.train_windows) == {
            len(train) // 6
        }
        assert "-----" not in improvement_flags[:-1] and (
            len(losses) == 20 or improvement_flags.endswith("-----")
        )
        assert list(np.flatnonzero(run.is_best)) == [improvement_flags.rindex("+")]
        assert loss(val, saved_weights[machine]) == close(losses.min())
        epoch_counts.append(len(losses))
        best_losses.append(losses.min())
    assert min(epoch_counts) < 20 and read_output_table(
        spark, tmp_path, "epoch_losses"
    ).count() == sum(epoch_counts)
    assert np.mean(best_losses) < 0.6 * np.mean(
        [loss(val, CONTEXT_MEAN_WEIGHTS) for _, val in samples.values()]
    )


def test_resume_after_interrupt_trains_only_unfinished_machines(
    spark, tmp_path, monkeypatch
):
    data_dir = append_input_tables(
        tmp_path / "data",
        readings=[
            row
            for machine in "abcdef"
            for row in make_readings(machine, make_cyclic_values(70))
        ],
    )
    original_fit = linear.descend_until_stalled
    machine_batches = []

    def interrupt_second_batch(pending, *args):
        machine_batches.append(
            {
                machine
                for (machine,) in collect_sorted_rows(
                    pending.workspaces(), "workspace_id"
                )
            }
        )
        if len(machine_batches) == 2:
            raise KeyboardInterrupt
        return original_fit(pending, *args)

    monkeypatch.setattr(linear, "descend_until_stalled", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        training.train_with_early_stopping(spark, data_dir, tmp_path / "out")
    assert (
        training.train_with_early_stopping(spark, data_dir, tmp_path / "out").count()
        == 6 * 20
    )
    assert (
        machine_batches[0]
        and set().union(*machine_batches[2:]) == set("abcdef") - machine_batches[0]
    )
    assert set(
        read_model_weights(spark, tmp_path / "out", "early_stopped_models")
    ) == set("abcdef")


def test_long_horizon_models_beat_naive_baseline_and_forecast_with_saved_weights(
    spark, sample_dir, as_on_a_cluster, tmp_path
):
    report_pdf = (
        training.train_long_horizon(spark, sample_dir, tmp_path)
        .toPandas()
        .set_index("workspace_id")
    )
    saved_weights = dict(
        read_output_table(spark, tmp_path, "long_models")
        .select("workspace_id", linear.unpooled_weights())
        .collect()
    )
    forecasts = group_by_machine(
        training.long_horizon_forecast(spark, sample_dir, tmp_path), "step"
    )
    samples = build_training_samples(sample_dir, 1440)
    monthly_series = load_monthly_series(sample_dir)
    assert (
        set(samples)
        == set(forecasts)
        == set(report_pdf.index[report_pdf.status == "success"])
        and samples
    )
    for machine, (_, val) in samples.items():
        assert report_pdf.val_loss[machine] == close(loss(val, saved_weights[machine]))
        assert report_pdf.naive_loss[machine] == close(
            np.mean((val[:, 1200:] - val[:, 1199:1200]) ** 2)
        )
        context = impute_and_scale(
            np.nan_to_num(monthly_series[machine][:, -1200:]), monthly_series[machine]
        )
        assert pivot_to_matrix(forecasts[machine], "predicted_scaled") == close(
            context @ np.transpose(saved_weights[machine])
        )
    assert report_pdf.val_loss.mean() < 0.6 * report_pdf.naive_loss.mean()


def assert_beats_context_mean_baseline(report_df, expected_windows):
    """Assert that the reported actuals are correct and the forecast MSE beats the context-mean baseline.

    `expected_windows` maps each machine to its last 60 scaled values.
    """
    results = group_by_machine(report_df, "step")
    assert set(results) == set(expected_windows)
    mse_values = []
    for machine, window in expected_windows.items():
        assert pivot_to_matrix(results[machine], "actual_scaled") == close(
            window[:, 50:]
        )
        mse_values.append(
            np.mean(
                (pivot_to_matrix(results[machine], "predicted_scaled") - window[:, 50:])
                ** 2
            )
        )
    assert np.mean(mse_values) < 0.85 * np.mean(
        [loss(window, CONTEXT_MEAN_WEIGHTS) for window in expected_windows.values()]
    )


def test_per_machine_models_beat_baseline_on_held_out_readings(spark, sample_dir):
    windows = {
        machine: impute_and_scale(values[:, -60:], values[:, :-10])
        for machine, values in load_monthly_series(sample_dir).items()
        if values.shape[1] >= 120 and not np.isnan(values[:, :-10]).all(axis=1).any()
    }
    assert_beats_context_mean_baseline(
        training.train_and_backtest(spark, sample_dir), windows
    )


def test_fleet_model_beats_baseline_on_unseen_machines(spark, sample_dir, tmp_path):
    machines_with_models = {
        machine
        for (machine,) in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/models.parquet"), "workspace_id"
        )
    }
    windows = {
        machine: impute_and_scale(
            np.nan_to_num(values[:, -60:]), np.nan_to_num(values[:, :-10])
        )
        for machine, values in load_monthly_series(sample_dir).items()
        if values.shape[1] >= 60 and machine not in machines_with_models
    }
    assert_beats_context_mean_baseline(
        training.cold_start_forecast(spark, sample_dir, tmp_path), windows
    )
    assert np.shape(
        read_output_table(spark, tmp_path, "fleet_model").first().weights
    ) == (10, 50)


@pytest.mark.parametrize(
    "job", [training.train_and_backtest, training.cold_start_forecast]
)
def test_held_out_values_do_not_leak_into_predictions(spark, tmp_path, job):
    def run_forecast(dataset_name, held_out_values):
        readings = make_readings(
            "tested", [[None] * 6] + make_cyclic_values(130) + held_out_values
        ) + make_readings("teacher", make_cyclic_values(150, 1))
        return job(
            spark,
            append_input_tables(
                tmp_path / dataset_name, readings=readings, models=[model("teacher")]
            ),
        ).drop("actual_scaled")

    expected_predictions = run_forecast("calm", make_cyclic_values(10)).toArrow()
    assert expected_predictions.num_rows >= 60
    assert_same_rows(
        expected_predictions, run_forecast("wild", [1e6, -1e6] * 5), tolerance=0
    )
