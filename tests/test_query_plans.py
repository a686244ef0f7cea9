"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from millwright.operators.faults import join_labels
from millwright.plans import anomalies, preparation, serving, validation
from tests.tables import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_latest_context_applies_window_group_limit_before_its_only_shuffle(plan_of):
    plan = plan_of(preparation.latest_context)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*50, Partial", plan)


def test_error_metrics_shuffle_readings_and_models_once_each(plan_of):
    assert plan_of(validation.error_metrics).count("Exchange") == 2


@pytest.mark.parametrize(
    "job",
    [
        anomalies.anomaly_episodes,
        preparation.chronological_split,
        preparation.scale_readings,
        serving.machine_status,
        validation.forecast_outcomes,
        validation.predicted_vs_actual,
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, job
):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan_of(job)
    )


def test_label_join_distributes_skewed_timestamp_across_partitions(
    spark, as_on_a_cluster
):
    ts = F.timestamp_seconds(
        F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(0)
    ).alias("ts")
    readings_df = spark.range(8000).select("id", F.lit("m").alias("workspace_id"), ts)
    labels_df = readings_df.filter("id < 2").select(
        "workspace_id", "ts", F.lit("normal").alias("fault_type")
    )
    partition_counts = (
        join_labels(readings_df, labels_df, "left")
        .groupBy(F.spark_partition_id())
        .agg(F.count("fault_type"))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 4001
        and max(count for _, count in partition_counts) < 1000
    )
