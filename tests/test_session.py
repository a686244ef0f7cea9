"""Test concurrent execution of job steps."""

import time
from threading import Barrier

import pytest

from millwright.session import run_concurrently


def test_steps_run_concurrently_and_return_in_submission_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_waits_for_running_steps_before_raising(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed


def test_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)
