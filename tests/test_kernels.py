"""Tests that Python worker memory stays bounded regardless of partition size."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql import functions as F

from millwright.operators.kernels import map_batches, map_partitions


def test_fitted_models_are_deserialized_one_row_at_a_time(spark):
    def measure_peak_memory(records):
        tracemalloc.start()
        line_count = sum(len(record.fit[0]) for record in records)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        yield line_count, peak_bytes

    fit_col = F.struct(
        F.array_repeat(F.struct("id", (F.col("id") / 3).alias("slope")), 60).alias(
            "lines"
        )
    )
    fits_df = spark.range(2000, numPartitions=1).select(fit_col.alias("fit"))
    line_count, peak_bytes = map_partitions(
        fits_df, measure_peak_memory, "lines bigint, peak bigint"
    ).first()
    assert line_count == 2000 * 60 and peak_bytes < 10 * 2**20


def count_blocks_per_batch(session):
    """Return the number of blocks in each Arrow batch that a kernel receives from a 30 MiB partition."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"blocks": [len(batch)]}) for batch in batches)

    blocks_df = session.range(960, numPartitions=1).select(
        F.array_repeat(F.col("id") / 3, 4096).alias("values")
    )
    return [
        count
        for (count,) in map_batches(
            blocks_df, get_batch_sizes, "blocks bigint"
        ).collect()
    ]


def test_wide_rows_are_passed_to_kernel_in_small_batches(spark):
    counts = count_blocks_per_batch(spark.newSession())
    assert sum(counts) == 960 and max(counts) * 4096 * 8 < 5 * 2**20


def test_respects_batch_size_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 40 * 2**20)
    assert count_blocks_per_batch(session) == [960]


def test_worker_releases_arrow_memory_after_last_batch(spark, monkeypatch):
    df = spark.range(1)
    mock_pool = Mock()
    batch = pa.record_batch({"id": [0]})
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: func(iter([batch]))
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    output_batches = map_batches(df, lambda batches: batches, "id bigint")
    assert next(output_batches) == batch and not mock_pool.release_unused.called
    assert list(output_batches) == [] and mock_pool.release_unused.call_count == 1
