"""Tests that patches are written as compact, plain Parquet and their means are correct for any patch config."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from millwright.config import PatchConfig
from millwright.plans import preparation
from tests.compare import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.tables import ago, append_input_tables, collect_sorted_rows, make_readings

VALUES = np.r_[0.0, 1.0, np.random.default_rng(0).random(198)]


def compute_expected_patches(patch_config):
    contexts = sliding_window_view(VALUES, 60)[:, :50]
    return sliding_window_view(contexts, patch_config.patch_length, axis=1)[
        :, patch_config.starts(50)
    ]


def test_patches_are_written_as_portable_parquet_without_null_levels_or_dictionary_encoding(
    spark, tmp_path
):
    preparation.patch_sequences(
        spark,
        append_input_tables(
            tmp_path / "data", readings=make_readings("m", VALUES.tolist())
        ),
        tmp_path,
    )
    (file_path,) = (tmp_path / "patches.parquet").glob("*.parquet")
    footer = pq.read_metadata(file_path)
    assert footer.schema.column(4).max_definition_level == 2
    assert not any(
        "DICTIONARY" in encoding for encoding in footer.row_group(0).column(4).encodings
    )
    assert footer.row_group(0).column(0).statistics.max == "m"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"
    expected = compute_expected_patches(PatchConfig()).tolist()
    assert (
        pq.read_table(file_path, filters=[("feature", "=", "accX")])
        .sort_by("seq_no")["patches"]
        .to_pylist()
        == expected
    )
    duckdb_rows = duckdb.sql(
        f"SELECT patches FROM '{file_path}' WHERE feature = 'accX' ORDER BY seq_no"
    ).fetchall()
    assert [patches for (patches,) in duckdb_rows] == expected


@pytest.mark.parametrize(
    "patching", [PatchConfig(1, 1), PatchConfig(5, 3), PatchConfig(49, 1)]
)
def test_means_count_each_patch_once_for_any_patch_config(spark, tmp_path, patching):
    data_dir = append_input_tables(
        tmp_path, readings=make_readings("m", VALUES.tolist())
    )
    patches = compute_expected_patches(patching)
    report_df = preparation.patch_sequences(spark, data_dir, patching=patching).filter(
        "feature = 'accX'"
    )
    expected = [
        (patch_no, len(patches), *means)
        for patch_no, means in enumerate(patches.mean(axis=0), 1)
    ]
    assert np.array(
        sorted(collect_sorted_rows(report_df, *report_df.columns[2:]))
    ) == pytest.approx(np.array(expected))


def test_means_do_not_rescan_readings_or_written_patches(spark, tmp_path):
    report_df = preparation.patch_sequences(
        spark,
        append_input_tables(tmp_path, readings=make_readings("m", VALUES.tolist())),
    )
    assert report_df.inputFiles() == []
    assert report_df.count() == 6 * 23


def test_means_match_written_patches_for_dirty_readings(
    spark, tmp_path, as_on_a_cluster
):
    # Synthetic data quality issues: gaps, all-null and constant channels, duplicates, missing IDs, a short series.
    dirty = make_readings(
        "m",
        [
            [n, None, 7.0, math.nan if n % 3 else n, math.inf, n % 5 or None]
            for n in range(150)
        ],
    )
    duplicates = [
        {**row, "ingest_ts": ago(), "sensor_type": sensor_type}
        for row in dirty[:9]
        for sensor_type in (None, "unknown")
    ]
    excluded = (
        make_readings(None, range(70))
        + make_readings("", range(70))
        + make_readings("short", range(59))
    )
    data_dir = append_input_tables(
        tmp_path / "data", readings=dirty + duplicates + excluded
    )
    output_dir = tmp_path / "out"
    report = preparation.patch_sequences(spark, data_dir, output_dir).toArrow()
    patch_means_sql = f"""
        SELECT workspace_id, feature, k::INT AS patch_no, count(*) AS windows,
               {", ".join(f"avg(patches[k][{i}]) AS v{i}_mean" for i in range(1, 6))}
        FROM patches, range(1, 24) AS numbers(k) GROUP BY ALL"""
    assert report.num_rows == 4 * 23
    assert_same_rows(report, run_duckdb_query(output_dir, patch_means_sql))
    assert_same_rows(
        report,
        run_duckdb_query(data_dir, get_reference_sql(preparation.patch_sequences)),
    )
