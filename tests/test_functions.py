"""Tests for column expressions against hand-computed results."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from millwright.config import PatchConfig, WindowShape
from millwright.functions import clock, grading, numeric, text


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture
def check(spark, as_on_a_cluster):
    """Return a helper asserting that a column function maps each input (a value or tuple) to its expected result."""

    def assert_cases(column_fn, cases, input_type="double"):
        def build_expr(inputs):
            args = inputs if isinstance(inputs, tuple) else [inputs]
            return column_fn(*(F.lit(value).cast(input_type) for value in args))

        results = (
            spark.range(1)
            .select(
                *(
                    build_expr(inputs).alias(str(i))
                    for i, (inputs, _) in enumerate(cases)
                )
            )
            .toArrow()
        )
        assert [
            (inputs, column[0].as_py())
            for (inputs, _), column in zip(cases, results.columns)
        ] == cases

    return assert_cases


def test_non_finite_values_become_null(check):
    check(
        numeric.finite,
        [
            (1.5, 1.5),
            (0, 0),
            (None, None),
            (math.nan, None),
            (math.inf, None),
            (-math.inf, None),
        ],
    )


def test_is_finite_vector_requires_expected_length_and_finite_elements(check):
    invalid_vectors = [
        [1.0, invalid] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    cases = [
        ([1.0, -2.0], True),
        ([1.0], False),
        (None, False),
        *((values, False) for values in invalid_vectors),
    ]
    check(lambda values: numeric.is_finite_vector(values, 2), cases, "array<double>")


def test_min_max_scaling_maps_to_unit_interval_and_back(check):
    check(
        numeric.scale,
        [((10, 10, 20), 0), ((15, 10, 20), 0.5), ((25, 10, 20), 1.5), ((7, 7, 7), 0)],
    )
    check(numeric.unscale, [((0.5, 10, 20), 15), ((-1, 10, 20), 0), ((2, 7, 7), 9)])
    check(numeric.clip_unit, [(-0.5, 0), (0.25, 0.25), (1.5, 1)])


def test_grades_and_severities_change_at_thresholds(check):
    check(
        grading.accuracy_grade,
        [
            (94.996, "Excellent"),
            (94.99, "Good"),
            (90, "Good"),
            (89.99, "Fair"),
            (None, None),
        ],
    )
    check(grading.mape_grade, [(4.99, "Excellent"), (5, "Good"), (10, "Fair")])
    check(
        grading.severity,
        [
            (0.49, "Low"),
            (0.5, "Medium"),
            (0.8, "Medium"),
            (0.81, "High"),
            (math.nan, None),
        ],
    )


def test_trend_handles_negative_and_zero_start_values(check):
    upward_cases = [((100, 101), "up"), ((-2, -1), "up"), ((0, 1), "up")]
    check(
        grading.trend,
        [
            ((100, 100.5), "stable"),
            ((0, 0), "stable"),
            ((100, 90), "down"),
            *upward_cases,
        ],
    )


def test_alert_text_takes_precedence_over_score(check):
    cases = [
        ((None, 0.5), "normal"),
        (("", 0.7), "warning"),
        ((None, 0.71), "critical"),
        (("High load", 0.1), "critical"),
        (("Warning", 0.9), "warning"),
        (("OK", 0.9), "normal"),
        ((" ", 0.9), "normal"),
    ]
    check(
        lambda alert, peak_score: grading.health_status(
            alert, peak_score.cast("double")
        ),
        cases,
        "string",
    )


def test_display_name_capitalizes_words_and_preserves_remaining_case(check):
    check(
        text.display_name,
        [("cnc-MILL-5-axis", "Cnc MILL 5 Axis"), ("öl--süd-", "Öl  Süd "), ("", "")],
        "string",
    )


def test_format_fixed_point_rounds_half_away_from_zero(check):
    cases = [
        (0.25, "0.3"),
        (-0.25, "-0.3"),
        (-0.01, "-0.0"),
        (-0.0, "0.0"),
        (1e7, "10000000.0"),
    ]
    check(lambda value: text.format_fixed_point(value, 1), cases)


def test_json_must_be_one_complete_value(check):
    malformed = ("", "1 2", "1,2", "1]", "1}", '"a": 1', "{'a': 1}", "[1,]")
    check(
        text.is_json,
        [
            ("1", True),
            (' "a" ', True),
            ("null", True),
            *((value, False) for value in malformed),
        ],
        "string",
    )
    unparseable = ("", "[1] x", "[1],[2]", "[1]]}", '["1"]', "[NaN]", "[1", None)
    cases = [("[1, 2.5]", [1, 2.5]), *((value, None) for value in unparseable)]
    check(lambda value: text.parse_json_as(value, "array<double>"), cases, "string")


def test_parse_iso_requires_valid_timestamp_with_utc_offset(check):
    same_instant = (
        "2025-07-01T03:00:00Z",
        "2025-07-01T03:00Z",
        "20250701T083000+0530",
        "2025-06-30T22:00:00-05",
    )
    invalid = (
        "2025-07-01T03:00:00",
        "2025-07-01",
        "2025-02-30T00:00:00Z",
        "2025-07-01T03:00:00Z\n",
        "1751338800",
        "",
    )
    cases = [
        ("2025-07-01T03:00:00,25Z", utc(2025, 7, 1, 3, 0, 0, 250000)),
        *((value, utc(2025, 7, 1, 3)) for value in same_instant),
        *((value, None) for value in invalid),
    ]
    check(clock.parse_iso, cases, "string")


def test_model_version_encodes_utc_timestamp(check):
    assert (
        clock.format_model_version(
            datetime(2025, 1, 2, 4, 4, 5, tzinfo=timezone(timedelta(hours=1)))
        )
        == "20250102_030405"
    )
    cases = [
        ("20250102_030405", utc(2025, 1, 2, 3, 4, 5)),
        ("20250231_000000", None),
        ("20250102_0304", None),
    ]
    check(clock.version_time, cases, "string")


def test_date_functions_ignore_session_time_zone(check):
    before_1970 = utc(1969, 12, 31, 23, 59, 59)
    monday = utc(2025, 6, 30, 0, 0, 0, 120000)
    check(
        clock.utc_date,
        [(before_1970, date(1969, 12, 31)), (monday, date(2025, 6, 30))],
        "timestamp",
    )
    check(
        clock.utc_week_start,
        [(before_1970, date(1969, 12, 29)), (monday, date(2025, 6, 30))],
        "timestamp",
    )
    check(clock.iso_text, [(monday, "2025-06-30T00:00:00.120000Z")], "timestamp")


def test_last_patch_ends_at_latest_value():
    assert PatchConfig().starts(50) == range(1, 46, 2)
    assert len(PatchConfig(12, 3).starts(1200)) == 397


def test_rejects_invalid_window_and_patch_shapes():
    with pytest.raises(ValueError):
        WindowShape(horizon=0)
    with pytest.raises(ValueError):
        PatchConfig(patch_length=51).starts(50)
