"""Reference SQL for the monitoring jobs that produce exact results."""

from millwright.plans.shared_sql import (
    AS_OF,
    TIME_WINDOW_SPEC,
    HAS_WORKSPACE_ID,
    LAST_HALF_HOUR,
    LAST_HOUR,
    LAST_MONTH,
    render_channels,
    finite,
    hourly_means_query,
    numbered_readings,
    reading_values,
    within,
)

_LOAD_NO = f"""
    CASE WHEN ingest_ts < TIMESTAMPTZ '2025-06-16 00:00:00+00' THEN 1 WHEN ingest_ts < {AS_OF} THEN 2 ELSE 3 END"""
_VALUE = finite("{c}")

# The last month's readings, sessionized into operating runs numbered by `run_no`.
READINGS_IN_RUNS = f"""(
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 120000000) OVER ({TIME_WINDOW_SPEC}) AS run_no
    FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER ({TIME_WINDOW_SPEC})) AS gap
          FROM readings WHERE {HAS_WORKSPACE_ID} AND {LAST_MONTH}))"""

HOURLY_MEANS = hourly_means_query()

HOURLY_MEANS_UPSERT = hourly_means_query(
    f"min({_LOAD_NO}) AS first_load", f"max({_LOAD_NO}) AS last_load"
)

ORDERED_READINGS = f"""
SELECT workspace_id, row_no, sensor_type, ts, ingest_ts,
       epoch_us(ts) - epoch_us(lag(ts) OVER ({TIME_WINDOW_SPEC})) AS gap_micros
FROM {numbered_readings(HAS_WORKSPACE_ID)}
"""

ELIGIBILITY = f"""
SELECT workspace_id, count(*) FILTER ({LAST_MONTH}) AS train_rows, count(*) FILTER ({LAST_HOUR}) AS forecast_rows,
       count(*) FILTER ({LAST_HALF_HOUR}) AS validate_rows,
       train_rows >= 60 AS can_train, forecast_rows >= 50 AS can_forecast, validate_rows >= 60 AS can_validate
FROM readings WHERE {HAS_WORKSPACE_ID} GROUP BY workspace_id
"""

ADAPTIVE_LOOKBACK = f"""
WITH counts AS (
    SELECT workspace_id, length, count(*) FILTER ({within('(length) MINUTES')}) AS points
    FROM (SELECT *, unnest([3, 5, 10, 30]) AS length FROM readings WHERE {HAS_WORKSPACE_ID}) GROUP BY ALL)
SELECT workspace_id, CASE WHEN max(points) >= 60 THEN 'success' ELSE 'error' END AS status,
       min(length) FILTER (points >= 60) AS lookback_minutes,
       coalesce(min(points) FILTER (points >= 60), max(points)) AS points
FROM counts GROUP BY workspace_id
"""

OPERATING_RUNS = f"""
SELECT workspace_id, run_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS run_seconds,
       max(gap) FILTER (gap > 120000000) / 1e6 AS downtime_seconds
FROM {READINGS_IN_RUNS} GROUP BY workspace_id, run_no
"""

SENSOR_QUALITY = f"""
SELECT workspace_id, count(*) AS reading_count, count(*) - count(DISTINCT (sensor_type, ts)) AS repeats,
       {render_channels(f'count(*) FILTER ({_VALUE} IS NULL)', ' + ')} AS missing_values,
       {render_channels('count(*) FILTER ({c} = 0)', ' + ')} AS zero_values,
       count(*) FILTER (ingest_ts > ts + INTERVAL 60 MINUTES) AS late_rows,
       count(*) FILTER (ts > ingest_ts) AS ahead_rows,
       {render_channels(f'(count({_VALUE}) = 0)::INTEGER', ' + ')} AS dead_channels,
       {render_channels(f'(count({_VALUE}) >= 60 AND count(DISTINCT {_VALUE}) = 1)::INTEGER', ' + ')} AS stuck_channels
FROM readings GROUP BY workspace_id
"""

ROBUST_BASELINES = f"""
WITH RECURSIVE clipping AS (
    SELECT workspace_id, feature, list(x) AS kept, count(*) AS total, 0 AS passes
    FROM {reading_values(f'{HAS_WORKSPACE_ID} AND {LAST_MONTH}')} WHERE x IS NOT NULL GROUP BY workspace_id, feature
    UNION ALL
    SELECT workspace_id, feature, near, total, passes + 1
    FROM (SELECT *, [x FOR x IN kept IF abs(x - centre) <= 3 * deviation + 1e-9] AS near
          FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS deviation FROM clipping))
    WHERE len(near) < len(kept))
SELECT workspace_id, feature, list_avg(c.kept) AS baseline, list_stddev_pop(c.kept) AS spread,
       len(c.kept) AS kept, total - len(c.kept) AS dropped, passes AS rounds
FROM clipping c QUALIFY passes = max(passes) OVER (PARTITION BY workspace_id, feature)
"""
