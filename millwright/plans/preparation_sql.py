"""Reference SQL for the expected output of the data preparation jobs."""

from millwright.plans.monitoring_sql import READINGS_IN_RUNS
from millwright.plans.shared_sql import (
    TIME_WINDOW_SPEC,
    HAS_WORKSPACE_ID,
    LAST_HALF_HOUR,
    LAST_HOUR,
    LAST_MONTH,
    SERVING_MODELS,
    render_channels,
    finite,
    numbered_readings,
    reading_values,
    scaled_reading_values,
    sliding_windows,
    spread,
)

TRAINING_MONTH = f"{HAS_WORKSPACE_ID} AND {LAST_MONTH}"

_VALUE = finite("{c}")
_ZERO_FILLED = finite("{c}", "0")
_SCALED = f"({_ZERO_FILLED} - data_min[{{i}}]) / " + spread(
    "data_min[{i}]", "data_max[{i}]"
)

IMPUTE_MEAN = f"""
SELECT workspace_id, sensor_type, ingest_ts, ts, {render_channels(f'coalesce({_VALUE}, avg({_VALUE}) OVER w) AS {{c}}')},
       {render_channels(f'({_VALUE} IS NULL AND count({_VALUE}) OVER w > 0)::INTEGER', ' + ')} AS imputed
FROM readings WHERE {TRAINING_MONTH} WINDOW w AS (PARTITION BY workspace_id)
"""

FIT_SCALER = f"""
SELECT workspace_id, feature, min(x) AS data_min, max(x) AS data_max, {spread('min(x)', 'max(x)')} AS data_range,
       count(x) AS value_count
FROM {reading_values(TRAINING_MONTH)} GROUP BY workspace_id, feature
"""

SCALE_READINGS = f"""
SELECT workspace_id, sensor_type, ingest_ts, ts, model_version,
       {render_channels(f'least(greatest({_SCALED}, 0), 1) AS {{c}}')},
       {render_channels(f'({_SCALED} NOT BETWEEN 0 AND 1)::INTEGER', ' + ')} AS clipped
FROM readings JOIN {SERVING_MODELS} USING (workspace_id)
"""

TRAINING_SEQUENCES = f"""
SELECT workspace_id, feature, seq_no, CASE WHEN trains THEN 'train' ELSE 'validation' END AS split, origin_ts,
       list_sum([i * w[i] FOR i IN range(1, 51)]) AS context_check,
       list_sum([i * w[50 + i] FOR i IN range(1, 11)]) AS target_check
FROM {sliding_windows(scaled_reading_values(TRAINING_MONTH), 'v')} WHERE w[1] IS NOT NULL
"""

CONTIGUOUS_SEQUENCES = f"""
SELECT workspace_id, row_number() OVER ({TIME_WINDOW_SPEC}) - 1 AS seq_no, run_no AS block_no, ts AS start_ts, origin_ts, end_ts
FROM (SELECT *, lead(ts, 49) OVER w AS origin_ts, lead(ts, 59) OVER w AS end_ts
      FROM {READINGS_IN_RUNS} WINDOW w AS ({TIME_WINDOW_SPEC}) QUALIFY lead(run_no, 59) OVER w = run_no)
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT workspace_id, feature, training AS train_windows, n - 59 - training AS validation_windows,
       greatest(n - 118 - training, 0) AS clean_validation_windows,
       max(ts) AS train_end_ts, min(x) AS train_min, max(x) AS train_max, avg(x) AS train_mean
FROM (SELECT *, floor(0.8 * (n - 59))::BIGINT AS training FROM {reading_values(TRAINING_MONTH)})
WHERE n >= 61 AND row_no <= training + 59 GROUP BY workspace_id, feature, n, training
"""

PATCH_SEQUENCES = f"""
WITH by_position AS (
    SELECT workspace_id, feature, place, count(*) AS windows, avg(v) AS v
    FROM (SELECT workspace_id, feature, unnest(range(1, 51)) AS place, unnest(w[1:50]) AS v
          FROM {sliding_windows(scaled_reading_values(TRAINING_MONTH), 'v')} WHERE w[1] IS NOT NULL)
    GROUP BY ALL),
contexts AS (SELECT workspace_id, feature, windows, list(v ORDER BY place) AS means FROM by_position GROUP BY ALL)
SELECT workspace_id, feature, patch_no, windows,
       {', '.join(f'means[2 * patch_no + {k}] AS v{k + 1}_mean' for k in range(5))}
FROM (SELECT *, unnest(range(1, 24))::INTEGER AS patch_no FROM contexts)
"""

LATEST_CONTEXT = f"""
SELECT workspace_id, (r.row_no - n + 50)::INTEGER AS row_no, ts, sensor_type, {render_channels(_ZERO_FILLED + ' AS {c}')}
FROM {numbered_readings(f'{HAS_WORKSPACE_ID} AND {LAST_HOUR}')} r WHERE n >= 50 AND r.row_no > n - 50
"""

HOLDOUT_SPLIT = f"""
SELECT workspace_id, (row_no - n + 10)::INTEGER AS step, CASE WHEN step > 0 THEN 'actual' ELSE 'context' END AS split,
       ts, {render_channels(_ZERO_FILLED + ' AS {c}')}
FROM {numbered_readings(f'{HAS_WORKSPACE_ID} AND {LAST_HALF_HOUR}')} WHERE n >= 60 AND row_no > n - 60
"""
