"""Reference SQL queries for the anomaly jobs."""

from millwright.plans.shared_sql import (
    AS_OF,
    FORECASTS,
    HAS_WORKSPACE_ID,
    LAST_HOUR,
    LAST_MONTH,
    SCALERS,
    SERVING_MODELS,
    finite,
    model_input,
    latest_predictions,
    unnest_features,
    reading_values,
    severity,
    within,
)

_ANOMALIES = f"""(
    SELECT workspace_id, origin_ts, feature, {finite('severity_score')} AS score, actual,
           {finite('predicted')} - {finite('actual')} AS deviation
    FROM anomaly_log WHERE {HAS_WORKSPACE_ID}
    QUALIFY row_number() OVER (PARTITION BY workspace_id, origin_ts, feature ORDER BY logged_at DESC) = 1)"""

LOG_ANOMALIES = f"""
WITH worst AS (
    SELECT *, avg((p < 0 OR p > 1)::INTEGER) OVER c AS outside_share, w[50] AS actual,
           least(abs(p - list_avg(scaled)), 1) AS severity_score
    FROM {latest_predictions(LAST_HOUR)} WINDOW c AS (PARTITION BY workspace_id, feature)
    QUALIFY row_number() OVER (c ORDER BY abs(p - list_avg(scaled)) DESC, step) = 1)
SELECT workspace_id, feature, origin_ts, outside_share, actual, predicted, predicted - actual AS deviation,
       100 * deviation / nullif(abs(actual), 0) AS deviation_pct, severity_score,
       {severity('severity_score')} AS severity
FROM worst WHERE outside_share >= 0.3
"""

ANOMALY_RETENTION = f"""
SELECT workspace_id, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
       min(origin_ts) FILTER (stays) AS oldest_kept_ts, max(origin_ts) FILTER (stays) AS newest_kept_ts
FROM (SELECT *, origin_ts >= {AS_OF} - INTERVAL 2160 HOURS AS stays FROM anomaly_log) GROUP BY workspace_id
"""

DETECT_ANOMALIES = f"""
SELECT workspace_id, made_at, max(outside) >= 0.3 AS anomaly_detected,
       coalesce(string_agg(feature, ',' ORDER BY channel) FILTER (outside >= 0.3), '') AS flagged_features,
       max(outside) AS max_outside_share
FROM (SELECT *, len([p FOR p IN predictions IF p[channel] < 0 OR p[channel] > 1]) / len(predictions) AS outside
      FROM {unnest_features(FORECASTS)})
GROUP BY workspace_id, made_at
"""

ANOMALY_SEVERITY = f"""
WITH served AS (
    SELECT *, (SELECT count(*) FROM readings r WHERE r.workspace_id = f.workspace_id AND ts <= origin_ts) AS earlier
    FROM {FORECASTS} f JOIN {SCALERS} USING (workspace_id, model_version)),
wanted AS (
    SELECT workspace_id, made_at, data_min, data_max, unnest(range(earlier - 49, earlier + 1)) AS row_no
    FROM served WHERE earlier >= 50),
levels AS (
    SELECT workspace_id, made_at, channel, feature, avg({model_input('coalesce(x, 0)')}) AS context_mean
    FROM wanted JOIN {reading_values('true')} USING (workspace_id, row_no) GROUP BY ALL)
SELECT workspace_id, made_at, feature, context_mean,
       least(list_max([abs(p[channel] - context_mean) FOR p IN predictions]), 1) AS severity_score,
       {severity('round(severity_score, 9)')} AS severity
FROM levels JOIN served USING (workspace_id, made_at)
"""

ANOMALY_REPORT = f"""
SELECT workspace_id, feature, count(*) AS anomalies, count(*) FILTER (score < 0.5) AS low_count,
       count(*) FILTER (score BETWEEN 0.5 AND 0.8) AS medium_count, count(*) FILTER (score > 0.8) AS high_count,
       count(*) - count(score) AS unscored, max(origin_ts) AS last_origin_ts,
       last(deviation ORDER BY origin_ts) AS last_deviation,
       last(100 * deviation / nullif(abs(actual), 0) ORDER BY origin_ts) AS last_deviation_pct
FROM {_ANOMALIES} WHERE {within('2160 HOURS', 'origin_ts')} GROUP BY workspace_id, feature
"""

ANOMALY_EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(origin_ts) - epoch_us(lag(origin_ts) OVER (PARTITION BY workspace_id ORDER BY origin_ts)) AS gap
    FROM {_ANOMALIES}),
grouped AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 600000000)
              OVER (PARTITION BY workspace_id ORDER BY origin_ts) AS episode_no
    FROM gaps)
SELECT workspace_id, episode_no, min(origin_ts) AS start_ts, max(origin_ts) AS end_ts, count(*) AS anomalies,
       count(DISTINCT feature) AS features, max(score) AS peak_score, {severity('max(score)')} AS severity
FROM grouped GROUP BY workspace_id, episode_no
"""

MAINTENANCE_RANKING = f"""
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY high_count DESC, medium_count DESC, anomalies DESC,
                                                           workspace_id)::INTEGER AS rank_no,
       workspace_id, high_count, medium_count, anomalies
FROM (SELECT date_trunc('week', origin_ts AT TIME ZONE 'UTC')::DATE AS week_start, workspace_id,
             count(*) FILTER (score > 0.8) AS high_count, count(*) FILTER (score BETWEEN 0.5 AND 0.8) AS medium_count,
             count(*) AS anomalies
      FROM {_ANOMALIES} GROUP BY ALL)
QUALIFY rank_no <= 10
"""

SCALER_DRIFT = f"""
SELECT m.workspace_id, m.feature, model_version, count(x) AS value_count,
       count(*) FILTER (x < data_min[m.channel]) AS below_count,
       count(*) FILTER (x > data_max[m.channel]) AS above_count,
       (below_count + above_count) / nullif(value_count, 0) AS outside_share,
       coalesce(outside_share >= 0.3, false) AS drifted
FROM {unnest_features(SERVING_MODELS)} m LEFT JOIN {reading_values(LAST_MONTH)} r
  ON r.workspace_id = m.workspace_id AND r.channel = m.channel AND ts >= trained_at
GROUP BY m.workspace_id, m.feature, model_version
"""
