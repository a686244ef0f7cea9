"""Reference SQL for the expected output of the serving jobs."""

from millwright.plans.models_sql import FOLDER_MODELS
from millwright.plans.shared_sql import (
    AS_OF,
    TIME_WINDOW_SPEC,
    FORECASTS,
    HAS_SCALER,
    HAS_WORKSPACE_ID,
    LAST_HOUR,
    LATEST_FORECASTS,
    SCALERS,
    SERVING_MODELS,
    USABLE_MODELS,
    render_channels,
    finite,
    forecast_values,
    model_input,
    latest_predictions,
    unnest_features,
    unnest_steps,
    period_start,
    reading_values,
    spread,
)

_SCORES = "[s FOR s IN anomaly_scores IF isfinite(s)]"
_MAX_SCORE = f"coalesce(list_max({_SCORES}), 0.1)"
_STATUS = f"""CASE
    WHEN contains(alert_status, 'Critical') OR contains(alert_status, 'High') THEN 'critical'
    WHEN contains(alert_status, 'Warning') OR contains(alert_status, 'Medium') THEN 'warning'
    WHEN alert_status <> '' THEN 'normal'
    WHEN {_MAX_SCORE} > 0.7 THEN 'critical' WHEN {_MAX_SCORE} > 0.5 THEN 'warning' ELSE 'normal' END"""
_PHYSICAL = (
    "predictions[step][{i}] * "
    + spread("data_min[{i}]", "data_max[{i}]")
    + " + data_min[{i}] AS {c}"
)


def _trend(channel: str) -> str:
    first = f"predictions[1][{channel}]"
    last = f"predictions[-1][{channel}]"
    return f"""CASE WHEN {last} = {first} OR abs(100 * ({last} - {first}) / nullif({first}, 0)) < 1 THEN 'stable'
                    WHEN {last} > {first} THEN 'up' WHEN {last} < {first} THEN 'down' END"""


FORECAST_CYCLE = f"""
SELECT workspace_id, feature, step, model_version, origin_ts, p AS predicted_scaled, predicted
FROM {latest_predictions(f'{HAS_WORKSPACE_ID} AND {LAST_HOUR}')}
"""

EXTENDED_FORECAST = f"""
WITH RECURSIVE rolled AS (
    SELECT workspace_id, feature, weights, data_min[channel] AS low, {spread()} AS width, scaled AS series
    FROM {latest_predictions(LAST_HOUR)} WHERE step = 1
    UNION ALL
    SELECT workspace_id, feature, weights, low, width, series || [list_dot_product(w, context) FOR w IN weights]
    FROM (SELECT *, [least(greatest(x, 0), 1) FOR x IN series[-50:]] AS context FROM rolled WHERE len(series) < 290))
SELECT workspace_id, feature, step, series[50 + step] AS predicted_scaled, predicted_scaled * width + low AS predicted
FROM {unnest_steps('(FROM rolled WHERE len(series) = 290)', '240')}
"""

FLEET_HEALTH = f"""
SELECT workspace_id, CASE WHEN made_at IS NULL THEN 'loading' ELSE {_STATUS} END AS status, made_at,
       {render_channels('predictions[-1][{i}] AS {c}_end')}, {_trend('1')} AS current_trend, {_trend('5')} AS temp_a_trend,
       CASE WHEN made_at IS NOT NULL THEN {_MAX_SCORE} END AS max_score
FROM {SERVING_MODELS} LEFT JOIN {LATEST_FORECASTS} USING (workspace_id)
"""

FORECAST_BY_FEATURE = f"""
SELECT workspace_id, feature, step, made_at, len(predictions)::INTEGER AS horizon, p AS predicted_scaled
FROM {forecast_values(LATEST_FORECASTS)}
"""

UNSCALE_FORECAST = f"""
SELECT workspace_id, made_at, step, model_version, {render_channels(_PHYSICAL)}
FROM {unnest_steps(FORECASTS, 'len(predictions)')} LEFT JOIN {SCALERS} USING (workspace_id, model_version)
"""

HORIZON_END_VALUES = f"""
SELECT workspace_id, feature, made_at, len(predictions)::INTEGER AS horizon, predictions[-1][channel] AS end_scaled,
       end_scaled * {spread()} + data_min[channel] AS end_value
FROM {unnest_features(LATEST_FORECASTS)} LEFT JOIN {SCALERS} USING (workspace_id, model_version)
"""

FORECAST_TREND = f"""
SELECT workspace_id, made_at, feature, predictions[1][channel] AS first_scaled, predictions[-1][channel] AS last_scaled,
       100 * (last_scaled - first_scaled) / nullif(abs(first_scaled), 0) AS change_pct, {_trend('channel')} AS trend
FROM {unnest_features(FORECASTS)}
"""

REPORT_LABELS = f"""
WITH shown AS (
    SELECT *, [2, 4, 4, 4, 1, 1][channel] AS decimals, (10 ** decimals)::BIGINT AS unit,
           floor(abs(p) * unit + 0.5)::BIGINT AS units
    FROM {forecast_values(LATEST_FORECASTS)})
SELECT workspace_id, upper(feature) AS feature_label, 'T+' || step AS step_label,
       strftime(made_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS time_label,
       if(p < 0, '-', '') || (units // unit) || '.' || lpad((units % unit)::VARCHAR, decimals, '0') AS value_label
FROM shown
"""

MACHINE_STATUS = f"""
SELECT *, lag(status) OVER (PARTITION BY workspace_id ORDER BY made_at) AS previous_status,
       coalesce(previous_status <> status, false) AS changed
FROM (SELECT DISTINCT workspace_id, made_at, coalesce(list_avg({_SCORES}), 0.1) AS avg_score,
                      {_MAX_SCORE} AS max_score, {_STATUS} AS status
      FROM forecast_log)
"""

SERVE_MIXED_SHAPES = f"""
WITH declared AS (
    SELECT m.*, try_cast(c.body ->> '$.context_length' AS INTEGER) AS context_length,
           try_cast(c.body ->> '$.prediction_length' AS INTEGER) AS horizon
    FROM {FOLDER_MODELS} m
    JOIN (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text END AS body FROM model_files) c
      ON c.file_path = 'model_' || workspace_id || '_' || model_version || '/config.json'),
serving AS (
    FROM declared
    WHERE {HAS_SCALER} AND context_length > 0 AND len(weights) = horizon
      AND list_bool_and([len(w) = context_length AND len([n FOR n IN w IF isfinite(n)]) = len(w) FOR w IN weights])
    QUALIFY model_version = max(model_version) OVER (PARTITION BY workspace_id)),
recent AS (
    SELECT workspace_id, channel, feature, list(coalesce(x, 0) ORDER BY row_no) AS history, max(ts) AS origin_ts
    FROM {reading_values(LAST_HOUR)} GROUP BY ALL),
served AS (FROM recent JOIN serving USING (workspace_id) WHERE len(history) >= context_length)
SELECT workspace_id, feature, step, model_version, context_length, horizon, origin_ts,
       list_dot_product(weights[step], [{model_input('x')} FOR x IN history[-context_length:]]) AS predicted_scaled,
       predicted_scaled * {spread()} + data_min[channel] AS predicted
FROM {unnest_steps('served', 'horizon')}
"""

REPLAY_SERVING = f"""
WITH contexts AS (
    SELECT workspace_id, ts AS origin_ts, {period_start('ts', 10)} + INTERVAL 10 SECONDS AS cycle_ts,
           lag(ts, 49) OVER w AS first_ts, lead(ts) OVER w AS next_ts,
           list([{render_channels(finite('{c}', '0'))}]) OVER (w ROWS 49 PRECEDING) AS context
    FROM readings WINDOW w AS ({TIME_WINDOW_SPEC})),
served AS (
    FROM contexts JOIN {USABLE_MODELS} USING (workspace_id)
    WHERE cycle_ts > {AS_OF} - INTERVAL 720 HOURS AND cycle_ts <= {AS_OF} AND trained_at <= cycle_ts
      AND first_ts >= cycle_ts - INTERVAL 60 MINUTES AND coalesce(next_ts >= cycle_ts, true)
    QUALIFY model_version = max(model_version) OVER (PARTITION BY workspace_id, cycle_ts)),
by_channel AS (
    SELECT * EXCLUDE (context), [{model_input('r[channel]')} FOR r IN context] AS scaled FROM {unnest_features('served')}),
forecasts AS (SELECT *, [list_dot_product(w, scaled) FOR w IN weights] AS p, list_avg(scaled) AS level FROM by_channel)
SELECT workspace_id, cycle_ts, model_version, origin_ts,
       sum(list_dot_product(p, range(1, 11)::DOUBLE[])) AS prediction_check,
       least(max(list_max([abs(x - level) FOR x IN p])), 1) AS max_score,
       count_if(len([x FOR x IN p IF x < 0 OR x > 1]) >= 3)::INTEGER AS anomalies
FROM forecasts GROUP BY workspace_id, cycle_ts, model_version, origin_ts
"""

FORECAST_LOOKUP = f"""
SELECT l.workspace_id, l.ts AS asked_at, CASE WHEN made_at IS NULL THEN 'error' ELSE 'success' END AS status,
       made_at, model_version, len(predictions)::INTEGER AS horizon,
       {render_channels('list_sum([p[{i}] * step FOR p, step IN predictions]) AS {c}_check')}
FROM (SELECT DISTINCT workspace_id, ts FROM fault_labels) l
ASOF LEFT JOIN {FORECASTS} f ON f.workspace_id = l.workspace_id AND f.made_at <= l.ts
"""
