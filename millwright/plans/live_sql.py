"""Reference SQL for the results of the streaming jobs once all input has been processed."""

from millwright.plans.shared_sql import (
    ACCEPTED_READINGS,
    AS_OF,
    FORECASTS,
    HAS_WORKSPACE_ID,
    LAST_HOUR,
    LATEST_FORECASTS,
    MESSAGES,
    SCALERS,
    SERVING_MODELS,
    USABLE_MODELS,
    render_channels,
    forecast_values,
    hourly_means_query,
    model_input,
    latest_predictions,
    unnest_features,
    unnest_steps,
    period_start,
    spread,
)

STREAM_INGEST = f"SELECT * FROM {ACCEPTED_READINGS}"

INGEST_PROGRESS = f"""
SELECT interval_start, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       (sum(count(*) - count(reason)) OVER (ORDER BY interval_start))::BIGINT AS accepted_total,
       last(body ->> '$.workspace_id' ORDER BY ingest_ts, message_id) FILTER (reason IS NULL) AS latest_workspace_id,
       last(CASE sent WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE try_cast(sent AS DOUBLE) END
            ORDER BY ingest_ts, message_id) FILTER (reason IS NULL) AS latest_current
FROM (SELECT *, {period_start('ingest_ts', 10)} AS interval_start, body ->> '$.current' AS sent FROM {MESSAGES})
GROUP BY interval_start
"""

STREAM_HOURLY_MEANS = hourly_means_query()

STREAM_ACTIVE_WORKSPACES = f"""
SELECT window_end, workspace_id, count(*) AS reading_count, max(ts) AS last_ts, count(*) >= 50 AS can_forecast
FROM (SELECT *, {period_start('ts', 600)} + to_minutes(10 * unnest(range(1, 7))) AS window_end
      FROM readings WHERE {HAS_WORKSPACE_ID})
GROUP BY window_end, workspace_id
"""

STREAM_SILENT_WORKSPACES = f"""
SELECT workspace_id, max(ts) AS last_ts, (epoch_us(max(max(ts)) OVER ()) - epoch_us(max(ts))) / 1e6 AS silent_seconds,
       count(*) AS reading_count
FROM readings WHERE {HAS_WORKSPACE_ID} AND ts < {AS_OF} GROUP BY workspace_id QUALIFY silent_seconds > 3600
"""

STREAM_RANGE_BREACHES = f"""
WITH assessed AS (
    SELECT workspace_id, model_version, ts, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
           {render_channels('(isfinite({c}) AND ({c} < data_min[{i}] OR {c} > data_max[{i}]))', ' OR ')} AS breach
    FROM readings JOIN {USABLE_MODELS} USING (workspace_id) WHERE trained_at <= ts
    QUALIFY model_version = max(model_version) OVER (PARTITION BY workspace_id, ts))
SELECT workspace_id, model_version, event_date, count(*) AS reading_count, count(*) FILTER (breach) AS breaches,
       min(ts) FILTER (breach) AS first_breach_ts
FROM assessed GROUP BY ALL
"""

STREAM_FORECAST = f"""
SELECT workspace_id, feature, step, model_version, origin_ts, p AS predicted_scaled, predicted
FROM {latest_predictions(f'ts < {AS_OF}')} WHERE times[50] <= times[1] + INTERVAL 60 MINUTES
"""

LIVE_MONITORING = f"""
WITH by_channel AS (
    SELECT workspace_id, origin_ts, channel, max_by(p, step) AS last_step, count_if(p < 0 OR p > 1) >= 3 AS flagged,
           least(max(abs(p - list_avg(scaled))), 1) AS score
    FROM {latest_predictions(f'ts < {AS_OF}')} WHERE times[50] <= times[1] + INTERVAL 60 MINUTES GROUP BY ALL),
forecasts AS (
    SELECT workspace_id, origin_ts, {render_channels('max(last_step) FILTER (channel = {i}) AS {c}_end')},
           max(score) AS max_score, count_if(flagged)::INTEGER AS anomalies
    FROM by_channel GROUP BY ALL)
SELECT workspace_id, model_version,
       CASE WHEN max_score > 0.7 THEN 'critical' WHEN max_score > 0.5 THEN 'warning'
            WHEN max_score IS NULL THEN 'loading' ELSE 'normal' END AS status,
       origin_ts, {render_channels('{c}_end')}, max_score, anomalies
FROM {SERVING_MODELS} LEFT JOIN forecasts USING (workspace_id)
"""

SERVING_STATUS = f"""
WITH seen AS (
    SELECT workspace_id, count(*) FILTER ({LAST_HOUR}) AS recent, max(ts) AS last_ts
    FROM readings WHERE ts < {AS_OF} GROUP BY ALL)
SELECT workspace_id,
       CASE WHEN coalesce(recent, 0) = 0 THEN 'idle' WHEN model_version IS NULL THEN 'no_model'
            WHEN recent < 50 THEN 'insufficient_data' ELSE 'served' END AS outcome,
       model_version, coalesce(recent, 0) AS points, last_ts
FROM seen FULL JOIN {SERVING_MODELS} USING (workspace_id) WHERE {HAS_WORKSPACE_ID}
"""

STREAM_MESSAGES_TO_FORECAST = f"""
WITH contexts AS (
    SELECT workspace_id, max(ts) AS origin_ts, list([{render_channels('{c}')}] ORDER BY ts, message_id)[-50:] AS context
    FROM {ACCEPTED_READINGS} GROUP BY workspace_id HAVING count(*) >= 50),
served AS (FROM contexts JOIN {SERVING_MODELS} USING (workspace_id))
SELECT workspace_id, feature, step, origin_ts,
       list_dot_product(weights[step], [{model_input('r[channel]')} FOR r IN context]) * {spread()}
           + data_min[channel] AS predicted
FROM {unnest_steps(unnest_features('served'))}
"""

STREAM_LATEST_FORECASTS = f"""
SELECT workspace_id, made_at, origin_ts, model_version, len(predictions)::INTEGER AS horizon,
       list_sum(flatten(predictions)) AS prediction_sum
FROM {LATEST_FORECASTS}
"""

STREAM_ANOMALY_LOG = f"""
SELECT workspace_id, made_at, feature, origin_ts,
       count(*) FILTER (excess > 0) OVER c / len(predictions) AS outside_share,
       step AS worst_step, excess, p * {spread()} + data_min[channel] AS predicted
FROM (SELECT *, greatest(-p, p - 1, 0) AS excess FROM {forecast_values(FORECASTS)})
LEFT JOIN {SCALERS} USING (workspace_id, model_version)
WINDOW c AS (PARTITION BY workspace_id, made_at, feature)
QUALIFY row_number() OVER (c ORDER BY excess DESC, step) = 1 AND outside_share >= 0.3
"""
