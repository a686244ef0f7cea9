"""Reference SQL queries for the exact (non-approximate) validation jobs."""

from millwright.plans.shared_sql import (
    FORECASTS,
    HAS_WORKSPACE_ID,
    LAST_HALF_HOUR,
    LAST_MONTH,
    SCALERS,
    SERVING_MODELS,
    USABLE_MODELS,
    render_channels,
    finite,
    model_input,
    latest_predictions,
    unnest_features,
    unnest_steps,
    reading_values,
    sliding_windows,
    spread,
    within,
)


def replayed(time_filter: str, models: str, model_filter: str = "") -> str:
    """Build a subquery that applies each machine's models to all of its windows within `time_filter`.

    The subquery returns the prediction `p` and the scaled actual `a` for each forecast step.
    """
    scaled_windows = f"""(
        SELECT *, [{model_input('x')} FOR x IN w] AS scaled
        FROM {sliding_windows(reading_values(time_filter), 'coalesce(x, 0)')} JOIN {models} USING (workspace_id) {model_filter})"""
    return f"""(
        SELECT workspace_id, model_version, feature, trains, data_min[channel] AS low, {spread()} AS width,
               unnest(range(1, 11))::INTEGER AS step, unnest(w[51:]) AS actual, unnest(scaled[51:]) AS a,
               unnest([list_dot_product(s, scaled[1:50]) FOR s IN weights]) AS p
        FROM {scaled_windows})"""


_ACTIVE_MODEL_FILTER = """
    WHERE trained_at <= origin_ts
    QUALIFY model_version = max(model_version) OVER (PARTITION BY workspace_id, seq_no)"""

PREDICTED_VS_ACTUAL = f"""
SELECT workspace_id, feature, step, times[50 + step] AS actual_ts, p AS predicted_scaled,
       scaled[50 + step] AS actual_scaled
FROM {latest_predictions(LAST_HALF_HOUR, 60)}
"""

ERROR_METRICS = f"""
SELECT workspace_id, feature, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg(abs(e / (actual_scaled + 1e-8))) AS mape,
       CASE WHEN mape < 5 THEN 'Excellent' WHEN mape < 10 THEN 'Good' ELSE 'Fair' END AS grade
FROM (SELECT *, actual_scaled - predicted_scaled AS e FROM ({PREDICTED_VS_ACTUAL})) GROUP BY workspace_id, feature
"""

BACKTEST = f"""
WITH counts AS (SELECT workspace_id, count(*) AS n FROM readings WHERE {LAST_HALF_HOUR} GROUP BY ALL),
averages AS (
    SELECT workspace_id, avg(mae) AS avg_mae, avg(rmse) AS avg_rmse, avg(mape) AS avg_mape,
           greatest(0, 100 - avg(mape)) AS accuracy
    FROM ({ERROR_METRICS}) GROUP BY workspace_id)
SELECT workspace_id, model_version, CASE WHEN n >= 60 THEN 'success' ELSE 'error' END AS status,
       coalesce(n, 0) AS points, avg_mae, avg_rmse, avg_mape, accuracy,
       CASE WHEN round(accuracy, 2) >= 95 THEN 'Excellent' WHEN round(accuracy, 2) >= 90 THEN 'Good'
            WHEN n >= 60 THEN 'Fair' END AS grade
FROM {SERVING_MODELS} LEFT JOIN counts USING (workspace_id) LEFT JOIN averages USING (workspace_id)
"""

MODEL_LOSSES = f"""
SELECT workspace_id, CASE WHEN trains THEN 'train' ELSE 'validation' END AS split, model_version,
       count(*) // 60 AS windows, avg((p - a) ** 2) AS mse
FROM {replayed(LAST_MONTH, SERVING_MODELS)} GROUP BY ALL
"""

ROLLING_BACKTEST = f"""
SELECT workspace_id, model_version, step, count(*) // 6 AS windows,
       avg(abs(p - a)) AS mae, sqrt(avg((p - a) ** 2)) AS rmse, avg(p - a) AS bias
FROM {replayed(LAST_MONTH, USABLE_MODELS, _ACTIVE_MODEL_FILTER)} GROUP BY ALL
"""

COMPARE_MODEL_VERSIONS = f"""
SELECT *, lag(mae) OVER (PARTITION BY workspace_id, feature ORDER BY model_version) AS previous_mae
FROM (SELECT workspace_id, model_version, feature, count(*) // 10 AS windows, avg(abs(p * width + low - actual)) AS mae
      FROM {replayed(within('96 HOURS'), USABLE_MODELS)} GROUP BY ALL)
"""

BASELINE_COMPARISON = f"""
WITH complete AS (
    SELECT *, list_avg(w[1:50]) AS level FROM {sliding_windows(reading_values(f'{HAS_WORKSPACE_ID} AND {LAST_MONTH}'), 'x')}
    WHERE list_count(w) = 60),
errors AS (
    SELECT workspace_id, feature, unnest(['last', 'mean', 'drift']) AS method,
           unnest([w[50], level, w[50] + step * (w[50] - w[1]) / 49]) - w[50 + step] AS e
    FROM {unnest_steps('complete')})
SELECT workspace_id, feature, method, count(*) // 10 AS windows, if(avg(abs(e)) < 1e-9, 0, avg(abs(e))) AS mae,
       if(sqrt(avg(e * e)) < 1e-9, 0, sqrt(avg(e * e))) AS rmse
FROM errors GROUP BY ALL
"""

FORECAST_OUTCOMES = f"""
WITH served AS (FROM {FORECASTS} JOIN {SCALERS} USING (workspace_id, model_version)),
followed AS (
    SELECT f.workspace_id, made_at, [{render_channels(finite('{c}'))}] AS actuals,
           row_number() OVER (PARTITION BY f.workspace_id, made_at
                              ORDER BY ts, sensor_type NULLS FIRST, ingest_ts) AS step
    FROM served f JOIN readings r
      ON r.workspace_id = f.workspace_id AND ts > origin_ts AND ts <= origin_ts + INTERVAL 60 MINUTES),
paired AS (FROM served JOIN followed USING (workspace_id, made_at) WHERE step <= len(predictions))
SELECT workspace_id, model_version, feature, count(*) AS pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, predictions[step][channel] * {spread()} + data_min[channel] - actuals[channel] AS e
      FROM {unnest_features('paired')})
WHERE e IS NOT NULL GROUP BY ALL
"""
