"""Reference SQL for the expected output of the training jobs that can be expressed in SQL."""

from millwright.plans.preparation_sql import TRAINING_MONTH
from millwright.plans.shared_sql import (
    render_channels,
    unnest_steps,
    scaled_reading_values,
    sliding_windows,
)

_OUTCOMES = f"""(
    SELECT workspace_id, count(*) AS records,
           CASE WHEN records <= 60 THEN 'skipped'
                WHEN {render_channels('count(*) FILTER (isfinite({c})) = 0', ' OR ')} THEN 'failed'
                ELSE 'success' END AS status
    FROM readings WHERE {TRAINING_MONTH} GROUP BY workspace_id)"""

TRAINING_SUMMARY = f"""
SELECT status, count(workspace_id) AS workspaces, coalesce(sum(o.records), 0)::BIGINT AS records,
       sum(greatest(o.records - 59, 0))::BIGINT AS sequences
FROM (SELECT unnest(['success', 'skipped', 'failed']) AS status) LEFT JOIN {_OUTCOMES} o USING (status)
GROUP BY status
"""

REGRESSION_FORECASTER = f"""
WITH pairs AS (
    SELECT workspace_id, feature, step, trains, w[50] AS x, w[50 + step] AS y
    FROM {unnest_steps(sliding_windows(scaled_reading_values(TRAINING_MONTH), 'v'))} JOIN {_OUTCOMES} USING (workspace_id)
    WHERE status = 'success'),
lines AS (
    SELECT workspace_id, feature, step, count(*) AS train_windows,
           CASE WHEN max(x) - min(x) < 1e-9 THEN 0 ELSE regr_slope(y, x) END AS b, avg(y) - b * avg(x) AS a
    FROM pairs WHERE trains GROUP BY workspace_id, feature, step),
tested AS (
    SELECT workspace_id, feature, step, train_windows, a, b, avg((b * x + a - y) ** 2) AS mse
    FROM pairs JOIN lines USING (workspace_id, feature, step) WHERE NOT trains GROUP BY ALL)
SELECT workspace_id, feature, step, train_windows, if(abs(b) < 1e-9, 0, b) AS slope,
       if(abs(a) < 1e-9, 0, a) AS intercept, if(mse < 1e-9, 0, mse) AS val_mse
FROM tested
"""

EARLY_STOPPING = """
WITH lines AS (SELECT DISTINCT * FROM epoch_losses),
marked AS (
    SELECT *, coalesce(isfinite(val_loss), false) AND NOT EXISTS (
               FROM lines e WHERE e.workspace_id = l.workspace_id AND e.model_version = l.model_version
               AND e.epoch_no < l.epoch_no AND isfinite(e.val_loss) AND e.val_loss <= l.val_loss) AS improves
    FROM lines l),
tried AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (
               PARTITION BY workspace_id, model_version, patience ORDER BY epoch_no
               ROWS BETWEEN patience - 1 PRECEDING AND CURRENT ROW) = patience AS stalls
    FROM (SELECT *, unnest([2, 5]) AS patience FROM marked)),
ends AS (
    SELECT workspace_id, model_version, patience, bool_or(stalls) AS stopped,
           coalesce(min(epoch_no) FILTER (stalls), max(epoch_no)) AS stop_epoch
    FROM tried GROUP BY ALL)
SELECT workspace_id, model_version, patience, stopped, stop_epoch,
       count(*) FILTER (epoch_no > stop_epoch) AS epochs_saved,
       max(epoch_no) FILTER (improves AND epoch_no <= stop_epoch) AS best_epoch,
       min(val_loss) FILTER (improves AND epoch_no <= stop_epoch) AS best_val_loss
FROM ends JOIN marked USING (workspace_id, model_version) GROUP BY ALL
"""
