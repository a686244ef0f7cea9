"""Reference SQL queries for the fault jobs whose results can be checked exactly."""

from millwright.plans.shared_sql import LAST_MONTH, reading_values

_LABELS = "(SELECT DISTINCT * FROM fault_labels WHERE fault_type IS NOT NULL)"

FAULT_RATE = f"""
SELECT if(grouping(workspace_id) = 1, 'fleet', 'workspace') AS scope, workspace_id, count(*) AS labelled,
       count(*) FILTER (fault_type <> 'normal') AS faults,
       count(*) FILTER (fault_type = 'high_current') AS high_current,
       count(*) FILTER (fault_type = 'vibration') AS vibration,
       count(*) FILTER (fault_type = 'overheating') AS overheating,
       100 * faults / nullif(labelled, 0) AS fault_pct
FROM {_LABELS} GROUP BY ROLLUP (workspace_id)
"""

DETECTOR_EVALUATION = f"""
WITH deviations AS (
    SELECT workspace_id, ts, row_no,
           abs(x - avg(x) OVER (c ORDER BY row_no ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
               / nullif(max(x) OVER c - min(x) OVER c, 0) AS deviation
    FROM {reading_values(LAST_MONTH)} WINDOW c AS (PARTITION BY workspace_id, channel)),
assessed AS (
    SELECT round(coalesce(max(deviation), 0), 9) AS score, fault_type <> 'normal' AS fault
    FROM deviations JOIN {_LABELS} USING (workspace_id, ts) WHERE row_no > 50 GROUP BY workspace_id, row_no, fault_type)
SELECT threshold, count(*) FILTER (score > threshold AND fault) AS tp,
       count(*) FILTER (score > threshold AND NOT fault) AS fp, count(*) FILTER (score <= threshold AND fault) AS fn,
       count(*) FILTER (score <= threshold AND NOT fault) AS tn,
       tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS alert_recall
FROM (SELECT unnest([0.5, 0.7, 0.8])::DOUBLE AS threshold) LEFT JOIN assessed ON true GROUP BY threshold
"""
