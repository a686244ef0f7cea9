"""Reference SQL queries for the long-format export jobs."""

from millwright.plans.shared_sql import (
    HAS_WORKSPACE_ID,
    LAST_HOUR,
    LAST_MONTH,
    render_channels,
    finite,
    reading_values,
)

_FIELD = finite("coalesce(any_value(field_value) FILTER (field_name = '{f}'), 0)")

LOAD_WORKSPACE_FRAMES = f"""
SELECT workspace_id, row_number() OVER (PARTITION BY workspace_id ORDER BY ts, sensor_type NULLS FIRST) AS row_no,
       sensor_type, ts, {render_channels(_FIELD + ' AS {c}')}
FROM points WHERE measurement = 'sensor_data' AND {HAS_WORKSPACE_ID} AND {LAST_MONTH}
GROUP BY workspace_id, sensor_type, ts
"""

UNPIVOT_READINGS = f"""
SELECT 'sensor_data' AS measurement, workspace_id, sensor_type, ingest_ts, feature AS field_name, ts, x AS field_value
FROM {reading_values('true')} WHERE x IS NOT NULL
"""

ACTIVE_WORKSPACES = f"""
SELECT workspace_id, row_number() OVER (ORDER BY workspace_id) AS sort_no, max(ts) AS last_ts,
       bool_or({LAST_HOUR}) AS serving
FROM points WHERE measurement = 'sensor_data' AND {HAS_WORKSPACE_ID} AND {LAST_MONTH}
GROUP BY workspace_id
"""

SERIES_COUNTS = f"""
SELECT workspace_id, sensor_type, field_name, count(DISTINCT ts) AS point_count,
       count(DISTINCT ts) FILTER (isfinite(field_value)) AS value_count
FROM points WHERE measurement = 'sensor_data' AND {LAST_HOUR}
GROUP BY ALL
"""
