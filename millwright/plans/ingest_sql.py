"""Reference SQL for the results of the ingest jobs."""

from millwright.plans.shared_sql import (
    ACCEPTED_READINGS,
    LAST_HOUR,
    MESSAGES,
    render_channels,
)

PARSE_PAYLOADS = f"SELECT * FROM {ACCEPTED_READINGS}"

REJECTED_PAYLOADS = f"SELECT message_id, ingest_ts, reason, payload FROM {MESSAGES} WHERE reason IS NOT NULL"

BACKFILL_MERGE = f"""
SELECT * EXCLUDE (message_id),
       CASE WHEN EXISTS (FROM readings r WHERE r.ts = a.ts AND r.workspace_id IS NOT DISTINCT FROM a.workspace_id
                                           AND r.sensor_type IS NOT DISTINCT FROM a.sensor_type)
            THEN 'updated' ELSE 'inserted' END AS action
FROM {ACCEPTED_READINGS} a
QUALIFY row_number() OVER (PARTITION BY workspace_id, sensor_type, ts ORDER BY ingest_ts DESC, message_id DESC) = 1
"""

SCAN_LOOKBACK = f"SELECT workspace_id, sensor_type, ingest_ts, ts, {render_channels('{c}')} FROM readings WHERE {LAST_HOUR}"
