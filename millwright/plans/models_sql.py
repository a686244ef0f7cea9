"""Reference SQL for the results of the model registry jobs."""

from millwright.plans.shared_sql import (
    HAS_SCALER,
    HAS_WEIGHTS,
    HAS_WORKSPACE_ID,
    LAST_HOUR,
    SERVING_MODELS,
    USABLE_MODELS,
)

_MODEL_DIR_PATTERN = r"^model_([^/]+)_(\d{8}_\d{6})/"

FOLDER_MODELS = f"""(
    WITH files AS (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text END AS body FROM model_files),
    directories AS (
        SELECT DISTINCT regexp_extract(file_path, '{_MODEL_DIR_PATTERN}', 1) AS workspace_id,
                        regexp_extract(file_path, '{_MODEL_DIR_PATTERN}', 2) AS model_version
        FROM files WHERE regexp_matches(file_path, '{_MODEL_DIR_PATTERN}')),
    paired AS (
        SELECT workspace_id, model_version, s.file_path AS scaler_path,
               try_cast(json_extract(s.body, '$.data_min') AS DOUBLE[]) AS data_min,
               try_cast(json_extract(s.body, '$.data_max') AS DOUBLE[]) AS data_max,
               try_cast(json_extract(w.body, '$') AS DOUBLE[][]) AS weights
        FROM directories
        LEFT JOIN files s ON s.file_path = 'scaler_' || workspace_id || '_' || model_version || '.json'
        LEFT JOIN files w ON w.file_path = 'model_' || workspace_id || '_' || model_version || '/weights.json')
    SELECT *, CASE WHEN scaler_path IS NULL THEN 'no_scaler' WHEN NOT ({HAS_SCALER}) THEN 'bad_scaler'
                   WHEN NOT {HAS_WEIGHTS} THEN 'bad_model' ELSE 'ok' END AS status
    FROM paired)"""

LOAD_MODEL_FOLDER = f"""
SELECT workspace_id, model_version, status,
       status = 'ok' AND model_version = max(model_version) OVER (PARTITION BY workspace_id, status) AS loaded,
       CASE WHEN status = 'ok' THEN list_sum(flatten(weights)) END AS weight_sum,
       CASE WHEN status = 'ok' THEN list_sum(data_max) - list_sum(data_min) END AS range_sum
FROM {FOLDER_MODELS}
"""

REFRESH_MODELS = f"""
WITH offered AS (
    SELECT workspace_id, model_version, weights, true AS from_folder FROM {FOLDER_MODELS} WHERE status = 'ok'
    UNION ALL SELECT workspace_id, model_version, weights, false FROM {USABLE_MODELS})
SELECT workspace_id, model_version,
       max(model_version) FILTER (NOT from_folder) OVER (PARTITION BY workspace_id) AS previous_version,
       CASE WHEN previous_version IS NULL THEN 'added' WHEN from_folder THEN 'replaced' ELSE 'kept' END AS action,
       list_sum(flatten(weights)) AS weight_sum
FROM offered QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY model_version DESC, from_folder DESC) = 1
"""

PARSE_MODEL_NAMES = r"""
WITH directories AS (
    SELECT split_part(file_path, '/', 1) AS dir_name, count(*) AS file_count
    FROM model_files WHERE starts_with(file_path, 'model_') AND contains(file_path, '/') GROUP BY ALL)
SELECT dir_name, array_to_string(CASE WHEN len(pieces) >= 3 THEN pieces[:-3] ELSE pieces END, '_') AS workspace_id,
       CASE WHEN len(pieces) >= 3 THEN pieces[-2] || '_' || pieces[-1] END AS model_version,
       CASE WHEN regexp_full_match(model_version, '\d{8}_\d{6}')
            THEN try_strptime(model_version, '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' END AS trained_at,
       file_count
FROM (SELECT *, string_split(dir_name[7:], '_') AS pieces FROM directories)
"""

MODEL_CATALOG = f"""
SELECT workspace_id,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(workspace_id, '-')], ' ') AS display_name,
       model_version, trained_at,
       (SELECT count(*) FROM models m WHERE m.workspace_id = s.workspace_id) AS versions_stored,
       (SELECT count(*) FROM {USABLE_MODELS} m WHERE m.workspace_id = s.workspace_id) AS versions_usable,
       count(*) OVER () AS total_models
FROM {SERVING_MODELS} s
"""

MODEL_COVERAGE = f"""
SELECT workspace_id,
       CASE WHEN model_version IS NULL THEN 'no_model' WHEN recent IS NULL THEN 'idle' ELSE 'covered' END AS coverage,
       coalesce(recent, 0) AS recent_readings, model_version
FROM (SELECT workspace_id, count(*) AS recent FROM readings WHERE {HAS_WORKSPACE_ID} AND {LAST_HOUR} GROUP BY ALL)
FULL JOIN {SERVING_MODELS} USING (workspace_id)
"""
