"""SQL fragments shared by the jobs' reference queries.

The queries are DuckDB SQL over the input tables and assume the jobs' default arguments. They use the simplest
approach, such as windows over entire series and range joins, to stay independent of the implementations they verify.
"""

from millwright.schemas import CHANNELS, FEATURES

AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
HAS_WORKSPACE_ID = "workspace_id <> ''"
TIME_WINDOW_SPEC = (
    "PARTITION BY workspace_id ORDER BY ts, sensor_type NULLS FIRST, ingest_ts"
)
FEATURE_LIST = str(list(FEATURES))


def within(lookback: str, ts_col: str = "ts") -> str:
    """Build a predicate checking that `ts_col` is within the lookback window before the as-of time."""
    return f"{ts_col} >= {AS_OF} - INTERVAL {lookback} AND {ts_col} < {AS_OF}"


LAST_MONTH = within("720 HOURS")
LAST_HOUR = within("60 MINUTES")
LAST_HALF_HOUR = within("30 MINUTES")


def render_channels(template: str, separator: str = ", ") -> str:
    """Render `template` for each channel, substituting its column `{c}`, feature `{f}` and 1-based index `{i}`."""
    return separator.join(
        template.format(c=c, f=f, i=i)
        for i, (c, f) in enumerate(zip(CHANNELS, FEATURES), 1)
    )


def finite(value: str, default: str = "NULL") -> str:
    """Build an expression that returns `value` if it is finite and `default` otherwise."""
    return f"CASE WHEN isfinite({value}) THEN {value} ELSE {default} END"


def finite_list(values: str, length: int) -> str:
    """Build a predicate checking that a list contains exactly `length` elements, all finite."""
    return f"coalesce(len({values}) = {length} AND len([n FOR n IN {values} IF isfinite(n)]) = {length}, false)"


def spread(
    data_min: str = "data_min[channel]", data_max: str = "data_max[channel]"
) -> str:
    """Build the min-max scaling denominator, using 1 when the range is zero."""
    return (
        f"(CASE WHEN {data_max} = {data_min} THEN 1 ELSE {data_max} - {data_min} END)"
    )


def model_input(value: str) -> str:
    """Build an expression that scales `value` with the model's min-max scaler and clips it to [0, 1]."""
    return f"least(greatest(({value} - data_min[channel]) / {spread()}, 0), 1)"


def severity(score: str) -> str:
    """Build an expression that maps a score to Low, Medium or High severity."""
    return f"CASE WHEN {score} < 0.5 THEN 'Low' WHEN {score} <= 0.8 THEN 'Medium' WHEN {score} > 0.8 THEN 'High' END"


def period_start(ts_col: str, seconds: int) -> str:
    """Build an expression that floors a timestamp to the start of its fixed-width UTC time bucket."""
    return (
        f"to_timestamp(floor(epoch_us({ts_col}) / {seconds * 1_000_000}) * {seconds})"
    )


HAS_SCALER = f"{finite_list('data_min', 6)} AND {finite_list('data_max', 6)}"
HAS_WEIGHTS = f"coalesce(len(weights) = 10 AND list_bool_and([{finite_list('w', 50)} FOR w IN weights]), false)"
WELL_FORMED = (
    f"coalesce(list_bool_and([{finite_list('p', 6)} FOR p IN predictions]), false)"
)

USABLE_MODELS = f"(SELECT * FROM models WHERE {HAS_SCALER} AND {HAS_WEIGHTS})"
SERVING_MODELS = f"(FROM {USABLE_MODELS} QUALIFY model_version = max(model_version) OVER (PARTITION BY workspace_id))"
SCALERS = f"(SELECT workspace_id, model_version, data_min, data_max FROM models WHERE {HAS_SCALER})"

FORECASTS = f"(SELECT DISTINCT ON (workspace_id, made_at) * FROM forecast_log WHERE {WELL_FORMED})"
LATEST_FORECASTS = f"(FROM {FORECASTS} QUALIFY made_at = max(made_at) OVER (PARTITION BY workspace_id))"


def unnest_features(relation: str) -> str:
    """Expand each row into six, one per channel, adding the `channel` index and `feature` name."""
    return f"(SELECT *, unnest(range(1, 7)) AS channel, unnest({FEATURE_LIST}) AS feature FROM {relation})"


def unnest_steps(relation: str, steps: str = "10") -> str:
    """Expand each row into one row per `step`, from 1 to `steps`."""
    return f"(SELECT *, unnest(range(1, {steps} + 1))::INTEGER AS step FROM {relation})"


def forecast_values(forecasts: str) -> str:
    """Flatten forecasts to one row per channel and step, with the stored prediction as `p`."""
    return f"(SELECT *, predictions[step][channel] AS p FROM {unnest_steps(unnest_features(forecasts), 'len(predictions)')})"


def numbered_readings(condition: str) -> str:
    """Select the readings matching `condition`, adding `row_no` and the series length `n`."""
    return f"""(
        SELECT *, row_number() OVER ({TIME_WINDOW_SPEC}) AS row_no, count(*) OVER (PARTITION BY workspace_id) AS n
        FROM readings WHERE {condition})"""


def reading_values(condition: str) -> str:
    """Unpivot `numbered_readings` to one row per channel, with the value as `x` (null if not finite)."""
    return f"(SELECT *, [{render_channels(finite('{c}'))}][channel] AS x FROM {unnest_features(numbered_readings(condition))})"


def scaled_reading_values(condition: str) -> str:
    """Extend `reading_values` with `v`, the value after per-channel mean imputation and min-max scaling."""
    return f"""(
        SELECT *, (coalesce(x, avg(x) OVER c) - min(x) OVER c) / {spread('min(x) OVER c', 'max(x) OVER c')} AS v
        FROM {reading_values(condition)} WINDOW c AS (PARTITION BY workspace_id, channel))"""


def sliding_windows(relation: str, value_col: str) -> str:
    """Collect each sliding window of 60 consecutive values per channel into a list `w`."""
    return f"""(
        SELECT workspace_id, channel, feature, n, row_no - 1 AS seq_no,
               row_no <= floor(0.8 * (n - 59)) AS trains,
               lead(ts, 49) OVER c AS origin_ts,
               list({value_col}) OVER (c ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING) AS w
        FROM {relation} WINDOW c AS (PARTITION BY workspace_id, channel ORDER BY row_no)
        QUALIFY row_no <= n - 59)"""


def latest_predictions(condition: str, length: int = 50) -> str:
    """Scale the latest `length` readings of each modelled channel as `scaled`, and predict `p` from the first 50."""
    windows = f"""(
        SELECT workspace_id, channel, feature,
               list(coalesce(x, 0) ORDER BY row_no) AS w, list(ts ORDER BY row_no) AS times
        FROM {reading_values(condition)} WHERE n >= {length} AND row_no > n - {length} GROUP BY ALL)"""
    model_inputs = f"""(
        SELECT *, [{model_input('x')} FOR x IN w] AS scaled
        FROM {windows} JOIN {SERVING_MODELS} USING (workspace_id))"""
    return f"""(
        SELECT *, times[50] AS origin_ts, list_dot_product(weights[step], scaled[1:50]) AS p,
               p * {spread()} + data_min[channel] AS predicted
        FROM {unnest_steps(model_inputs)})"""


_CHANNEL_IS_VALID = r"""coalesce(CASE json_type(body, '$.{f}')
    WHEN 'VARCHAR' THEN regexp_full_match(body ->> '$.{f}', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    ELSE json_type(body, '$.{f}') NOT IN ('NULL', 'ARRAY', 'OBJECT') END, true)"""

MESSAGES = f"""(
    SELECT *, CASE WHEN payload IS NULL THEN 'processing_error'
                   WHEN body IS NULL THEN 'json_error'
                   WHEN json_type(body) <> 'OBJECT' THEN 'processing_error'
                   WHEN NOT ({render_channels(_CHANNEL_IS_VALID, ' AND ')}) THEN 'processing_error' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(payload, ',\\s*[]}}]\\s*$')
                         THEN payload END AS body FROM payloads))"""

ACCEPTED_READINGS = f"""(
    SELECT message_id,
           CASE WHEN json_exists(body, '$.workspace_id') THEN body ->> '$.workspace_id'
                ELSE 'unknown' END AS workspace_id,
           CASE WHEN json_exists(body, '$.sensor_type') THEN body ->> '$.sensor_type' ELSE 'unknown' END AS sensor_type,
           coalesce(CASE WHEN regexp_matches(body ->> '$.timestamp', 'T.*(Z|[+-]\\d\\d:\\d\\d)$')
                         THEN try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ) END, ingest_ts) AS ts,
           ingest_ts,
           {render_channels("CASE WHEN (body ->> '$.{f}') = 'true' THEN 1 "
                     "ELSE coalesce(try_cast(body ->> '$.{f}' AS DOUBLE), 0) END AS {c}")}
    FROM {MESSAGES} WHERE reason IS NULL)"""


def hourly_means_query(*extra_aggregates: str) -> str:
    """Build a query for the exact hourly means of all readings, plus any `extra_aggregates`."""
    sums = render_channels(
        f"sum(round({finite('{c}')} * 1e6)::HUGEINT) AS {{c}}_sum, count({finite('{c}')}) AS {{c}}_n"
    )
    return f"""
        SELECT workspace_id, hour_start, {render_channels('round_even({c}_sum / ({c}_n * 1000), 0) / 1000 AS {c}_mean')},
               * EXCLUDE (workspace_id, hour_start, {render_channels('{c}_sum, {c}_n')})
        FROM (SELECT workspace_id, {period_start('ts', 3600)} AS hour_start, {sums},
                     {', '.join(['count(*) AS num_points_used', *extra_aggregates])}
              FROM readings WHERE {HAS_WORKSPACE_ID} GROUP BY ALL)"""
