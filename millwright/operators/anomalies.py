"""Detect anomalies in forecasts and readings, and query the anomaly log.

In scaled units, a machine's historical range is [0, 1].
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.channels import (
    build_channel_array,
    feature_name,
    explode_features,
)
from millwright.functions.clock import utc_week_start
from millwright.functions.columns import with_optimizer_barrier
from millwright.functions.grading import ANOMALY_RATIO_THRESHOLD, severity
from millwright.functions.numeric import finite, mean, percent_of, unscale
from millwright.operators.forecasting import origin_ts, predict, scale_channels
from millwright.operators.joins import join_dimension
from millwright.operators.measures import (
    Measure,
    Measures,
    count_of,
    aggregate_measures,
)
from millwright.operators.published import FORECAST_KEY, channel_steps, is_well_formed
from millwright.operators.registry import MODEL_KEY
from millwright.operators.scaling import scaler_bounds
from millwright.operators.series import sessionize
from millwright.schemas import CHANNELS, FEATURES, KEY, VERSION
from millwright.session import checkpoint_frame

ANOMALY_KEY = (KEY, "origin_ts", "feature")


def outside_share(predicted: Column | str) -> Column:
    """Return the fraction of a channel's scaled predictions that are strictly outside the historical range."""
    return F.size(F.filter(predicted, lambda value: ~value.between(0, 1))) / F.size(
        predicted
    )


def severity_score(predicted: Column | str, level: Column) -> Column:
    """Return the maximum absolute deviation of a channel's scaled predictions from its recent level, capped at 1."""
    return F.least(
        F.greatest(F.array_max(predicted) - level, level - F.array_min(predicted)),
        F.lit(1.0),
    )


def flag_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Flag the features that each forecast predicts will go out of range."""
    outside_shares = F.array(
        *(outside_share(channel_steps(index)) for index in range(len(CHANNELS)))
    )
    forecasts = (
        forecast_log.filter(is_well_formed())
        .select(*FORECAST_KEY, outside_shares.alias("shares"))
        .distinct()
    )
    flagged = [
        F.when(F.col("shares")[index] >= ANOMALY_RATIO_THRESHOLD, feature)
        for index, feature in enumerate(FEATURES)
    ]
    return forecasts.select(
        *FORECAST_KEY,
        (F.array_max("shares") >= ANOMALY_RATIO_THRESHOLD).alias("anomaly_detected"),
        F.concat_ws(",", *flagged).alias("flagged_features"),
        F.array_max("shares").alias("max_outside_share"),
    )


def find_range_violations(forecasts: DataFrame) -> DataFrame:
    """Return one row per flagged channel, at the step farthest out of range. Requires the scaler columns."""
    by_channel = F.array(*map(channel_steps, range(len(CHANNELS))))
    channels = forecasts.select(
        "*", F.posexplode(by_channel).alias("channel_no", "steps")
    )
    flagged = _filter_flagged_channels(channels).withColumn(
        "excesses", F.transform("steps", lambda p: F.greatest(-p, p - 1))
    )
    worst_step = _position_of_max("excesses")
    return flagged.select(
        *FORECAST_KEY,
        feature_name(),
        "origin_ts",
        "outside_share",
        worst_step.alias("worst_step"),
        F.array_max("excesses").alias("excess"),
        _unscaled_value_at(worst_step).alias("predicted"),
    )


def count_flagged_channels() -> Column:
    """Count the channels of a forecast that are flagged as out of range."""
    return sum(
        (outside_share(channel_steps(index)) >= ANOMALY_RATIO_THRESHOLD).cast("int")
        for index in range(len(CHANNELS))
    )


def make_forecasts(windows_with_model: DataFrame, made_at: Column) -> DataFrame:
    """Generate forecasts from windows joined with their model, and add context statistics."""
    predictions = with_optimizer_barrier(predict(scale_channels())).alias("predictions")
    return with_context_stats(
        windows_with_model.select(
            "*", made_at.alias("made_at"), origin_ts(), predictions
        )
    )


def with_context_stats(forecasts: DataFrame) -> DataFrame:
    """Add the baselines for anomaly scoring: `levels` (each channel's scaled mean) and `last` (the latest reading)."""
    last_reading = build_channel_array(lambda name: F.element_at(f"window.{name}", -1))
    return forecasts.withColumns(
        {"levels": F.transform(scale_channels(), mean), "last": last_reading}
    )


def to_forecast_log_entries(forecasts: DataFrame) -> DataFrame:
    """Convert forecasts with context statistics to forecast log rows, with a severity score per channel."""
    scores = F.transform(
        "levels", lambda level, index: severity_score(channel_steps(index), level)
    )
    return forecasts.select(
        *FORECAST_KEY,
        "origin_ts",
        VERSION,
        "predictions",
        scores.alias("anomaly_scores"),
        F.lit(None).cast("string").alias("alert_status"),
        "data_min",
        "data_max",
    )


def to_anomaly_entries(forecasts: DataFrame) -> DataFrame:
    """Convert forecasts with context statistics to anomaly log rows.

    Returns one row per flagged channel, at the step with the largest deviation from the context mean.
    """
    channels = forecasts.select(
        "*", F.posexplode_outer("levels").alias("channel_no", "level")
    )
    flagged = _filter_flagged_channels(
        channels.withColumn("steps", channel_steps(F.col("channel_no")))
    )
    level = F.col("level")
    actual = F.col("last")[F.col("channel_no")]
    predicted = _unscaled_value_at(
        _position_of_max(F.transform("steps", lambda value: F.abs(value - level)))
    )
    score = severity_score("steps", level)
    return flagged.select(
        KEY,
        feature_name(),
        "origin_ts",
        "outside_share",
        actual.alias("actual"),
        predicted.alias("predicted"),
        (predicted - actual).alias("deviation"),
        percent_of(predicted - actual, actual).alias("deviation_pct"),
        score.alias("severity_score"),
        severity(score).alias("severity"),
        F.col("made_at").alias("logged_at"),
    )


def _filter_flagged_channels(channels: DataFrame) -> DataFrame:
    return channels.withColumn("outside_share", outside_share("steps")).filter(
        F.col("outside_share") >= ANOMALY_RATIO_THRESHOLD
    )


def _position_of_max(values: Column | str) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int")


def _unscaled_value_at(step: Column) -> Column:
    return unscale(F.element_at("steps", step), *scaler_bounds(F.col("channel_no")))


def _range_checks(index: int, name: str) -> tuple[Column, Column]:
    """Return predicates for a channel being below and above its scaler's range. Both are null for a missing value."""
    low, high = scaler_bounds(index)
    return finite(name) < low, finite(name) > high


def build_breach_aggregates() -> Measures:
    """Build aggregates for the reading count, out-of-range count and first breach time. Requires the scaler columns."""
    is_breach = reduce(
        or_,
        (check for channel in enumerate(CHANNELS) for check in _range_checks(*channel)),
    )
    return {
        "reading_count": count_of(),
        "breaches": count_of(is_breach),
        "first_breach_ts": Measure(F.min, F.when(is_breach, F.col("ts"))),
    }


def compute_range_drift(readings: DataFrame, serving_models: DataFrame) -> DataFrame:
    """Compute the fraction of values since training that are outside the model's range, per machine and feature."""
    models = checkpoint_frame(
        serving_models.select(*MODEL_KEY, "trained_at", "data_min", "data_max")
    )
    measures = {}
    for index, name in enumerate(CHANNELS):
        checks = (finite(name).isNotNull(), *_range_checks(index, name))
        measures |= {
            f"{name}_{suffix}": count_of(check)
            for suffix, check in zip(("value", "below", "above"), checks)
        }
    counts = aggregate_measures(
        join_dimension(readings, models).filter(F.col("ts") >= F.col("trained_at")),
        [KEY],
        measures,
    )

    def build_drift_columns(_: int, name: str) -> dict[str, Column]:
        total, below, above = (
            F.coalesce(f"{name}_{suffix}", F.lit(0))
            for suffix in ("value", "below", "above")
        )
        return {
            VERSION: F.col(VERSION),
            "value_count": total,
            "below_count": below,
            "above_count": above,
        }

    outside_ratio = F.try_divide(
        F.col("below_count") + F.col("above_count"), F.col("value_count")
    )
    by_feature = models.join(counts, KEY, "left").select(
        KEY, explode_features(build_drift_columns)
    )
    return by_feature.withColumns(
        {
            "outside_share": outside_ratio,
            "drifted": F.coalesce(
                outside_ratio >= ANOMALY_RATIO_THRESHOLD, F.lit(False)
            ),
        }
    )


def deduplicate_anomalies(anomaly_log: DataFrame) -> DataFrame:
    """Deduplicate the anomaly log, keeping the latest entry for each anomaly."""
    value_columns = ("actual", "predicted", "severity_score")
    return anomaly_log.groupBy(*ANOMALY_KEY).agg(
        *(F.max_by(finite(name), "logged_at").alias(name) for name in value_columns)
    )


def _count_by_severity(level: str) -> Column:
    return F.count_if(severity(F.col("severity_score")) == level).alias(
        f"{level.lower()}_count"
    )


def summarise_anomalies(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by severity for each machine and feature, and include the latest anomaly's deviation."""
    deviation = F.col("predicted") - F.col("actual")
    return anomalies.groupBy(KEY, "feature").agg(
        F.count("*").alias("anomalies"),
        *map(_count_by_severity, ("Low", "Medium", "High")),
        F.count_if(F.col("severity_score").isNull()).alias("unscored"),
        F.max("origin_ts").alias("last_origin_ts"),
        F.max_by(deviation, "origin_ts").alias("last_deviation"),
        F.max_by(percent_of(deviation, F.col("actual")), "origin_ts").alias(
            "last_deviation_pct"
        ),
    )


def sessionize_anomalies(anomalies: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each machine's anomalies into episodes. An episode ends when no anomaly follows within `max_gap`."""
    measures = {
        "anomalies": count_of(),
        "peak_score": Measure(F.max, F.col("severity_score")),
    }
    feature_sessions = sessionize(
        anomalies, "origin_ts", max_gap, measures, by=["feature"]
    )
    episodes = feature_sessions.groupBy(
        KEY, F.col("session_no").alias("episode_no")
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("anomalies").alias("anomalies"),
        F.count_distinct("feature").alias("features"),
        F.max("peak_score").alias("peak_score"),
    )
    return episodes.withColumn("severity", severity(F.col("peak_score")))


def rank_machines_by_week(anomalies: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` machines per UTC week, ranked by High, then Medium, then total anomaly count."""
    weekly = anomalies.groupBy(
        utc_week_start("origin_ts").alias("week_start"), KEY
    ).agg(
        _count_by_severity("High"),
        _count_by_severity("Medium"),
        F.count("*").alias("anomalies"),
    )
    count_columns = ["high_count", "medium_count", "anomalies"]
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(*map(F.desc, count_columns), KEY)
    )
    return weekly.select(
        "week_start", rank.alias("rank_no"), KEY, *count_columns
    ).filter(F.col("rank_no") <= top_n)
