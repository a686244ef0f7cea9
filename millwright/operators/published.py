"""Query and format the published forecast log for reports and dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.channels import (
    build_channel_columns,
    feature_name,
    explode_features,
)
from millwright.functions.clock import iso_text, period_no
from millwright.functions.columns import named
from millwright.functions.grading import health_status, mean_score, peak_score, trend
from millwright.functions.numeric import is_finite_matrix, percent_of, unscale
from millwright.functions.text import DISPLAY_DECIMALS, format_fixed_point
from millwright.operators.joins import join_dimension
from millwright.operators.registry import MODEL_KEY, scalers
from millwright.operators.scaling import scaler_bounds
from millwright.operators.series import SLICE_WIDTH, get_latest_rows, order_series
from millwright.schemas import CHANNELS, FEATURES, KEY, VERSION
from millwright.session import checkpoint_frame

FORECAST_KEY = [KEY, "made_at"]


def is_well_formed() -> Column:
    """Check that a forecast has at least one step, and a finite value for every channel at every step."""
    return is_finite_matrix("predictions", len(CHANNELS))


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Drop malformed forecasts and deduplicate the rest by `FORECAST_KEY`."""
    return forecast_log.filter(is_well_formed()).dropDuplicates(FORECAST_KEY)


def latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest well-formed forecast for each machine."""
    return get_latest_rows(forecast_log.filter(is_well_formed()), 1, ["made_at"])


def join_scaler(
    forecasts: DataFrame, models: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each forecast to the scaler of the model version that produced it, with no fallback to other versions."""
    return join_dimension(
        forecasts, scalers(models), how, on=MODEL_KEY, spread_by=["made_at"]
    )


def first_step() -> Column:
    """Return the six channel values at a forecast's first step."""
    return F.element_at("predictions", 1)


def last_step() -> Column:
    """Return the six channel values at a forecast's last step."""
    return F.element_at("predictions", -1)


def channel_steps(channel_no: Column | int) -> Column:
    """Return one channel's values at every step of a forecast."""
    return F.transform("predictions", lambda step: step[channel_no])


def to_documents(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert forecasts to client-facing documents with a timestamp, a horizon and an array of values per feature."""
    by_feature = F.struct(
        *(channel_steps(index).alias(feature) for index, feature in enumerate(FEATURES))
    )
    horizon = F.size("predictions").alias("horizon")
    return forecasts.select(
        KEY, "made_at", *extra_cols, horizon, by_feature.alias("predictions")
    )


def lookup_forecasts_as_of(lookups: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """As-of join each distinct machine and `asked_at` to the document of its latest well-formed forecast at that time.

    `status` is 'success', or 'error' with a `message` if no forecast existed yet. The search uses only keys and
    timestamps: they are sorted within short time slices, and a per-slice summary table carries forward the latest
    forecast time from earlier slices.
    """
    forecasts = checkpoint_frame(
        to_documents(deduplicate_forecasts(forecast_log), VERSION)
    )
    events = forecasts.select(*FORECAST_KEY).unionByName(
        lookups.distinct(), allowMissingColumns=True
    )
    event_time = F.coalesce("made_at", "asked_at")
    events = events.withColumn("slice_no", period_no(event_time, SLICE_WIDTH))
    preceding_slices = (
        Window.partitionBy(KEY)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = events.groupBy(KEY, "slice_no").agg(F.max("made_at").alias("carried"))
    slices = slices.withColumn("carried", F.max("carried").over(preceding_slices))
    filled = events.withColumn(
        "within",
        F.max("made_at").over(Window.partitionBy(KEY, "slice_no").orderBy(event_time)),
    )
    resolved = filled.filter(F.col("asked_at").isNotNull()).join(
        slices.hint("merge"), [KEY, "slice_no"], "left"
    )
    resolved = checkpoint_frame(
        resolved.select(
            KEY, "asked_at", F.coalesce("within", "carried").alias("made_at")
        )
    )

    (max_horizon,) = forecasts.agg(F.max("horizon")).first()
    row_bytes = 256 + 8 * len(CHANNELS) * (max_horizon or 0)
    has_forecast = F.col("made_at").isNotNull()
    return join_dimension(
        resolved, forecasts, "left", FORECAST_KEY, ["asked_at"], row_bytes
    ).select(
        KEY,
        "asked_at",
        F.when(has_forecast, "success").otherwise("error").alias("status"),
        F.when(~has_forecast, "no forecast yet").alias("message"),
        *forecasts.drop(KEY).columns,
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten forecast documents to one row per feature and step."""
    features = documents.select(
        "*",
        explode_features(
            lambda index, _: {"values": F.col("predictions")[FEATURES[index]]}
        ),
    )
    steps = features.select(
        "*", F.posexplode("values").alias("index", "predicted_scaled")
    )
    return steps.select(
        KEY,
        "feature",
        (F.col("index") + 1).alias("step"),
        "made_at",
        "horizon",
        "predicted_scaled",
    )


def get_end_values(forecasts: DataFrame) -> DataFrame:
    """Return each channel's value at the last forecast step, in scaled and physical units. Requires scaler columns."""
    end_values = forecasts.select(
        "*", F.posexplode(last_step()).alias("channel_no", "end_scaled")
    )
    return end_values.select(
        KEY,
        feature_name(),
        "made_at",
        F.size("predictions").alias("horizon"),
        "end_scaled",
        unscale(F.col("end_scaled"), *scaler_bounds(F.col("channel_no"))).alias(
            "end_value"
        ),
    )


def compute_trends(forecast_log: DataFrame) -> DataFrame:
    """Compute the change from the first step to the last for every forecast and feature."""
    endpoints = F.arrays_zip(
        first_step().alias("first_scaled"), last_step().alias("last_scaled")
    )
    forecasts = (
        forecast_log.filter(is_well_formed())
        .select(*FORECAST_KEY, endpoints.alias("ends"))
        .dropDuplicates(FORECAST_KEY)
    )
    channels = forecasts.select(
        *FORECAST_KEY, F.posexplode_outer("ends").alias("channel_no", "ends")
    )
    first = F.col("ends.first_scaled")
    last = F.col("ends.last_scaled")
    return channels.select(
        *FORECAST_KEY,
        feature_name(),
        "ends.*",
        percent_of(last - first, first).alias("change_pct"),
        trend(first, last).alias("trend"),
    )


def to_display_labels(forecasts: DataFrame) -> DataFrame:
    """Format every forecast value as chart labels."""
    with_time_label = forecasts.withColumn("time_label", iso_text("made_at"))
    steps = with_time_label.select(
        KEY, "time_label", F.posexplode_outer("predictions").alias("index", "values")
    )
    labels = [
        F.struct(
            F.lit(feature.upper()).alias("feature_label"),
            F.concat(F.lit("T+"), (F.col("index") + 1).cast("string")).alias(
                "step_label"
            ),
            "time_label",
            format_fixed_point(F.col("values")[index], decimals).alias("value_label"),
        )
        for index, (feature, decimals) in enumerate(zip(FEATURES, DISPLAY_DECIMALS))
    ]
    return steps.select(KEY, F.inline(F.array(*labels)))


def build_status_history(forecast_log: DataFrame) -> DataFrame:
    """Return the machine status at every forecast, and whether it changed since the previous forecast."""
    max_score = peak_score("anomaly_scores")
    statuses = forecast_log.select(
        *FORECAST_KEY,
        mean_score("anomaly_scores").alias("avg_score"),
        max_score.alias("max_score"),
        health_status(F.col("alert_status"), max_score).alias("status"),
    ).distinct()
    timeline = statuses.withColumn("state", F.struct("made_at", "status"))
    previous_status = F.col("previous.status")
    return order_series(timeline, ["made_at"], previous="state").rows.select(
        *statuses.columns,
        previous_status.alias("previous_status"),
        F.coalesce(previous_status != F.col("status"), F.lit(False)).alias("changed"),
    )


def build_health_cards(
    machines: DataFrame,
    forecast_log: DataFrame,
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each machine's health card and `extra_cols` from its latest forecast. Status is 'loading' if it has none."""
    max_score = peak_score("anomaly_scores")

    def channel_trend(channel: str) -> Column:
        return trend(
            first_step()[CHANNELS.index(channel)], last_step()[CHANNELS.index(channel)]
        )

    cards = forecast_log.filter(is_well_formed()).select(
        KEY,
        health_status(F.col("alert_status"), max_score).alias("status"),
        "made_at",
        *build_channel_columns(lambda index, _: last_step()[index], "_end"),
        channel_trend("motor_current").alias("current_trend"),
        channel_trend("temp_a").alias("temp_a_trend"),
        max_score.alias("max_score"),
        *named(extra_cols or {}),
    )
    return machines.join(get_latest_rows(cards, 1, ["made_at"]), KEY, "left").fillna(
        {"status": "loading"}
    )
