"""Align published forecasts with the readings around their origin timestamp.

A range join would compare every forecast of a machine with every one of its readings. Instead, both are unioned
and sorted by time, which gives each forecast the number of readings that precede it. They can then be joined on
small buckets of row positions.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.channels import (
    build_channel_columns,
    feature_name,
    explode_features,
)
from millwright.functions.clock import (
    to_micros,
    micros_between,
    period_no,
    build_time_range_filter,
)
from millwright.functions.columns import with_optimizer_barrier
from millwright.functions.grading import severity
from millwright.functions.numeric import finite, floor_div, mean, unscale
from millwright.operators.anomalies import severity_score
from millwright.operators.blocks import pack_blocks
from millwright.operators.forecasting import scale_channels
from millwright.operators.joins import join_dimension, can_broadcast, join_salted
from millwright.operators.published import FORECAST_KEY, channel_steps, join_scaler
from millwright.operators.registry import MODEL_KEY, scalers
from millwright.operators.scaling import scaler_bounds, zero_filled
from millwright.operators.series import SLICE_WIDTH, Series, order_series
from millwright.schemas import CHANNELS, KEY
from millwright.session import checkpoint_frame

# Row positions per join key. A forecast is replicated to each segment it overlaps and joined to all its readings.
_ROWS_PER_SEGMENT = 128


def align_origins(
    origins: DataFrame, readings: DataFrame, wanted: str | None = None
) -> tuple[DataFrame, Series]:
    """Index the readings, and add to each row of `origins` the `position` of the first reading after its `origin_ts`.

    `wanted` names a column of `origins` with the number of readings required from that position on. If it is set,
    the series may omit all other readings, and both results are derived from a single checkpointed sort.
    """
    origin_struct = F.struct(*(name for name in origins.columns if name != KEY))
    # Readings have a null `mark`, so they sort first on ties. Distinct hashes let rows with the same origin be split.
    markers = origins.select(
        KEY,
        F.col("origin_ts").alias("ts"),
        F.xxhash64(origin_struct).alias("mark"),
        origin_struct.alias("origin"),
    )
    timeline = readings.unionByName(checkpoint_frame(markers), allowMissingColumns=True)
    is_reading = F.col("mark").isNull()
    lookahead = F.col("origin")[wanted] if wanted else None
    series = order_series(
        timeline,
        ("ts", "mark", "sensor_type", "ingest_ts"),
        counted=is_reading,
        reach=lookahead,
    )
    if wanted:
        series = replace(series, rows=checkpoint_frame(series.rows))
    aligned_origins = series.rows.filter(~is_reading).select(
        KEY, "position", "origin.*"
    )
    return aligned_origins, replace(series, rows=series.rows.filter(is_reading))


def compute_forecast_deviations(
    forecasts: DataFrame, models: DataFrame, readings: DataFrame, context_length: int
) -> DataFrame:
    """Score each forecast channel's deviation from the mean of the context readings up to the forecast's origin.

    A stalled machine has many forecasts with the same origin, so origins are deduplicated before averaging.
    """
    origin_key = [*MODEL_KEY, "origin_ts"]
    forecasts = checkpoint_frame(
        forecasts.select(*origin_key, "made_at", "predictions")
    )
    origins = join_dimension(
        forecasts.select(*origin_key).distinct(),
        scalers(models),
        on=MODEL_KEY,
        spread_by=["origin_ts"],
    )
    context_means = checkpoint_frame(
        _compute_context_means(origins, readings, context_length).select(
            *origin_key, "means"
        )
    )

    channels = join_dimension(
        forecasts, context_means, on=origin_key, spread_by=["made_at"]
    ).select(
        *FORECAST_KEY,
        "predictions",
        F.posexplode("means").alias("channel_no", "context_mean"),
    )
    score = severity_score(channel_steps(F.col("channel_no")), F.col("context_mean"))
    scored = channels.select(
        *FORECAST_KEY, feature_name(), "context_mean", score.alias("severity_score")
    )
    return scored.withColumn("severity", severity(F.round("severity_score", 9)))


def prune_to_slices_before(
    origins: DataFrame, readings: DataFrame, count: int
) -> DataFrame:
    """Keep the time slices that may contain any of the last `count` readings up to an origin, regardless of age."""
    timestamps = readings.select(KEY, "ts").unionByName(
        origins.select(KEY, "origin_ts"), allowMissingColumns=True
    )
    slices = timestamps.groupBy(KEY, _time_slice_no(F.coalesce("ts", "origin_ts"))).agg(
        F.count("ts").alias("size"), F.count("origin_ts").alias("origins")
    )
    latest_first = Window.partitionBy(KEY).orderBy(F.desc("slice_no"))
    running_counts = slices.withColumn("from_here", F.sum("size").over(latest_first))
    count_at_next_origin = F.max(F.when(F.col("origins") > 0, F.col("from_here"))).over(
        latest_first
    )
    gap_counts = running_counts.withColumn(
        "between", F.col("from_here") - F.col("size") - count_at_next_origin
    )
    return _filter_to_slices(
        readings, gap_counts.filter((F.col("between") < count) & (F.col("size") > 0))
    )


def prune_to_slices_after(
    origins: DataFrame, readings: DataFrame, lookahead: timedelta
) -> DataFrame:
    """Keep at least the time slices of readings that start within `lookahead` of one of their machine's origins.

    The readings are not shuffled. If there are too many slices to broadcast, only a time range filter is applied.
    """
    end_ts = F.timestamp_micros(F.unix_micros("origin_ts") + to_micros(lookahead))
    ranges = origins.select(
        KEY,
        _time_slice_no(F.col("origin_ts")).alias("first"),
        _time_slice_no(end_ts).alias("last"),
    ).distinct()
    slices = ranges.select(
        KEY, F.explode(F.sequence("first", "last")).alias("slice_no")
    ).distinct()
    return _filter_to_slices(readings, slices, may_shuffle=False)


def _time_slice_no(time: Column) -> Column:
    return period_no(time, SLICE_WIDTH).alias("slice_no")


def _filter_to_slices(
    readings: DataFrame, slices: DataFrame, may_shuffle: bool = True
) -> DataFrame:
    """Filter readings to the given machines' time slices. Days with no matching slice are pruned at scan time."""
    slices = checkpoint_frame(slices.select(KEY, "slice_no"))
    width_micros = to_micros(SLICE_WIDTH)
    by_day = slices.groupBy(
        floor_div(F.col("slice_no"), timedelta(days=1) // SLICE_WIDTH)
    )
    ranges = [
        row[1:]
        for row in by_day.agg(
            F.min("slice_no") * width_micros, (F.max("slice_no") + 1) * width_micros - 1
        ).collect()
    ]
    pruned = readings.filter(build_time_range_filter("ts", ranges)).select(
        "*", _time_slice_no(F.col("ts"))
    )
    join_keys = [KEY, "slice_no"]
    if may_shuffle or can_broadcast(slices, join_keys, fact_bytes=32):
        return checkpoint_frame(
            join_dimension(pruned, slices, on=join_keys, fact_bytes=32).drop("slice_no")
        )
    return pruned.drop("slice_no")


def _compute_context_means(
    origins: DataFrame, readings: DataFrame, context_length: int
) -> DataFrame:
    aligned_origins, series = align_origins(
        origins, prune_to_slices_before(origins, readings, context_length)
    )
    blocks = pack_blocks(series, context_length, zero_filled)
    start = F.col("position") - context_length
    origins_with_block = aligned_origins.filter(start >= 0).withColumn(
        "block_no", blocks.block_of(start)
    )
    offset = (start - F.col("first_position")).cast("int")
    contexts = F.array(
        *(
            F.slice(F.col("values")[index], offset + 1, context_length)
            for index in range(len(CHANNELS))
        )
    )
    # Slice the contexts in a separate projection, otherwise each origin row would carry a copy of its entire block.
    with_contexts = blocks.join(origins_with_block).withColumn(
        "contexts", with_optimizer_barrier(contexts)
    )
    return with_contexts.withColumn(
        "means", F.transform(scale_channels(F.col("contexts")), mean)
    )


def compute_serving_errors(
    forecasts: DataFrame, models: DataFrame, readings: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Compute forecast errors in physical units per model version and feature.

    Step `s` is compared with the `s`-th reading after the forecast's origin. Readings more than `max_delay` after
    the origin belong to a different run and are excluded.
    """
    forecasts = checkpoint_frame(
        forecasts.select(*MODEL_KEY, "made_at", "origin_ts", "predictions")
    )
    with_scaler = join_scaler(forecasts, models, "inner").withColumn(
        "horizon", F.size("predictions")
    )
    aligned_forecasts, series = align_origins(
        with_scaler,
        prune_to_slices_after(forecasts, readings, max_delay),
        wanted="horizon",
    )
    pairs = _join_steps_to_actuals(
        aligned_forecasts, series.rows.select(KEY, "position", "ts", *CHANNELS)
    )

    def build_metrics(_: int, name: str) -> Column:
        error = F.col(f"{name}_predicted") - finite(name)
        return F.struct(
            F.count(error).alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    valid_pairs = pairs.filter(
        micros_between("origin_ts", "ts") <= to_micros(max_delay)
    )
    errors = valid_pairs.groupBy(*MODEL_KEY).agg(*build_channel_columns(build_metrics))
    by_feature = errors.select(
        *MODEL_KEY, explode_features(lambda _, name: {"errors": F.col(name)})
    )
    return by_feature.select(*MODEL_KEY, "feature", "errors.*").filter(
        F.col("pairs") > 0
    )


def _join_steps_to_actuals(
    aligned_forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Join each forecast step, in physical units, to the reading at its position.

    Forecasts are shuffled as whole rows rather than exploded by step.
    """
    position = F.col("position")
    start = F.col("start")
    horizon = F.col("horizon")
    segments = F.sequence(
        floor_div(start, _ROWS_PER_SEGMENT),
        floor_div(start + horizon - 1, _ROWS_PER_SEGMENT),
    )
    replicated = aligned_forecasts.withColumnRenamed("position", "start").withColumn(
        "stretch_no", F.explode(segments)
    )
    actuals = actuals.withColumn("stretch_no", floor_div(position, _ROWS_PER_SEGMENT))
    # Salt the join to handle skew: a stalled machine has many forecasts with the same origin, and so the same positions.
    joined = join_salted(replicated, actuals, "inner", [KEY, "stretch_no"], ["made_at"])
    step_prediction = F.get("predictions", (position - start).cast("int"))
    return joined.filter((position >= start) & (position < start + horizon)).select(
        "*",
        *build_channel_columns(
            lambda index, _: unscale(step_prediction[index], *scaler_bounds(index)),
            "_predicted",
        ),
    )
