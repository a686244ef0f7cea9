"""Per-machine channel statistics, mean imputation and min-max scaling."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.channels import (
    build_channel_array,
    build_channel_columns,
    explode_features,
)
from millwright.functions.numeric import (
    clip_unit,
    finite,
    is_finite,
    scale,
    value_range,
)
from millwright.operators.joins import join_dimension
from millwright.operators.measures import (
    Measure,
    Measures,
    count_of,
    aggregate_measures,
)
from millwright.schemas import CHANNELS, DELIVERY_COLUMNS, KEY, VERSION
from millwright.session import checkpoint_frame


@cache
def channel_measures() -> Measures:
    """Return the `<channel>_min`, `_max`, `_sum` and `_count` measures over finite values."""
    measures = {}
    for name in CHANNELS:
        value = finite(name)
        measures[f"{name}_min"] = Measure(F.min, value)
        measures[f"{name}_max"] = Measure(F.max, value)
        measures[f"{name}_sum"] = Measure(F.sum, value)
        measures[f"{name}_count"] = count_of(is_finite(name))
    return measures


@cache
def channel_mean(name: str) -> Column:
    """Compute a channel's mean from its measures, clamped to its range to guard against rounding error."""
    mean = F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_count"))
    return F.least(F.greatest(mean, F.col(f"{name}_min")), F.col(f"{name}_max"))


def by_own_range(name: str, missing: Column | None = None) -> Column:
    """Min-max scale a channel using its own measures, after replacing non-finite values with `missing`."""
    return scale(finite(name, missing), F.col(f"{name}_min"), F.col(f"{name}_max"))


def scaler_arrays() -> list[Column]:
    """Build the `data_min`, `data_max` and `data_mean` arrays from the measures, matching the model registry schema."""
    return [
        build_channel_array(lambda name: F.col(f"{name}_min")).alias("data_min"),
        build_channel_array(lambda name: F.col(f"{name}_max")).alias("data_max"),
        build_channel_array(channel_mean).alias("data_mean"),
    ]


def scaler_bounds(channel_index: Column | int) -> tuple[Column, Column]:
    """Return the `data_min` and `data_max` elements for one channel."""
    return F.col("data_min")[channel_index], F.col("data_max")[channel_index]


@cache
def zero_filled(name: str) -> Column:
    """Replace a channel's null and non-finite values with 0, as is done at serving time."""
    return finite(name, 0.0)


def fit_scalers(readings: DataFrame) -> DataFrame:
    """Compute the minimum and maximum finite value, with one row per machine and feature."""

    def build_scaler_columns(_: int, name: str) -> dict[str, Column]:
        data_min = F.col(f"{name}_min")
        data_max = F.col(f"{name}_max")
        return {
            "data_min": data_min,
            "data_max": data_max,
            "data_range": value_range(data_min, data_max),
            "value_count": F.col(f"{name}_count"),
        }

    return aggregate_measures(readings, [KEY], channel_measures()).select(
        KEY, explode_features(build_scaler_columns)
    )


def fill_with_means(readings: DataFrame) -> DataFrame:
    """Impute non-finite values with the machine's channel mean, and count the imputed values per row."""
    stats = aggregate_measures(readings, [KEY], channel_measures())
    means = checkpoint_frame(
        stats.select(
            KEY, *build_channel_columns(lambda _, name: channel_mean(name), "_mean")
        )
    )
    imputed_flags = [
        (finite(name).isNull() & F.col(f"{name}_mean").isNotNull()).cast("int")
        for name in CHANNELS
    ]
    return join_dimension(readings, means).select(
        *DELIVERY_COLUMNS,
        *build_channel_columns(lambda _, name: finite(name, F.col(f"{name}_mean"))),
        sum(imputed_flags).alias("imputed"),
    )


def to_model_inputs(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Scale each reading with its machine's model scaler, clip it to [0, 1] and count the clipped channels."""
    scalers = checkpoint_frame(models.select(KEY, VERSION, "data_min", "data_max"))
    scaled_df = join_dimension(readings, scalers).select(
        *DELIVERY_COLUMNS,
        VERSION,
        *build_channel_columns(
            lambda index, name: scale(zero_filled(name), *scaler_bounds(index))
        ),
    )
    clipped_count = sum((~F.col(name).between(0, 1)).cast("int") for name in CHANNELS)
    return scaled_df.select(
        *DELIVERY_COLUMNS,
        VERSION,
        *build_channel_columns(lambda _, name: clip_unit(F.col(name))),
        clipped_count.alias("clipped"),
    )
