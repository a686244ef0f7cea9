"""Model registry operators: validate stored models, select serving versions and import models from files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.config import DEFAULT_WINDOW_SHAPE, WindowShape
from millwright.functions.clock import VERSION_PATTERN, version_time
from millwright.functions.numeric import is_finite_matrix, is_finite_vector
from millwright.functions.text import display_name, parse_json_as
from millwright.operators.series import get_latest_rows
from millwright.schemas import CHANNELS, KEY, MODEL_COLUMNS, VERSION

MODEL_KEY = (KEY, VERSION)

# A saved model is a directory of files, with its scaler in a sibling file.
_MODEL_DIR_PATTERN = rf"^model_([^/]+)_({VERSION_PATTERN})/"
_WEIGHTS_FILE_PATTERN = rf"{_MODEL_DIR_PATTERN}weights\.json\z"
_CONFIG_FILE_PATTERN = rf"{_MODEL_DIR_PATTERN}config\.json\z"
_SCALER_FILE_PATTERN = rf"^scaler_([^/]+)_({VERSION_PATTERN})\.json\z"


def has_scaler() -> Column:
    """Check that a model has a finite minimum and maximum for every channel."""
    return is_finite_vector("data_min", len(CHANNELS)) & is_finite_vector(
        "data_max", len(CHANNELS)
    )


def has_weights(shape: WindowShape = DEFAULT_WINDOW_SHAPE) -> Column:
    """Check that a model has one finite weight for every step and context position."""
    return is_finite_matrix("weights", shape.context_length, shape.horizon)


def matches_declared_shape() -> Column:
    """Check that a model's weights are finite and match its own `horizon` and `context_length`."""
    has_valid_size = (F.col("context_length") > 0) & (
        F.size("weights") == F.col("horizon")
    )
    return F.coalesce(
        has_valid_size & is_finite_matrix("weights", F.col("context_length")),
        F.lit(False),
    )


def as_saved(models: DataFrame) -> DataFrame:
    """Project models to the registry schema, deriving `context_length` and `horizon` from their weights."""
    context_length = F.size(F.get("weights", 0)).alias("context_length")
    return models.select(
        *MODEL_COLUMNS, context_length, F.size("weights").alias("horizon")
    )


def usable(models: DataFrame, shape: WindowShape = DEFAULT_WINDOW_SHAPE) -> DataFrame:
    """Filter to models with a valid scaler and valid weights."""
    return models.filter(has_scaler() & has_weights(shape))


def get_serving_models(
    models: DataFrame, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """Return the latest usable model for each machine, skipping any newer versions that are invalid."""
    return get_latest_rows(usable(models, shape), 1, [VERSION])


def scalers(models: DataFrame) -> DataFrame:
    """Return the scaler of every version that has a valid one, even if its weights are invalid."""
    return models.filter(has_scaler()).select(*MODEL_KEY, "data_min", "data_max")


def get_validity_intervals(
    models: DataFrame, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """Return usable models that were ever active, valid from `trained_at` until `retired_at` (null for the latest)."""
    newer_versions = (
        Window.partitionBy(KEY)
        .orderBy(F.desc(VERSION))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = usable(models, shape).withColumn(
        "retired_at", F.min("trained_at").over(newer_versions)
    )
    return intervals.filter(in_force(F.col("trained_at")))


def in_force(first: Column, last: Column | None = None) -> Column:
    """Check whether a `get_validity_intervals` row was active at `first`, or at any time from `first` to `last`."""
    not_retired = F.col("retired_at").isNull() | (first < F.col("retired_at"))
    return (F.col("trained_at") <= (first if last is None else last)) & not_retired


def build_catalog(
    models: DataFrame, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """List the machines that have a usable model, with their serving version and version counts."""
    validated = models.select(
        *MODEL_KEY, "trained_at", (has_scaler() & has_weights(shape)).alias("usable")
    )
    machines = validated.groupBy(KEY).agg(
        F.max(F.when(F.col("usable"), F.struct(VERSION, "trained_at"))).alias(
            "serving"
        ),
        F.count("*").alias("versions_stored"),
        F.count_if("usable").alias("versions_usable"),
    )
    machines_with_model = machines.filter(F.col("versions_usable") > 0)
    return machines_with_model.select(
        KEY,
        display_name(KEY).alias("display_name"),
        "serving.*",
        "versions_stored",
        "versions_usable",
        machines_with_model.agg(F.count("*")).scalar().alias("total_models"),
    )


def coverage(recent_readings: DataFrame, serving_models: DataFrame) -> DataFrame:
    """Classify machines as 'covered' (recent readings and a serving model), 'no_model' or 'idle' (no readings)."""
    reading_counts = recent_readings.groupBy(KEY).agg(
        F.count("*").alias("recent_readings")
    )
    status = F.when(F.col(VERSION).isNull(), "no_model").when(
        F.col("recent_readings").isNull(), "idle"
    )
    return reading_counts.join(serving_models.select(*MODEL_KEY), KEY, "full").select(
        KEY,
        status.otherwise("covered").alias("coverage"),
        F.coalesce("recent_readings", F.lit(0)).alias("recent_readings"),
        VERSION,
    )


def find_unserved_machines(
    recent_readings: DataFrame, serving_models: DataFrame, shape: WindowShape
) -> DataFrame:
    """Return the machines that have recent readings but cannot be forecast, with the `reason`."""
    has_insufficient_data = F.col("recent_readings").between(
        1, shape.context_length - 1
    )
    reason = F.when(F.col("coverage") == "no_model", "no_model").when(
        has_insufficient_data, "insufficient_data"
    )
    return (
        coverage(recent_readings, serving_models)
        .select(KEY, "recent_readings", reason.alias("reason"))
        .dropna(subset="reason")
    )


def get_serving_outcomes(
    last_seen: DataFrame,
    recent_readings: DataFrame,
    serving_models: DataFrame,
    shape: WindowShape,
) -> DataFrame:
    """Return a cycle's outcome for each machine that has a model or is in `last_seen`, given its lookback readings."""
    reading_counts = recent_readings.groupBy(KEY).agg(F.count("*").alias("points"))
    machines = (
        last_seen.join(reading_counts, KEY, "left")
        .join(serving_models.select(*MODEL_KEY), KEY, "full")
        .fillna({"points": 0})
    )
    outcome = (
        F.when(F.col("points") == 0, "idle")
        .when(F.col(VERSION).isNull(), "no_model")
        .when(F.col("points") < shape.context_length, "insufficient_data")
        .otherwise("served")
    )
    return machines.select(KEY, outcome.alias("outcome"), VERSION, "points", "last_ts")


def parse_model_files(
    files: DataFrame, shape: WindowShape | None = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """Parse each model directory and its scaler file into the registry schema.

    `status` is 'ok', or the first of 'no_scaler', 'bad_scaler' and 'bad_model' that applies. If a version is not a
    valid timestamp, `trained_at` falls back to the earliest file creation time. If `shape` is None, each model is
    validated against the shape declared in its config.
    """
    path = F.col("file_path")
    text = F.col("file_text")
    is_scaler = path.rlike(_SCALER_FILE_PATTERN)

    def extract_path_group(group: int) -> Column:
        scaler_match, model_match = (
            F.regexp_extract(path, pattern, group)
            for pattern in (_SCALER_FILE_PATTERN, _MODEL_DIR_PATTERN)
        )
        return F.when(is_scaler, scaler_match).otherwise(model_match)

    scaler = parse_json_as(
        text, "struct<data_min: array<double>, data_max: array<double>>"
    )
    config = parse_json_as(text, "struct<context_length: int, prediction_length: int>")
    parsed = files.filter(is_scaler | path.rlike(_MODEL_DIR_PATTERN)).select(
        extract_path_group(1).alias(KEY),
        extract_path_group(2).alias(VERSION),
        "created_at",
        is_scaler.alias("is_scaler"),
        F.when(is_scaler, scaler).alias("scaler"),
        F.when(
            path.rlike(_WEIGHTS_FILE_PATTERN),
            parse_json_as(text, "array<array<double>>"),
        ).alias("weights"),
        F.when(path.rlike(_CONFIG_FILE_PATTERN), config).alias("config"),
    )
    per_version = parsed.groupBy(*MODEL_KEY).agg(
        F.min("created_at").alias("created_at"),
        F.bool_or(~F.col("is_scaler")).alias("has_directory"),
        F.bool_or("is_scaler").alias("has_scaler_file"),
        F.first("scaler", ignorenulls=True).alias("scaler"),
        F.first("weights", ignorenulls=True).alias("weights"),
        F.max("config.context_length").alias("context_length"),
        F.max("config.prediction_length").alias("horizon"),
    )
    trained_at = F.coalesce(version_time(F.col(VERSION)), "created_at").alias(
        "trained_at"
    )
    models = per_version.filter("has_directory").select("*", trained_at, "scaler.*")
    status = (
        F.when(~F.col("has_scaler_file"), "no_scaler")
        .when(~has_scaler(), "bad_scaler")
        .when(~(has_weights(shape) if shape else matches_declared_shape()), "bad_model")
        .otherwise("ok")
    )
    return models.select(*MODEL_COLUMNS, status.alias("status"))


def parse_directory_names(files: DataFrame) -> DataFrame:
    """Parse the machine, version and training time from the name of every top-level `model_` directory."""
    path = F.col("file_path")
    directories = (
        files.filter(path.startswith("model_") & path.contains("/"))
        .groupBy(F.substring_index(path, "/", 1).alias("dir_name"))
        .agg(F.count("*").alias("file_count"))
    )
    suffix = F.substr("dir_name", F.lit(len("model_") + 1))
    version = F.when(
        F.regexp_count(suffix, F.lit("_")) >= 2, F.substring_index(suffix, "_", -2)
    )
    return directories.select(
        "dir_name",
        F.coalesce(
            F.left(suffix, F.length(suffix) - F.length(version) - 1), suffix
        ).alias(KEY),
        version.alias(VERSION),
        version_time(version).alias("trained_at"),
        "file_count",
    )
