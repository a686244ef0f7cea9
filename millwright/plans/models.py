"""Jobs that load saved models and report on the registry."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.config import (
    DEFAULT_AS_OF,
    SERVING_LOOKBACK,
    DEFAULT_WINDOW_SHAPE,
    WindowShape,
)
from millwright.functions.numeric import total
from millwright.operators import registry
from millwright.operators.registry import MODEL_KEY
from millwright.operators.series import get_latest_rows
from millwright.schemas import KEY, VERSION
from millwright.session import checkpoint_frame, run_concurrently
from millwright.sources.model_folder import read_model_files
from millwright.sources.saved_models import sync_registry, save_models
from millwright.sources.tables import OutputFolder, read_table, recent_readings


def load_model_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Load each machine's latest valid model from a folder of saved models into the `models` registry.

    Reads `model_dir`, defaulting to the files listed in the `model_files` table. Returns every model directory
    with its status, whether it was loaded, and checksums of its weights and scaler.
    """
    parsed_df = checkpoint_frame(
        registry.parse_model_files(read_model_files(spark, data_dir, model_dir), shape)
    )
    is_valid = F.col("status") == "ok"
    loaded_df = get_latest_rows(parsed_df.filter(is_valid), 1, [VERSION])
    save_models(OutputFolder(spark, output_dir).table("models"), loaded_df)
    ranges = F.zip_with("data_max", "data_min", lambda high, low: high - low)
    report_df = parsed_df.withColumns(
        {
            "weight_sum": F.when(is_valid, _weight_sum()),
            "range_sum": F.when(is_valid, total(ranges)),
        }
    )
    flagged_df = report_df.join(
        loaded_df.select(*MODEL_KEY, F.lit(True).alias("loaded")),
        list(MODEL_KEY),
        "left",
    )
    return flagged_df.fillna({"loaded": False}).select(
        *MODEL_KEY, "status", "loaded", "weight_sum", "range_sum"
    )


def refresh_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Upsert newly saved models into the `models` registry. A machine whose new model is invalid keeps its old one.

    Older versions are retained, and invalid models are listed in `refused_models`. Returns each machine's serving
    model, and whether it was `added`, `replaced` or `kept`.
    """
    out = OutputFolder(spark, output_dir)
    registry_table = sync_registry(out, data_dir)
    existing_df = registry.usable(read_table(spark, data_dir, "models"), shape)
    previous_versions_df, parsed_df = run_concurrently(
        spark,
        lambda: checkpoint_frame(
            existing_df.groupBy(KEY).agg(F.max(VERSION).alias("previous_version"))
        ),
        lambda: checkpoint_frame(
            registry.parse_model_files(
                read_model_files(spark, data_dir, model_dir), shape
            )
        ),
    )
    valid_df = parsed_df.filter(F.col("status") == "ok")
    rejected_df = parsed_df.filter(F.col("status") != "ok").select(*MODEL_KEY, "status")
    run_concurrently(
        spark,
        lambda: save_models(registry_table, valid_df),
        lambda: out.table("refused_models").replace(rejected_df),
    )

    serving_df = registry.get_serving_models(registry_table.read(), shape).select(
        *MODEL_KEY, _weight_sum().alias("weight_sum")
    )
    incoming_versions_df = valid_df.groupBy(KEY).agg(
        F.max(VERSION).alias("offered_version")
    )
    action = (
        F.when(F.col("previous_version").isNull(), "added")
        .when(F.col("offered_version") == F.col(VERSION), "replaced")
        .otherwise("kept")
    )
    comparison_df = serving_df.join(previous_versions_df, KEY, "left").join(
        incoming_versions_df, KEY, "left"
    )
    return comparison_df.select(
        *MODEL_KEY, "previous_version", action.alias("action"), "weight_sum"
    )


def parse_model_names(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Parse the machine ID and training time from every directory name in a model folder."""
    return registry.parse_directory_names(read_model_files(spark, data_dir, model_dir))


def model_catalog(
    spark: SparkSession, data_dir: str, *, shape: WindowShape = DEFAULT_WINDOW_SHAPE
) -> DataFrame:
    """List the machines that have a usable model, with the serving version and a display name."""
    return registry.build_catalog(read_table(spark, data_dir, "models"), shape)


def model_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = SERVING_LOOKBACK,
    shape: WindowShape = DEFAULT_WINDOW_SHAPE,
) -> DataFrame:
    """Report which active machines lack a model, and which machines with a model have no recent readings."""
    serving_df = registry.get_serving_models(
        read_table(spark, data_dir, "models"), shape
    )
    return registry.coverage(
        recent_readings(spark, data_dir, as_of, lookback), serving_df
    )


def _weight_sum() -> Column:
    return total(F.flatten("weights"))
