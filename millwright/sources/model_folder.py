"""Read a directory of saved models as a DataFrame with one row per file."""

from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.files import HadoopFileSystem
from millwright.sources.tables import read_table


def read_model_files(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Read the files under `model_dir`, or the equivalent `model_files` table if no directory is given.

    Only JSON files are opened. `file_text` is null for all other files and for those that are empty or not valid UTF-8.
    """
    if model_dir is None:
        return read_table(spark, data_dir, "model_files")
    uri_prefix = HadoopFileSystem(spark, model_dir).qualified(model_dir) + "/"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    # Spark skips empty files when scanning, but still lists them in `inputFiles()`.
    root_path = unquote(urlparse(quote(uri_prefix, safe=":/")).path)
    paths = [
        unquote(urlparse(uri).path).removeprefix(root_path)
        for uri in reader.load(model_dir).inputFiles()
    ]
    paths_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )
    contents_df = reader.load(model_dir, pathGlobFilter="*.json").select(
        F.substr("path", F.lit(len(uri_prefix) + 1)).alias("file_path"),
        F.col("modificationTime").alias("created_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
    )
    return paths_df.join(contents_df, "file_path", "left")
