"""Helpers for writing to the model registry table."""

from pyspark.sql import DataFrame

from millwright.operators.registry import MODEL_KEY, as_saved
from millwright.sources.outputs import OutputTable
from millwright.sources.tables import OutputFolder, read_table


def sync_registry(output_folder: OutputFolder, data_dir: str) -> OutputTable:
    """Copy missing model versions from the input `models` table into the output one, and return the output table."""
    table = output_folder.table("models")
    if not output_folder.is_folder(data_dir):
        table.insert_new(
            as_saved(read_table(output_folder.spark, data_dir, "models")), MODEL_KEY
        )
    return table


def save_models(table: OutputTable, models: DataFrame) -> None:
    """Upsert models into a registry. Its files are rewritten only if the contents of an existing version changed."""
    models = as_saved(models)
    table.upsert(
        (
            models.join(table.read(), models.columns, "left_anti")
            if table.exists()
            else models
        ),
        MODEL_KEY,
    )
