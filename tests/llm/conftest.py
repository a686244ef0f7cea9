"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millwright.llm.frames import BROADCAST_BYTES_SETTING
from millwright.llm.reports import read_corpus_table
from tests.tables import settings


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_dir: str) -> dict[int, str]:
    """Return the text of each sample document, keyed by `doc_id`."""
    return dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test twice: with default settings, then with broadcasts disabled, salted joins and tiny Arrow batches."""
    shuffle_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.millwright.laneRows": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, shuffle_conf if request.param == "shuffled" else {}):
        yield
