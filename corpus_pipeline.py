"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes the session, the previous stage's output, and the data directory. Its result is written as Parquet
to the cluster's shared directory and read back, so that losing an executor never recomputes an earlier stage.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import contamination, passages, quality, reports, simhash
from millwright.session import get_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier, and recompute `n_chars`."""
    return passages.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return contamination.drop_contaminated(
        docs, reports.read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, and decode it again so that the round trip can be checked."""
    return reports.with_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, and return the last stage's materialized output."""
    staging_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    docs = reports.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}.parquet")
        docs = reports.read_corpus_table(spark, staging_dir, name)
    return docs
