"""Reports that run each corpus operator on a full table in a data directory, using default settings.

Large outputs, such as token ids and cleaned texts, are reported as SHA-256 digests so that runs are easy to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import (
    bpe,
    chats,
    contamination,
    extraction,
    language,
    licenses,
    passages,
    quality,
    simhash,
    urls,
)
from millwright.llm.frames import covered

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL. URLs that match no rule are allowed."""
    stacked_rules = F.stack(
        F.lit(len(URL_RULES)), *(F.lit(value) for rule in URL_RULES for value in rule)
    )
    rules = spark.range(1).select(stacked_rules.alias("host", "path", "verdict"))
    verdicts = urls.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_array(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality of each document. `base_failed` flags those that fail either word-count rule."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.coalesce(
            F.col("reason").isin("too_short", "repeated_words"), F.lit(False)
        ).alias("base_failed"),
        "kept",
        "reason",
        "repeat_chars",
        "longest_repeat",
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with the position and containment score of each match."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.size("licenses").cast("long").alias("n_matches"),
        F.col("licenses").alias("matches"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all. `held_out` flags the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual vocabulary, then decode the token ids."""
    return with_tokens(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded bytes.

    `tokenizer_dir` must contain `RANK_FILE` and defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
    return bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_array(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 100-byte substrings, keeping first occurrences."""
    return passages.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        covered(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(passages.remove_byte_spans(F.col("text"), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def page_texts(
    spark: SparkSession, data_dir: str, labelled_pages: DataFrame
) -> DataFrame:
    """Extract the main text of each page, using a model trained on `labelled_pages` (`html`, `main_text`)."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extraction.extract_main_text(
        pages, extraction.train_extractor(labelled_pages)
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_kept_blocks",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _hash_array(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
