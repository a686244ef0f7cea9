"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using only Spark SQL functions.

Both sides hash every word k-gram and keep the minimum of each window of w consecutive hashes. Two texts that share
k + w - 1 consecutive words select the same hash at the same offset in that span, so a join on these fingerprints finds
every such span. Each hit is extended word by word in both directions, which also filters out hash collisions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import (
    ascii_lower,
    covered,
    fits_broadcast,
    apply_preserving_columns,
    broadcast_if_small,
    row_key,
    salted_join,
    map_sliding_windows,
    smallest,
    assign_span_groups,
)
from millwright.session import checkpoint_frame

# Words are delimited by ASCII control characters, whitespace and punctuation. A-Z are lowercased before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A fingerprint packs its position into these low bits and its hash above them, so `least` picks the leftmost minimum.
_POSITION_BITS = 29


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the word spans of each document that match a window of a benchmark item (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. `gram_words` only
    tunes the trade-off between fingerprint count and false candidates. The result has `doc_id`, `text_key` (a hash of
    id and text), `n_words`, `n_hit`, `spans` (the matched `[start, stop)` word ranges) and the sorted `item_ids`.

    Null or empty text has no words, in both documents and items. An item with a null id still matches but is omitted
    from `item_ids`. Rows with the same id and text, including nulls, produce one result row. Text is never truncated.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(window_words)))
    items = items.withColumn("gram", F.least("needed", F.lit(gram_words)))
    # Short items need shorter n-grams or a narrower winnowing window. This collects at most one row per n-gram size.
    width_by_ngram_size = dict(
        items.groupBy("gram").agg(F.min("needed") - F.col("gram") + 1).collect()
    )

    tokenized_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("text_key"),
        _words(F.col(text_column)).alias("words"),
    )
    fingerprints = F.concat(
        F.array(F.lit(None).cast("long")),
        *(
            _winnow(ngram_size, width)
            for ngram_size, width in width_by_ngram_size.items()
        ),
    )
    probes = _explode_fingerprints(
        tokenized_docs.withColumn("n_words", F.size("words").cast("long")),
        fingerprints,
        window_words,
    )
    hits = _join_fingerprints(
        probes, _build_benchmark_index(items, width_by_ngram_size, window_words)
    )
    return _aggregate_hits_by_document(_extend_matches(hits, window_words))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match and return the rest unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        contaminated = find_contamination(df, benchmark, window_words).filter(
            "n_hit > 0"
        )
        contaminated = broadcast_if_small(
            contaminated.select(F.col("doc_id").alias("leaking_id"), "text_key")
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (
            row_key("doc_id", "text") == F.col("text_key")
        )
        return df.join(contaminated, join_condition, "left_anti")

    return apply_preserving_columns(
        docs, {"doc_id": id_column, "text": text_column}, filter_uncontaminated
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _winnow(ngram_size: int, width: int) -> Column:
    """Compute the winnowing fingerprints of the `words` column."""
    hashes = map_sliding_windows(F.col("words"), ngram_size, F.xxhash64)
    packed_hashes = F.transform(
        hashes,
        lambda hash_value, position: F.shiftleft(hash_value, _POSITION_BITS) + position,
    )
    return F.array_distinct(map_sliding_windows(packed_hashes, width, smallest))


def _explode_fingerprints(
    df: DataFrame, fingerprints: Column, window_words: int
) -> DataFrame:
    """Return one row per fingerprint with its hash, its position and only the `words` within one window of it."""
    # Exploding a column uses codegen. Exploding the expression directly would copy all words into every row.
    exploded = df.withColumn("mark", fingerprints).withColumn(
        "mark", F.explode_outer("mark")
    )
    position = F.col("mark").bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    n_before = F.least(position, F.lit(window_words - 1))
    return exploded.select(
        *df.drop("words").columns,
        F.shiftright("mark", _POSITION_BITS).alias("hash"),
        position.alias("at"),
        F.slice("words", position - n_before + 1, n_before).alias("before"),
        F.slice("words", position + 1, F.lit(window_words)).alias("onward"),
    )


def _build_benchmark_index(
    items: DataFrame, width_by_ngram_size: Mapping[int, int], window_words: int
) -> DataFrame:
    """Build an index of the benchmark items' fingerprints and their surrounding words."""
    fingerprints = F.lit(None).cast("array<long>")
    for ngram_size, width in width_by_ngram_size.items():
        fingerprints = F.when(
            F.col("gram") == ngram_size, _winnow(ngram_size, width)
        ).otherwise(fingerprints)
    entries = _explode_fingerprints(items, fingerprints, window_words).drop(
        "gram", "at"
    )
    return checkpoint_frame(
        entries.distinct().withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        )
    )


def _join_fingerprints(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join probes to the index on `hash`, keeping each document's null-hash sentinel row so it is still reported."""

    def broadcast_join(lookup_df: DataFrame) -> DataFrame:
        broadcast_df = F.broadcast(lookup_df.withColumn("known", F.lit(True)))
        return (
            probes.join(broadcast_df, "hash", "left")
            .filter("hash IS NULL OR known")
            .drop("known")
        )

    if fits_broadcast(index):
        return broadcast_join(index)
    # The hashes alone are a tenth of the index size. If they can be broadcast, prefilter so only hits are shuffled.
    if fits_broadcast(hashes := index.select("hash").distinct()):
        probes = checkpoint_frame(broadcast_join(hashes))
    probe_counts = probes.groupBy("hash").agg(F.count("*").alias("n_rows"))
    hits = salted_join(
        probes, index.join(probe_counts, "hash"), "hash", F.col("text_key")
    )
    return hits.unionByName(probes.filter("hash IS NULL"), allowMissingColumns=True)


def _extend_matches(hits: DataFrame, window_words: int) -> DataFrame:
    """Extend each hit to the word span shared by the document and item, and drop spans shorter than a window."""
    start = F.col("at") - _count_leading_matches(
        "before", "item_before", range(-1, -window_words - 1, -1)
    )
    stop = F.col("at") + _count_leading_matches(
        "onward", "item_onward", range(1, window_words + 1)
    )
    confirmed = hits.withColumns({"start": start, "stop": stop}).filter(
        "hash IS NULL OR stop - start >= needed"
    )
    return confirmed.select("doc_id", "text_key", "n_words", "item_id", "start", "stop")


def _count_leading_matches(left: str, right: str, indices: range) -> Column:
    """Count the equal elements of two arrays at `indices`, stopping at the first mismatch or the end of an array."""
    comparisons = (
        F.try_element_at(left, F.lit(idx)) == F.try_element_at(right, F.lit(idx))
        for idx in indices
    )
    return F.coalesce(
        *(
            F.when(~is_equal.eqNullSafe(True), count)
            for count, is_equal in enumerate(comparisons)
        ),
        F.lit(len(indices)),
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    doc_key = ["doc_id", "text_key", "n_words"]
    span = F.struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    span_groups = assign_span_groups(hits, doc_key).groupBy(*doc_key, "run")
    span_groups = span_groups.agg(
        F.when(F.count("start") > 0, span).alias("span"),
        F.collect_set("item_id").alias("item_ids"),
    )
    report = span_groups.groupBy(*doc_key).agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return report.select(
        *doc_key, covered(F.col("spans")).alias("n_hit"), "spans", "item_ids"
    )
