"""License scanning with MinHash LSH and exact shingle containment, using only Spark SQL functions.

A license is a small part of a document, so whole-document similarity is uninformative. Instead, short overlapping
windows of the text are matched against all windows of the templates. A lightly edited copy keeps some run of shingles
intact, which gives a lower bound on the Jaccard similarity of its best window. That bound sets the number of bands.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.frames import (
    index_range,
    bind_once,
    lookup_join,
    broadcast_if_small,
    row_key,
    map_sliding_windows,
    smallest,
)
from millwright.llm.license_texts import LICENSE_TEMPLATES

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Templates are broadcast with about 20 band keys per word, and each is embedded in the query plan.
MAX_TEMPLATE_CHARS = 500_000


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and LSH parameters for license scanning.

    A text matches a template if one span of it contains at least `min_containment` of the template's shingles.

    Windows hold `window_shingles` shingles and start every `stride`. A band has `band_rows` MinHash values, and there
    are enough bands to retrieve any edited copy that still matches with a probability of at least `min_recall`.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    window_shingles: int = 4
    stride: int = 2
    band_rows: int = 2
    min_recall: float = 0.999

    def __post_init__(self) -> None:
        if not (
            1 <= self.stride <= self.window_shingles
            and self.shingle_words > 1
            and self.band_rows > 0
        ):
            raise ValueError(
                "windows must leave no gaps, shingles need two words, and bands a row"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.min_recall < 1):
            raise ValueError("containment and recall are shares between 0 and 1")

    def window_for(self, n_shingles: int) -> tuple[int, int]:
        """Return the text window size and stride for a template. A short template uses windows of its own size."""
        return (
            (self.window_shingles, self.stride)
            if n_shingles >= self.window_shingles
            else (n_shingles, 1)
        )

    def worst_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the best Jaccard similarity between windows of the template and any matching copy."""
        size, stride = self.window_for(n_shingles)
        min_intact = math.ceil(self.min_containment * n_shingles - 1e-9)
        # The cheapest edit that breaks a run is a word insertion, which changes every shingle that spans that point.
        longest_run = math.ceil(
            min_intact / ((n_shingles - min_intact) // (self.shingle_words - 1) + 1)
        )
        overlap = min(size, longest_run, (longest_run + size - stride + 1) // 2)
        return overlap / (2 * size - overlap)

    def bands_for(self, n_shingles: int) -> int:
        """Return the minimum number of bands that achieves `min_recall` at the worst-case similarity."""
        miss_probability = 1 - self.worst_similarity(n_shingles) ** self.band_rows
        return (
            math.ceil(math.log(1 - self.min_recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )


DEFAULT_SCAN_SETTINGS = ScanSettings()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    settings: ScanSettings = DEFAULT_SCAN_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `licenses`: the matches of (name, text) templates as `start`, `stop` (in words), `license`, `containment`.

    Case and punctuation are ignored. When matches overlap, as with two versions of a license, the one with the highest
    containment is reported. Ties go to the longer template, then the earlier one.

    Null and empty texts have no licenses, texts are never truncated, and duplicate rows are preserved. Ids are only
    used to distribute duplicate texts across tasks, so they may be null or non-unique.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "too much template text to broadcast; scan for the templates in several passes"
        )
    template_shingles = _build_template_shingles(docs.sparkSession, templates, settings)
    if not templates or not all(template_shingles):
        raise ValueError(
            f"there must be templates, each with at least {settings.shingle_words} words"
        )
    key = row_key(id_column, text_column)
    text = F.col(text_column)
    candidates_df = _find_lsh_candidates(
        docs.select(key.alias("key"), text.alias("text")), template_shingles, settings
    )
    joined_df = lookup_join(docs, [key], broadcast_if_small(candidates_df), "licenses")
    verified_matches = _verify_candidates(
        text,
        F.col("licenses"),
        [name for name, _ in templates],
        template_shingles,
        settings,
    )
    return joined_df.withColumn(
        "licenses",
        F.when(F.col("licenses").isNotNull(), verified_matches).otherwise(F.array()),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _build_shingles(words: Column, settings: ScanSettings) -> Column:
    return map_sliding_windows(
        words, settings.shingle_words, lambda *parts: F.concat_ws(" ", *parts)
    )


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[tuple[str, str]], settings: ScanSettings
) -> list:
    texts = F.lit([text for _, text in templates]).cast("array<string>")
    return (
        spark.range(1)
        .select(
            F.transform(texts, lambda text: _build_shingles(_words(text), settings))
        )
        .first()[0]
    )


def _find_lsh_candidates(
    texts_df: DataFrame,
    template_shingles: Sequence[Sequence[str]],
    settings: ScanSettings,
) -> DataFrame:
    """Return, per document key, the templates that share a band with one of its windows, and their estimated starts."""
    bands_by_window: dict[tuple[int, int], int] = {}
    for shingles in template_shingles:
        window = settings.window_for(len(shingles))
        bands_by_window[window] = max(
            bands_by_window.get(window, 0), settings.bands_for(len(shingles))
        )

    def build_window_config(size: int, stride: int, step: int) -> Column:
        return F.struct(
            F.lit(size).alias("size"),
            F.lit(step).alias("step"),
            F.lit(bands_by_window[size, stride]).alias("bands"),
        )

    shingle_hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle)).alias(
        "hashes"
    )
    templates_df = texts_df.sparkSession.range(1).select(
        F.posexplode(_shingles_literal(template_shingles)).alias("template", "shingles")
    )
    window_configs = F.array(
        *(
            build_window_config(*settings.window_for(len(shingles)), 1)
            for shingles in template_shingles
        )
    )
    index_df = _compute_band_keys(
        templates_df.select(
            "template", shingle_hashes, window_configs[F.col("template")].alias("plan")
        ),
        settings,
    )

    hashes_df = texts_df.select(
        "key", _build_shingles(_words(F.col("text")), settings).alias("shingles")
    ).select("key", shingle_hashes)
    hashes_df = hashes_df.withColumn(
        "plan",
        F.explode(
            F.array(
                *(
                    build_window_config(size, stride, stride)
                    for size, stride in bands_by_window
                )
            )
        ),
    )
    hits_df = _compute_band_keys(hashes_df, settings).join(
        F.broadcast(index_df.withColumnRenamed("at", "offset")), "band_key"
    )
    candidates_df = hits_df.select(
        "key", "template", (F.col("at") - F.col("offset")).alias("start")
    ).distinct()
    return candidates_df.groupBy("key").agg(
        F.collect_list(F.struct("template", "start"))
    )


def _compute_band_keys(df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return one row per band of each window of `hashes`. Exploding to rows allows codegen, unlike array lambdas."""
    size = F.col("plan.size")
    last_start = F.size("hashes") - F.col("plan.size")
    # The last window is shifted back to align with the end of the text.
    starts = F.sequence(
        F.lit(0), last_start + F.col("plan.step") - 1, F.col("plan.step")
    )
    windows_df = df.withColumn("at", F.explode(F.when(last_start >= 0, starts)))
    windows_df = windows_df.withColumn("at", F.least("at", last_start))
    window_hashes = {
        f"member{i}": F.get("hashes", F.col("at") + F.least(F.lit(i), size - 1))
        for i in range(settings.window_shingles)
    }
    bands_df = windows_df.withColumns(window_hashes).withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.col("plan.bands")))
    )
    seeds = {
        f"seed{row}": F.xxhash64("band", F.lit(row))
        for row in range(settings.band_rows)
    }
    minhashes = [
        smallest(
            *(F.xxhash64(F.col(name).bitwiseXOR(F.col(seed))) for name in window_hashes)
        )
        for seed in seeds
    ]
    band_keys_df = bands_df.withColumns(seeds).withColumn(
        "band_key", F.xxhash64(size, *minhashes)
    )
    return band_keys_df.drop("hashes", "plan", "band", *window_hashes, *seeds)


def _verify_candidates(
    text: Column,
    candidates: Column,
    license_names: Sequence[str],
    template_shingles: Sequence[Sequence[str]],
    settings: ScanSettings,
) -> Column:
    """Return non-overlapping matches for the candidates that reach `min_containment` near their estimated start."""

    def score_candidate(shingles: Column, candidate: Column) -> Column:
        template = _shingles_literal(
            [list(dict.fromkeys(shingle_list)) for shingle_list in template_shingles]
        )[candidate["template"]]
        template_length = F.lit(
            [len(shingle_list) for shingle_list in template_shingles]
        )[candidate["template"]]
        region_start = F.greatest(
            candidate["start"] - F.shiftright(template_length, 1), F.lit(0)
        )

        def build_match(region: Column, intersection: Column) -> Column:
            # The intersection is ordered by first occurrence in the region.
            bounds = [
                region_start
                + F.array_position(region, F.try_element_at(intersection, F.lit(index)))
                for index in (1, -1)
            ]
            return F.struct(
                (bounds[0] - 1).cast("int").alias("start"),
                (bounds[1] - 1 + settings.shingle_words).cast("int").alias("stop"),
                F.lit(list(license_names))[candidate["template"]].alias("license"),
                (F.size(intersection) / F.size(template)).alias("containment"),
                F.struct(template_length, -candidate["template"]).alias("precedence"),
            )

        return bind_once(
            F.slice(shingles, region_start + 1, 2 * template_length),
            lambda region: bind_once(
                F.array_intersect(region, template),
                lambda intersection: build_match(region, intersection),
            ),
        )

    def find_matches(shingles: Column) -> Column:
        scored = F.transform(
            candidates, lambda candidate: score_candidate(shingles, candidate)
        )
        return F.filter(
            scored, lambda match: match["containment"] >= settings.min_containment
        )

    max_template_length = max(map(len, template_shingles))
    return bind_once(
        bind_once(_build_shingles(_words(text), settings), find_matches),
        lambda matches: _suppress_overlapping_matches(matches, 2 * max_template_length),
    )


def _suppress_overlapping_matches(matches: Column, max_match_length: int) -> Column:
    """Iteratively drop matches that overlap a higher-priority neighbour. `max_match_length` is measured in shingles."""

    def get_priority(match: Column) -> Column:
        return F.struct(match["containment"], match["precedence"])

    def suppress_once(remaining: Column, _: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            previous_match = F.get(remaining, index - 1)
            next_match = F.get(remaining, index + 1)
            suppressed_by_previous = (previous_match["stop"] > match["start"]) & (
                get_priority(previous_match) >= get_priority(match)
            )
            suppressed_by_next = (next_match["start"] < match["stop"]) & (
                get_priority(next_match) > get_priority(match)
            )
            return ~(suppressed_by_previous | suppressed_by_next).eqNullSafe(True)

        return F.filter(remaining, should_keep)

    # Each iteration halves every chain of overlapping neighbours. A long match then needs one per match that it spans.
    iterations = index_range(F.least(F.size(matches), F.lit(max_match_length + 32)))
    return F.transform(
        F.aggregate(iterations, F.sort_array(matches), suppress_once),
        lambda match: match.dropFields("precedence"),
    )


def _shingles_literal(template_shingles: Sequence[Sequence[str]]) -> Column:
    """Encode lists of shingles as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(template_shingles)), "array<array<string>>")
