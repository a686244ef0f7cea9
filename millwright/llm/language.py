"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1, and each bit has a logistic classifier over hashed byte n-grams. A text is
assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010): each
bit's loss is weighted by its classifier's reliability for that language, so a few misclassified bits are tolerated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.batches import (
    add_columns,
    expand_ranges,
    flatten_bytes,
    value_lengths,
    sizes_to_offsets,
    run_start_mask,
    broadcast_value,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4

_BYTES_PER_CHUNK = 2**16
_EPOCHS, _BATCH_ROWS, _LEARNING_RATE = 4, 32, 0.3
# Use an exhaustive code for up to this many languages. Above that, pick the best of several random codes.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `codewords` and `reliability` have one row per language, `weights` one per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's weighted logistic loss against each codeword, given its classifier margins."""
        positive_weights, negative_weights = (
            self.reliability * (self.codewords == sign) for sign in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )


def make_codewords(n_languages: int) -> np.ndarray:
    """Generate codewords with large pairwise Hamming distances, where every bit splits the languages into two groups."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), math.ceil(8 * math.log2(n_languages))
    )
    candidate_codes = [
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(200)
    ]
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most `sample_rows` distinct, untruncated texts, split evenly over up to `MAX_LANGUAGES` languages.

    Sampling uses a hash of the text, so it does not depend on partitioning. Executors reduce each sampled text to at
    most 2 ** `FEATURE_BITS` feature counts, and only those are collected to the driver. Rows with a null label or no
    letters are ignored. A model trained on no rows predicts `UNDETERMINED` for every text.
    """
    df = labelled_df.select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
    )
    df = df.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53)
    label_counts = dict(
        df.groupBy("label").agg(F.approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(f"more than {min(MAX_LANGUAGES, sample_rows)} languages")
    languages = tuple(sorted(label_counts))
    quota = sample_rows // max(len(label_counts), 1)

    # Presample about twice the quota to limit the number of texts shuffled.
    sampling_rates = F.lit(
        [2 * (quota + 8) / label_counts[language] for language in languages]
    ).cast("array<double>")
    df = df.withColumn(
        "label",
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("label"))
        - 1,
    )
    presampled_df = df.filter(
        F.col("draw") < F.get(sampling_rates, F.col("label").cast("int"))
    ).distinct()
    sample_rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample_df = presampled_df.withColumn("place", sample_rank).filter(
        F.col("place") <= quota
    )
    features_df = add_columns(
        sample_df,
        ["text"],
        "features array<int>, amounts array<float>",
        lambda: _count_features,
    )
    return _fit(
        languages,
        features_df.drop("text")
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")]),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, `runner_up` and `ambiguous`, without a shuffle.

    Scores sum to 1 across languages, and a text is ambiguous if the top two differ by less than `min_lead`. The full
    text is the only input. A text that is null or has no letters is `und` with a score of 0 and is ambiguous. Ties go
    to the language that sorts first. Duplicate rows are preserved.
    """
    get_model = broadcast_value(docs.sparkSession, model)
    output_schema = (
        "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return add_columns(
        docs,
        [text_column],
        output_schema,
        lambda: partial(_predict, get_model(), min_lead),
    )


def _iter_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk of bytes, each byte's row index and the hashed features of the n-grams that start at it.

    ASCII letters are lowercased, and all other ASCII is treated as a space. An all-space n-gram maps to feature 0.
    """
    normalization_table = np.frombuffer(
        bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower(),
        np.uint8,
    )
    padding = b" " * (MAX_NGRAM_LENGTH - 1)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            b" ", texts.cast(pa.binary()).fill_null(b""), padding, b""
        )
    )
    for start in range(0, len(data) - len(padding), _BYTES_PER_CHUNK):
        chunk = (
            normalization_table[
                data[start : start + _BYTES_PER_CHUNK + len(padding)]
            ].astype(np.uint32)
            ^ 32
        )
        size = len(chunk) - len(padding)
        chunk_offsets = np.clip(offsets - start, 0, size)
        rows = np.repeat(np.arange(len(texts)), np.diff(chunk_offsets))
        in_text = np.arange(start, start + size) < offsets[rows + 1] - len(padding)
        ngram, features = np.zeros(size, np.uint32), []
        for i in range(MAX_NGRAM_LENGTH):
            ngram = ngram << 8 | chunk[i : i + size] * in_text
            features.append(
                ngram * np.uint32(0x9E3779B1 + 0x1000193A * i) >> 32 - FEATURE_BITS
            )
        yield rows, np.array(features, np.intp)


def _length_scale_factors(texts: pa.Array) -> np.ndarray:
    """Return factors that divide counts by the square root of text length, so margins grow sublinearly with length."""
    return 1 / np.sqrt(MAX_NGRAM_LENGTH * (value_lengths(texts) + 1))


def _count_features(texts: pa.Array) -> tuple[list, list]:
    feature_indices, feature_values = [], []
    for row, scale in enumerate(_length_scale_factors(texts)):
        chunks = _iter_ngram_features(texts[row : row + 1])
        counts = sum(
            np.bincount(features.ravel(), minlength=2**FEATURE_BITS)
            for _, features in chunks
        )
        feature_indices.append(np.flatnonzero(counts[1:]).astype(np.int32) + 1)
        feature_values.append((counts[feature_indices[-1]] * scale).astype(np.float32))
    return feature_indices, feature_values


def _fit(languages: tuple[str, ...], sample: pa.Table) -> LanguageModel:
    """Train all bit classifiers with AdaGrad. Reliability is measured on each text before it is first trained on."""
    codewords = make_codewords(len(languages))
    labels = sample["label"].to_numpy()
    feature_indices, feature_values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "amounts")
    )
    sizes = value_lengths(sample["features"].combine_chunks())
    starts = sizes_to_offsets(sizes)[:-1]
    weights, squared_gradient_sums = np.zeros(
        (2, codewords.shape[1], 2**FEATURE_BITS), np.float32
    )
    correct_counts = np.ones(codewords.shape)
    for epoch in range(_EPOCHS):
        for batch_start in range(0, len(labels), _BATCH_ROWS):
            batch = slice(batch_start, batch_start + _BATCH_ROWS)
            entries = expand_ranges(starts[batch], sizes[batch])
            active_features, columns = np.unique(
                feature_indices[entries], return_inverse=True
            )
            inputs = np.zeros((len(sizes[batch]), len(active_features)), np.float32)
            inputs[np.repeat(np.arange(len(inputs)), sizes[batch]), columns] = (
                feature_values[entries]
            )
            targets = codewords[labels[batch]]
            signed_margins = targets * (inputs @ weights[:, active_features].T)
            if epoch == 0:
                np.add.at(correct_counts, labels[batch], signed_margins > 0)
            gradient = (targets * np.exp(-np.logaddexp(0, signed_margins))).astype(
                np.float32
            ).T @ inputs
            squared_gradient_sums[:, active_features] += gradient**2
            weights[:, active_features] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_gradient_sums[:, active_features] + 1e-4)
            )
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def _predict(model: LanguageModel, min_lead: float, texts: pa.Array) -> list:
    margins = np.zeros((len(texts), len(model.weights)))
    weights_by_feature = np.ascontiguousarray(model.weights.T)
    for rows, features in _iter_ngram_features(texts):
        row_starts = np.flatnonzero(run_start_mask(rows))
        byte_margins = sum(
            weights_by_feature.take(indices, axis=0) for indices in features
        )
        margins[rows[row_starts]] += np.add.reduceat(
            byte_margins, row_starts, dtype=np.float64
        )
    losses = model.losses(margins * _length_scale_factors(texts)[:, None]) * len(
        model.weights
    )

    # Append two null placeholders for when there is no top prediction or runner-up.
    names = pa.array([*model.languages, None, None], pa.string())
    scores = np.zeros((len(texts), losses.shape[1] + 2))
    scores[:, :-2] = np.exp(
        -losses - np.logaddexp.reduce(-losses, axis=1, keepdims=True)
    )
    ranking = np.argsort(-scores, axis=1, kind="stable")[:, :2]
    ranking[
        ~pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    ] = (len(names) - 1)
    top_score, runner_up_score = np.take_along_axis(scores, ranking, axis=1).T
    prediction, runner_up = (names.take(indices) for indices in ranking.T)
    return [
        prediction.fill_null(UNDETERMINED),
        top_score,
        runner_up,
        top_score - runner_up_score < min_lead,
    ]
