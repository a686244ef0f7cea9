"""Tests for language identification accuracy on held-out texts."""

import random
from dataclasses import replace

import numpy as np
import pytest

from millwright.llm import reports
from millwright.llm.language import (
    identify_language,
    make_codewords,
    train_language_model,
)
from tests.llm.corpora import documents, with_extra_columns

LABELLED_SCHEMA = "text string, lang string"


def generate_synthetic_text(language_id: int, n_words: int, seed: int) -> str:
    """Generate text in a synthetic language. Each language has its own syllables, drawn from a shared alphabet."""
    syllable_rng = random.Random(language_id)
    word_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("aeioubcdfgklmnprstéñ", k=3)) for _ in range(25)
    ]
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_synthetic_text(seed % 9, 60, seed), f"l{seed % 9}")
        for seed in range(450)
    ]
    rows += [(None, "l0"), ("1234", "digits"), ("no label", None), *[rows[0]] * 300]
    return train_language_model(
        with_extra_columns(
            spark.createDataFrame(rows, LABELLED_SCHEMA), "label", "draw"
        ),
        sample_rows=360,
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = reports.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        reports.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == labels_df.count()
        and 0.25 < len(held_out_correct) / len(rows) < 0.42
    )
    assert np.mean(held_out_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 30, 200])
def test_codeword_hamming_distance_is_at_least_20_percent(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords[None]).mean(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= 0.2 and (abs(codewords.sum(axis=0)) < n_languages).all()


def test_error_correcting_code_tolerates_inverted_classifiers(spark, model):
    corrupted_model = replace(
        model,
        weights=model.weights
        * np.where(np.arange(len(model.weights)) < 2, -1, 1)[:, None],
    )
    docs_df = documents(
        spark,
        [
            (seed, generate_synthetic_text(seed % 9, 25, seed))
            for seed in range(1000, 1180)
        ],
    )
    assert model.languages == tuple(f"l{language_id}" for language_id in range(9))
    assert all(
        row.lang_pred == f"l{row.doc_id % 9}"
        for row in identify_language(docs_df, corrupted_model).collect()
    )


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = f"{generate_synthetic_text(1, 20_000, 0)} {generate_synthetic_text(2, 80_000, 0)}"
    texts = [
        None,
        "",
        "12 ?! ½",
        "q",
        generate_synthetic_text(3, 80, 0).title(),
        mixed_language_text,
    ]
    docs_df = with_extra_columns(
        documents(spark, [*enumerate(texts), (4, texts[4])]), "score"
    )
    rows = (
        identify_language(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred", "score", "ambiguous")
        .collect()
    )
    assert [tuple(row) for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert rows[3].lang_pred in model.languages and rows[3].ambiguous
    assert [(row.lang_pred, row.ambiguous) for row in rows[4:]] == [
        ("l3", False),
        ("l3", False),
        ("l2", False),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("only one", "xx")], ("xx", 1.0))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        identify_language(documents(spark, [(None, "some text")]), model).first()[2:4]
        == expected
    )
    assert identify_language(documents(spark, []), model).collect() == []
