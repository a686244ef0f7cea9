"""Tests for the repetition quality rules against brute-force word n-gram counts."""

import random
import re
from collections import Counter

from millwright.llm import reports
from millwright.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    find_contiguous_ranges,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_positions(words: list[str], width: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(find_repeated_positions(words, 5)),
    )


def test_sample_metrics_match_reference_and_clean_documents_pass(
    spark, sample_dir, sample_texts
):
    report_df = reports.repetition_quality(spark, sample_dir)
    rows = report_df.collect()
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: compute_expected_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert all(row.kept for row in rows if row.n_words >= 10 and not row.n_repeat_words)
    assert "Exchange" not in get_physical_plan(report_df)


def test_computes_spans_and_longest_repeat_for_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "é😀 ",
        "a\u00a0b\x1c ",
        "\n",
        "\t\v\f\r",
        "#|",
        "a b a b a c\n",
    ]
    texts = [
        None,
        "",
        " \n \n ",
        "a " * 6,
        *("".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)),
    ]
    for row in evaluate_quality(documents(spark, enumerate(texts))).collect():
        words = WORD_PATTERN.findall(row.text or "")
        repeated_positions = find_repeated_positions(words, 5)
        assert row[2:7] == compute_expected_metrics(row.text)
        assert [tuple(span) for span in row.repeats] == find_contiguous_ranges(
            repeated_positions
        )
        assert row.repeat_chars == sum(len(words[pos]) for pos in repeated_positions)
        assert not find_repeated_positions(words, max(row.longest_repeat + 1, 5))
        assert not repeated_positions or find_repeated_positions(
            words, row.longest_repeat
        )


def test_enforces_each_rule_threshold(spark):
    texts = [
        generate_text(9, 0),
        generate_text(10, 0),
        f"a b c d e {generate_text(40, 1)} a b c d e",
        f"a b c d e {generate_text(39, 1)} a b c d e",
        f"{'long' * 30} b c d e {generate_text(60, 1)} {'long' * 30} b c d e",
        f"{generate_text(200, 2)} {generate_text(2000, 3)} {generate_text(200, 2)}",
        f"{generate_text(201, 2)} {generate_text(2000, 3)} {generate_text(201, 2)}",
        "again " * 300_000,
    ]
    rows = (
        evaluate_quality(documents(spark, enumerate(texts)))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    expected_reasons = [
        "too_short",
        None,
        None,
        "repeated_words",
        "repeated_characters",
        None,
        "long_repeat",
        "repeated_words",
    ]
    assert [row.reason for row in rows] == expected_reasons
    assert rows[-1].longest_repeat == 299_999


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    docs_df = with_extra_columns(
        documents(spark, [(None, "a b c"), (None, "a b c"), (2, None)]),
        "kept",
        "N_Words",
    )
    filtered_df = drop_low_quality(docs_df, QualityRules(min_words=3))
    assert filtered_df.columns == docs_df.columns
    assert [tuple(row) for row in filtered_df.collect()] == [
        (None, "a b c", "kept", "N_Words", "odd.name")
    ] * 2
    assert evaluate_quality(docs_df).select("n_words", "kept").first() == (3, False)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
