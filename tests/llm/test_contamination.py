"""Tests for winnowing-based contamination detection against a brute-force lookup of every n-gram."""

import random
import re
from collections import defaultdict

import pytest

from millwright.llm import reports
from millwright.llm.contamination import drop_contaminated, find_contamination
from millwright.llm.frames import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    digest,
    documents,
    generate_text,
    find_contiguous_ranges,
    uses_python_worker,
    with_extra_columns,
)
from tests.tables import settings


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def compute_expected_overlap(texts: dict, items: list, width: int = 10) -> dict:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    expected = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            find_contiguous_ranges(matched_positions),
            sorted(matched_ids - {None}),
        )
    return expected


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_overlap(spark, texts, items, *options):
    rows = find_contamination(
        documents(spark, texts), benchmark(spark, items), *options
    ).collect()
    assert len(rows) == len(set(texts))
    return {
        row.doc_id: (
            row.n_words,
            row.n_hit,
            [tuple(span) for span in row.spans],
            row.item_ids,
        )
        for row in rows
    }


def test_sample_matches_reference_without_python_worker(
    spark, sample_dir, sample_texts
):
    items = reports.read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            digest(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, _, ids) in compute_expected_overlap(
            sample_texts, items
        ).items()
    }
    report_df = reports.benchmark_overlap(spark, sample_dir)
    assert {row[0]: row[1:] for row in report_df.collect()} == expected
    assert any(row[-1] for row in expected.values()) and not uses_python_worker(
        report_df
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, either_plan):
    item_words = generate_text(25, 0).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:17])),
        (2, "Lone"),
        (3, "Été, Two!"),
    ]
    items += [(4, None), (5, "?!"), (None, "no id here"), (6, "a b c d e f g")]
    texts = {
        1: None,
        2: "",
        3: " ".join(item_words[3:12]),
        4: "-".join(item_words[3:13]).upper(),
        5: f"{generate_text(60_000, 1)} {' '.join(item_words)}",
        6: "LONE alone été two Été_two",
        7: "no id here",
        8: "a b c d e f x a b c d e f g",
        None: "lone",
    }
    texts |= {doc_id: " ".join(item_words) for doc_id in range(20, 40)}
    assert collect_overlap(
        spark, [*texts.items(), (6, texts[6])], items
    ) == compute_expected_overlap(texts, items)


@pytest.mark.parametrize(
    ("width", "gram", "shortest"), [(10, 5, 10), (10, 5, 3), (7, 2, 6), (4, 9, 1)]
)
def test_matches_reference_with_frequent_hash_ties(spark, width, gram, shortest):
    rng = random.Random(width)
    texts = {
        doc_id: generate_text(rng.randrange(90), doc_id, 2 + doc_id % 2)
        for doc_id in range(150)
    }
    items = [
        (item_id, generate_text(rng.randint(shortest, 22), -item_id - 500, 2))
        for item_id in range(12)
    ]
    assert collect_overlap(
        spark, list(texts.items()), items, width, gram
    ) == compute_expected_overlap(texts, items, width)


def test_handles_large_document_when_only_benchmark_hashes_fit_broadcast_limit(spark):
    items = [(item_id, generate_text(40, item_id)) for item_id in range(1, 20)]
    with settings(spark, {BROADCAST_BYTES_SETTING: 8000}):
        actual = collect_overlap(
            spark,
            [(1, f"{generate_text(10**6, 0)} {generate_text(12, 7)}"), (2, None)],
            items,
        )
    assert actual == {
        1: (10**6 + 12, 12, [(10**6, 10**6 + 12)], [7]),
        2: (0, 0, [], []),
    }


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, f"x {generate_text(10, 0)} y"),
        (1, generate_text(30, 1)),
        (None, generate_text(12, 0)),
        (None, None),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "text_key", "n_hit", "leaking_id"
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(0, generate_text(15, 0))]))
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == {rows[1], rows[3]}


def test_handles_empty_inputs(spark):
    assert collect_overlap(spark, [], [(1, "a b")]) == {}
    assert collect_overlap(spark, [(1, "a b")], []) == {1: (2, 0, [], [])}
