"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random

import pytest

from millwright.llm import reports
from millwright.llm.passages import find_repeats, remove_repeats
from tests.llm.corpora import (
    digest,
    documents,
    generate_text,
    find_contiguous_ranges,
    with_extra_columns,
)


def compute_expected_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, list[tuple[int, int]]]:
    seen, repeats = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_positions = set()
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(data[start : start + width])
        repeats[doc_id] = find_contiguous_ranges(duplicate_positions)
    return repeats


def collect_repeats(spark, texts, width, **options):
    repeats_df = find_repeats(documents(spark, texts.items()), width, **options)
    return {
        row.doc_id: [tuple(span) for span in row.repeats]
        for row in repeats_df.collect()
    }


def test_sample_deduplication_matches_reference(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, spans in compute_expected_repeats(sample_texts, 100).items():
        data = sample_texts[doc_id].encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        expected[doc_id] = (
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            digest(deduplicated),
        )
    assert {
        row[0]: row[1:]
        for row in reports.repeated_passages(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_texts_and_high_frequency_passage(spark, either_plan):
    passage = generate_text(60, 0)
    threshold_text = generate_text(30, 1)
    texts = {
        doc_id: f"{generate_text(20, doc_id)} {passage * (doc_id % 3 == 0)} é{doc_id}"
        for doc_id in range(10, 100)
    }
    texts |= {
        -5: None,
        -4: "",
        -3: "short",
        -2: "a" * 150_000,
        -1: "ab" * 200,
        0: "a" * 100,
        1: "\0" * 101,
    }
    texts |= {
        2: f"<{threshold_text[:99]}>",
        3: f"[{threshold_text[:99]}]",
        4: f"({threshold_text[:100]})",
        5: threshold_text[:100],
        6: generate_text(20_000, 2) * 2,
    }
    assert collect_repeats(
        spark, texts, 100, block_bytes=1500
    ) == compute_expected_repeats(texts, 100)


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(1, 10**6), (2, 50), (9, 10**6), (17, 200), (40, 10**6)]
)
def test_matches_reference_on_small_alphabet(spark, width, block_bytes):
    rng = random.Random(width)
    fragments = ["a", "b", "é", "ab" * 9, "bbaab" * 5]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(60)))
        for doc_id in rng.sample(range(999), 60)
    }
    assert collect_repeats(
        spark, texts, width, block_bytes=block_bytes
    ) == compute_expected_repeats(texts, width)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(40, 3)
    rows = find_repeats(
        documents(spark, [(None, text), (7, text), (7, text)])
    ).collect()
    assert sorted((row.doc_id or 0, len(row.repeats)) for row in rows) == [
        (0, 1),
        (7, 0),
        (7, 0),
    ]


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(30, 4)
    # The two-byte UTF-8 characters differ by only one byte, so the duplicate span starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"x ũ{passage}è y"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "repeats", "key", "spans")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, f"é{passage}é", "repeats"),
        (2, "x  y", "repeats"),
        (4, None, "repeats"),
        (5, "", "repeats"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
