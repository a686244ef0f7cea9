"""Tests for license scanning on synthetic texts containing verbatim and deliberately edited notices."""

import random
import re

import pytest

from millwright.llm import reports
from millwright.llm.license_texts import LICENSE_GRANTS, LICENSE_TEMPLATES
from millwright.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpora import (
    documents,
    generate_text,
    uses_python_worker,
    with_extra_columns,
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def extract_shingles(text: str) -> set[tuple[str, ...]]:
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def test_sample_licenses_match_verbatim_template_search(
    spark, sample_dir, sample_texts
):
    report_df = reports.declared_licenses(spark, sample_dir)
    expected = {}
    for doc_id, text in sample_texts.items():
        normalized_text = f" {' '.join(tokenize_words(text))} "
        license_ids = {
            name
            for name, template in LICENSE_TEMPLATES
            if f" {' '.join(tokenize_words(template))} " in normalized_text
        }
        expected[doc_id] = ",".join(sorted(license_ids))
    assert {row.doc_id: row.license_ids for row in report_df.collect()} == expected
    assert len(set(expected.values())) > 4 and not uses_python_worker(report_df)


def test_each_template_matches_at_any_offset_and_outranks_similar_templates(
    spark, either_plan
):
    cases = [
        (name, template, offset)
        for name, template in LICENSE_TEMPLATES
        for offset in (0, 1, 2, 31)
    ]
    texts = [
        f"{generate_text(offset, 0)} {template.upper()}. {generate_text(offset % 2, 1)}"
        for _, template, offset in cases
    ]
    matches_by_doc = dict(
        scan_licenses(documents(spark, enumerate(texts)))
        .select("doc_id", "licenses")
        .collect()
    )
    for doc_id, (name, template, offset) in enumerate(cases):
        assert [tuple(match) for match in matches_by_doc[doc_id]] == [
            (offset, offset + len(tokenize_words(template)), name, 1.0)
        ]


def test_edited_notices_match_only_when_containment_meets_threshold(spark):
    rng, (name, template), texts = random.Random(0), LICENSE_GRANTS[0], []
    for seed in range(300):
        words = tokenize_words(template)
        for _ in range(rng.randint(1, 6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 2)
        texts.append(
            f"{generate_text(seed, seed)} {' '.join(words)} {generate_text(20, -seed)}"
        )
    containments = [
        len(extract_shingles(text) & extract_shingles(template))
        / len(extract_shingles(template))
        for text in texts
    ]
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), [(name, template)])
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.containment for match in row.licenses] for row in rows] == [
        [x] if x >= 0.8 else [] for x in containments
    ]
    assert 30 < sum(containment < 0.8 for containment in containments) < 270


@pytest.mark.parametrize(
    "settings",
    [ScanSettings(), ScanSettings(min_containment=0.6, window_shingles=6, stride=3)],
)
def test_lsh_band_count_meets_min_recall(settings):
    for n_shingles in range(1, 300):
        band_miss_prob = 1 - settings.worst_similarity(n_shingles) ** settings.band_rows
        assert (
            1 - band_miss_prob ** settings.bands_for(n_shingles) >= settings.min_recall
        )


def test_handles_edge_case_rows(spark):
    multi_notice_text = f"All rights reserved. {generate_text(100_000, 0)} Released under the MIT license; all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    scanned_df = scan_licenses(
        with_extra_columns(
            documents(spark, [*rows, (3, multi_notice_text)]),
            "licenses",
            "key",
            "template",
        )
    )
    match_starts = sorted(
        row[0]
        for row in scanned_df.filter("key = 'key'").select("licenses.start").collect()
    )
    assert match_starts == [[], [], [], [0], [0], [0, 100_003, 100_008]]


def test_finds_all_matches_in_text_of_repeated_notices(spark):
    text = (
        "Licensed under the GNU General Public License, version 3. All rights reserved.\n"
        * 10_000
    )
    (license_ids,) = (
        scan_licenses(documents(spark, [(1, text)])).select("licenses.license").first()
    )
    assert license_ids == ["GPL-3.0", "LicenseRef-All-Rights-Reserved"] * 10_000


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("short", "too short")])
