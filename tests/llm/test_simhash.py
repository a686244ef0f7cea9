"""Tests for SimHash near-duplicate grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millwright.llm import reports
from millwright.llm.components import connected_components
from millwright.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpora import documents, generate_text, with_extra_columns


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def test_sample_groups_match_reference(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: compute_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in compute_expected_components(fingerprints).items()
    ]
    assert sorted(
        map(tuple, reports.near_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_texts_and_large_groups(spark, either_plan):
    base_text = generate_text(400, 0)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One",
        5: "oNE",
        6: "É a",
        7: "é a",
        8: "a\tb  c",
        9: generate_text(200_000, 1),
    }
    texts |= {
        doc_id: base_text if doc_id % 2 else f"{base_text} {generate_text(4, doc_id)}"
        for doc_id in range(10, 90)
    }
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in texts.items()}
    rows = group_near_duplicates(
        documents(spark, [*texts.items(), (4, "One"), (None, base_text)])
    ).collect()
    assert len(rows) == len(texts) + 2
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints | {
        None: fingerprints[11]
    }
    assert {
        row.doc_id: row.component_id for row in rows
    } == compute_expected_components(fingerprints) | {None: None}


@pytest.mark.parametrize(
    ("ring", "tile_rows"),
    [
        (SegmentRing(), 10**5),
        (SegmentRing(), 60),
        (SegmentRing(3, 1), 10**5),
        (SegmentRing(6, 2), 10**5),
        (SegmentRing(0, 1), 50),
    ],
)
def test_spanning_edges_preserve_connectivity_in_dense_clusters(spark, ring, tile_rows):
    rng = random.Random(tile_rows)
    centres = [rng.getrandbits(64) for _ in range(150)]
    clustered_fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for centre in [*centres * 3, *centres[:1] * 1200]
    }
    clustered_fingerprints |= {centres[1] ^ rng.getrandbits(28) for _ in range(700)}
    inverted_pairs = {
        centre ^ mask
        for centre in centres
        for mask in (2**64 - 1, ~sum(1 << bit for bit in rng.sample(range(64), 4)))
    }
    fingerprints = dict(
        enumerate(clustered_fingerprints | {value % 2**64 for value in inverted_pairs})
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges = find_spanning_edges(
        spark.createDataFrame(signed_rows, "node long, fingerprint long"),
        ring,
        tile_rows,
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, ring.max_distance)


@pytest.mark.parametrize(
    "ring", [SegmentRing(), SegmentRing(3, 1), SegmentRing(4, 4), SegmentRing(5, 2)]
)
def test_at_least_one_table_mask_excludes_all_differing_segments(ring):
    for differing_segments in combinations(ring.segments_from(0), ring.max_distance):
        assert any(not mask & sum(differing_segments) for _, mask in ring.tables())


def test_connected_components_handles_long_path_star_and_self_loop(spark, either_plan):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
        (7, 3),
        (7, 3),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_keeps_one_document_per_group(spark):
    rows = [
        (5, generate_text(900, 0)),
        (3, generate_text(900, 0) + " more"),
        (9, generate_text(900, 0)),
        (8, generate_text(900, 1)),
        (None, "x"),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "fingerprint", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {(row.doc_id, row.fingerprint) for row in deduplicated_df.collect()} == {
        (doc_id, "fingerprint") for doc_id in (3, 8, None)
    }


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
