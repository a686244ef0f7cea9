"""Tests for the relational BPE codec, using tiktoken as the reference implementation."""

import os
import random
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import bpe, reports
from tests.llm.corpora import (
    digest,
    documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"]) / reports.RANK_FILE
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary) -> bpe.BpeCodec:
    return bpe.BpeCodec(vocabulary.tokens, vocabulary.merge_table(), vocabulary.pattern)


def build_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_round_trips_without_shuffle(
    spark, sample_dir, sample_texts, expected_ids
):
    report_df = reports.token_round_trip(spark, sample_dir)
    expected = {
        doc_id: (
            len(ids := expected_ids(text)),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in sample_texts.items()
    }
    assert {row[0]: row[1:] for row in report_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(report_df)


def test_edge_case_texts_round_trip(spark, vocabulary, expected_ids):
    long_word = "".join(random.Random(0).choices("etaoinshré中", k=50_000))
    texts = [
        None,
        "",
        " ",
        "it's  I'LL \n\n x\t",
        "<|endoftext|>",
        "\0\x1c\x85\u00a0\u2028 😀½",
        generate_text(90_000, 0),
    ]
    texts += [
        "a" * 200_001,
        " " * 999,
        long_word,
        long_word[:300],
        "=" * bpe.MAX_RECURSIVE_BYTES,
    ]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in [*texts, texts[3]]]),
        "token_ids",
        "decoded",
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text or ""),
            (row.text or "").encode(),
        )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n'stdl1a."), min_size=1, max_size=20))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_code_point_classification_matches_tiktoken():
    # These tokens merge a letter, digit or symbol with the next byte, so the token IDs expose the word boundaries.
    probe_tokens = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    probe_vocab = bpe.Vocabulary(
        (*(bytes([byte]) for byte in range(256)), *probe_tokens)
    )
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"\na{char}\n1{char}\n!{char}" for char in batch)
        for batch in batched(characters, 16)
    ]
    ids = bpe.BpeCodec(
        probe_vocab.tokens, probe_vocab.merge_table(), probe_vocab.pattern
    ).encode(pa.array(texts))
    tiktoken_encode = build_tiktoken_encoder(probe_vocab)
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != tiktoken_encode(text)
    ] == []


def test_merges_follow_rank_order_when_token_ranks_before_its_parts():
    rng = random.Random(1)
    multibyte_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(90)}
    )
    shuffled_vocab = bpe.Vocabulary(
        (
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(multibyte_tokens, len(multibyte_tokens)),
        )
    )
    texts = [
        "".join(rng.choices("abc", k=size))
        for size in [*range(1, 60), *[5] * 200, 3000]
    ]
    ids = bpe.BpeCodec(
        shuffled_vocab.tokens, shuffled_vocab.merge_table(), shuffled_vocab.pattern
    ).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(build_tiktoken_encoder(shuffled_vocab), texts))


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None],), ([0, 10**6],), ([-1],), ([0],)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in bpe.decode(token_ids_df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == [b"", b"", None, None, None, vocabulary.tokens[0]]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary((b"a", b"b"))
