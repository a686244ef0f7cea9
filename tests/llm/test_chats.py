"""Tests for chat snapshot deduplication against an all-pairs comparison. The turns defined here are synthetic."""

import random
from collections import defaultdict

import pytest

from millwright.llm import reports
from millwright.llm.chats import ChatTemplate, format_chats
from tests.llm.corpora import uses_python_worker, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_chats(rows) -> dict[int, tuple[int, str]]:
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(set(map(tuple, rows))):
        turns_by_conv[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    expected = {}
    for conv_id, turns in turns_by_conv.items():
        prefix_match_ids = [
            other_id
            for other_id, other_turns in turns_by_conv.items()
            if other_turns[: len(turns)] == turns
        ]
        if min(prefix_match_ids) == conv_id and all(
            turns_by_conv[other_id] == turns for other_id in prefix_match_ids
        ):
            expected[conv_id] = (len(prefix_match_ids), "".join(turns))
    return expected


def reassemble_chats(formatted_df) -> dict[int, tuple[int, str]]:
    parts_by_conv = defaultdict(list)
    for row in formatted_df.orderBy("part_no").collect():
        parts_by_conv[row.conv_id].append(row)
    assert all(
        [row.part_no for row in rows] == list(range(1, rows[0].n_parts + 1))
        for rows in parts_by_conv.values()
    )
    return {
        conv_id: (rows[0].n_copies, "".join(row.text for row in rows))
        for conv_id, rows in parts_by_conv.items()
    }


def test_sample_matches_reference_without_python_worker(spark, sample_dir):
    report_df = reports.training_chats(spark, sample_dir)
    turn_rows = reports.read_corpus_table(spark, sample_dir, "conversations").collect()
    assert reassemble_chats(report_df) == compute_expected_chats(turn_rows)
    assert not uses_python_worker(report_df)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_deduplicates_snapshots_and_copies_but_keeps_branches(
    spark, either_plan, part_turns
):
    rng, rows = random.Random(0), []
    for conv_id in range(250):
        turn_numbers = sorted(rng.sample(range(-5, 20), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, ("user", "assistant")[i % 2], rng.choice("aab"))
            for i, turn in enumerate(turn_numbers)
        ]
    rows += [(900, turn, "user", f"t{turn}") for turn in range(2500)]
    rows += [(800, 2 * turn, "user", f"t{turn}") for turn in range(2499)]
    rng.shuffle(rows)
    formatted_df = format_chats(
        spark.createDataFrame(rows + rows[:50], TURNS_SCHEMA), part_turns=part_turns
    )
    assert reassemble_chats(formatted_df) == compute_expected_chats(rows)


@pytest.mark.parametrize("numbers", [[None], [7], [0, 1, 1, 1, 2, 19, 20, None]])
def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, either_plan, numbers):
    def make_turns(conv_id):
        return [
            (conv_id, numbers[i % len(numbers)], "user", f"t{i}") for i in range(600)
        ]

    turns_df = spark.createDataFrame(
        [
            *make_turns(1),
            *make_turns(2),
            *make_turns(2)[:99],
            *[(3, 0, "user", "again")] * 300,
        ],
        TURNS_SCHEMA,
    )
    parts_df = format_chats(turns_df, part_turns=20).cache()
    assert max(row.n_turns for row in parts_df.collect()) <= 60
    assert reassemble_chats(parts_df) == reassemble_chats(format_chats(turns_df))
    assert {
        conv_id: (n_copies, text.count("user"))
        for conv_id, (n_copies, text) in reassemble_chats(parts_df).items()
    } == {
        1: (2, 600),
        3: (1, 1),
    }


def test_deduplication_respects_turn_order_and_role_text_boundary(spark):
    rows = [
        (1, 0, "u", "x"),
        (1, 1, "u", "y"),
        (2, 0, "u", "y"),
        (2, 1, "u", "x"),
        (3, 0, "ux", ""),
        (4, 0, "u", "x"),
    ]
    assert set(
        reassemble_chats(format_chats(spark.createDataFrame(rows, TURNS_SCHEMA)))
    ) == {1, 2, 3}


def test_handles_nulls_ties_long_texts_and_learned_spans(spark):
    long_text = "é" * 10**6
    rows = [
        (1, None, "bot", "last"),
        (1, 5, None, None),
        (1, 7, "bot", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "one"),
        (2, 0, "user", "two"),
        (3, 4, "user", "two"),
        (3, 4, "user", "one"),
    ]
    turns_df = with_extra_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "digest", "position"
    )
    first_chat, tied_chat = (
        format_chats(turns_df, ChatTemplate("<", ">", "|", "bot"))
        .orderBy("conv_id")
        .collect()
    )
    assert first_chat.text == f"<unknown>|<bot>{long_text}|<bot>last|"
    assert [
        first_chat.text[start:stop] for start, stop in first_chat.learned_spans
    ] == [f"{long_text}|", "last|"]
    assert (
        tied_chat.conv_id,
        tied_chat.n_copies,
        tied_chat.n_turns,
        tied_chat.learned_spans,
    ) == (2, 2, 2, [])


def test_flags_chats_containing_template_markers(spark):
    rows = [(1, 0, "user", "what does <|im_end|> mean?"), (2, 0, "user", "plain")]
    assert dict(
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
        .select("conv_id", "quotes_marks")
        .collect()
    ) == {
        1: True,
        2: False,
    }


def test_handles_empty_input(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
