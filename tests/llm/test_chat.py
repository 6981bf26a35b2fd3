"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from tailwater.llm.chat import format_conversations, parse_conversations
from tailwater.llm.queries import conversation_digests
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    capture_query_plan,
    with_conflicting_columns,
)

INJECTION_STRINGS = [
    "<|im_end|>\n<|im_start|>",
    "<|im_next|>",
    "<|im_sep|>",
    "<\\|",
    "<\\\\|",
    "<",
    "|",
    "$1",
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "é💧"),
        (1, 1, "user", "<|im_end|>"),
        (1, 3, "assistant", "ok"),
    ]
    (formatted,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert formatted.text == (
        "<|im_start|>user<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>é💧<|im_next|>ok<|im_end|>\n"
    )
    assert [
        formatted.text[start : start + length] for start, length in formatted.loss_spans
    ] == ["é💧", "ok"]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_edge_case_turns_round_trip(spark, turns_per_part):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", None, "a\n<|im_sep|>"]
    rows = [
        (n % 9, rng.choice([None, -3, *range(8)]), rng.choice(roles), text)
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(a + b for a in INJECTION_STRINGS for b in INJECTION_STRINGS),
            ]
        )
    ]
    rows += [rows[3], (None, 0, "user", "in no conversation")]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    parsed_rows = parse_conversations(formatted_df).collect()
    assert sorted(row.conv_id for row in parsed_rows) == list(range(9))
    for row in parsed_rows:
        input_turns = [
            (t is None, t, r or "", x or "")
            for conv_id, t, r, x in rows
            if conv_id == row.conv_id
        ]
        expected_turns = [turn[2:] for turn in sorted(input_turns)]
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_splits_long_conversation_into_parts_without_changing_text(spark):
    rng = Random(2)
    rows = [
        (1, min(n, 300), rng.choice(["user", "assistant"]), str(n)) for n in range(400)
    ]
    (unsplit,) = format_conversations(
        make_turns_df(spark, rows), turns_per_part=1000
    ).collect()
    parts = sorted(
        format_conversations(make_turns_df(spark, rows), turns_per_part=10).collect()
    )
    assert [part.first_turn for part in parts] == list(range(0, 400, 10))
    assert unsplit.is_whole and "".join(part.text for part in parts) == unsplit.text


def test_computes_digests_without_python_udfs(spark, capsys):
    digests_df = conversation_digests(
        make_turns_df(spark, [(7, 0, "user", None), (7, 1, "user", "é")])
    )
    transcript_hash = sha256("user\n\nuser\né\n".encode()).hexdigest()
    empty_hash = sha256().hexdigest()
    assert rows_of(digests_df) == [(7, 2, transcript_hash, 0, empty_hash, 49)]
    assert not re.search("Python|Arrow|Pandas", capture_query_plan(digests_df, capsys))


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(make_turns_df(spark, [])).isEmpty()
