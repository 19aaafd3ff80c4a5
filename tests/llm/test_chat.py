"""Tests for chat template formatting and parsing. All chat turns are synthetic."""

import random

from marketloom.llm.chat import (
    END,
    SEPARATOR,
    START,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from marketloom.llm.tables import SCHEMAS
from marketloom.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import physical_plan


def round_trip_chats(spark, rows, **options) -> list:
    turns_df = literal_table(spark, rows, SCHEMAS["conversations"]).selectExpr(
        "*", "1 AS part", "2 AS turns"
    )
    chats_df = format_chats(turns_df, **options).withColumns(
        {"turns": parse_turns(), "learned": extract_loss_texts()}
    )
    assert not any(
        keyword in physical_plan(chats_df) for keyword in ("Python", "Arrow")
    )
    return sorted(chats_df.collect(), key=lambda row: (row.conv_id or 0, row.part))


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Two 😀"),
        (1, 0, "user", "Count <|x"),
        (1, 1, "assistant", "One"),
        (1, 9, "user", ""),
    ]
    (chat,) = round_trip_chats(spark, rows)
    assert chat.formatted == (
        "<|im_start|>user\nCount <\\|x<|im_end|>\n"
        "<|im_start|>assistant\nOne<|im_sep|>Two 😀<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["One", "Two 😀"]


def test_injected_special_tokens_and_edge_case_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [START, END, SEPARATOR, "<", "|", "\\", "n", "\n", "assistant", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(600)),
    ]
    roles = rng.choices(["user", "assistant", None, f"a\n{END}<\\n"], k=len(texts))
    rows = [
        (index // 7 or None, index, role, text)
        for index, (role, text) in enumerate(zip(roles, texts))
    ]
    chats = round_trip_chats(spark, rows[::-1])
    assert [tuple(turn) for chat in chats for turn in chat.turns] == [
        (r or "", t or "") for r, t in zip(roles, texts)
    ]
    expected_loss_texts = [
        text or "" for role, text in zip(roles, texts) if role == "assistant"
    ]
    assert [text for chat in chats for text in chat.learned] == expected_loss_texts


def test_turn_order_with_ties_duplicates_and_null_index(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "y"),
        (1, 0, "b", "x"),
        (1, 0, "b", "x"),
        (1, 0, "a", "z"),
    ]
    assert [turn.text for turn in round_trip_chats(spark, rows)[0].turns] == [
        "z",
        "x",
        "x",
        "y",
        "last",
    ]


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [
        (None, turn // 400, "assistant", f"{turn:04d}") for turn in range(1_050)
    ] + [(2, 0, "user", "short")]
    *parts, short_chat = round_trip_chats(spark, rows, part_turns=100)
    assert [len(part.turns) for part in parts] == [100] * 10 + [50]
    assert [text for part in parts for text in part.learned] == [
        row[3] for row in rows[:-1]
    ]
    assert (short_chat.part, short_chat.learned) == (0, [])


def test_empty_input(spark):
    assert round_trip_chats(spark, []) == []
