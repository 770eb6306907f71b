"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from rateloom.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    summarize_formatted,
    extract_loss_text,
)
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import has_no_python_udfs, with_conflicting_columns

TEXT_FRAGMENTS = (
    "<turn>",
    "</turn>",
    "<text>",
    "<more>",
    "<",
    "&",
    "lt;",
    "amp;",
    "\\",
    "\n",
    "😀",
    "a",
)


def make_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 3, "assistant", "a < b & c"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "é😀"),
        (1, 1, "user", "</turn>"),
    ]
    chats = format_conversations(make_turns_df(spark, rows))
    (chat,) = chats.collect()
    assert chat.formatted == (
        "<turn>user<text>Hi<more>&lt;/turn></turn>\n<turn>assistant<text>é😀<more>a < b & c</turn>\n"
    )
    assert [
        chat.formatted[start : start + size] for start, size in chat.loss_spans
    ] == ["é😀", "a < b & c"]
    assert chat.n_blocks == 2
    assert has_no_python_udfs(chats)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<b.>", "<c>", "<turn>")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = (*TEXT_FRAGMENTS, *template.control_strings)
    conversations = {
        conv_id: [
            (
                rng.choice(
                    ["user", "assistant", "assistant", "", rng.choice(fragments)]
                ),
                "".join(rng.choices(fragments, k=rng.randint(0, 5))),
            )
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    parsed_df = format_conversations(make_turns_df(spark, rows[::-1]), template).select(
        "conv_id",
        parse_turns(col("formatted"), template),
        extract_loss_text(col("formatted"), col("loss_spans"), template),
    )
    assert collect_sorted_rows(parsed_df) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    ]


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    chats = format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    assert collect_sorted_rows(
        chats.select("conv_id", parse_turns(col("formatted")))
    ) == [
        (
            None,
            [
                ("assistant", long_text),
                ("", ""),
                *(("user", t) for t in ("a", "a", "b", "last")),
            ],
        )
    ]


def test_segments_long_conversation_without_data_loss(at_scale):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(205)]
    rows = [(None, 10 * n, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", "Hi")
    ]
    chats = format_conversations(make_turns_df(at_scale, rows), segment_turns=50)
    assert collect_sorted_rows(chats, "conv_id", "segment", "n_blocks") == [
        *((None, n, 50) for n in range(4)),
        (None, 4, 5),
        (2, 0, 1),
    ]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    assert [row[:5] for row in collect_sorted_rows(summarize_formatted(chats))] == [
        (None, 205, sha256(transcript), len(loss_text), sha256(loss_text)),
        (2, 1, sha256("user\nHi\n"), 0, sha256("")),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(role_end="\n")
