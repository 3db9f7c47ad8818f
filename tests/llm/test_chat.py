"""Tests for conversation snapshot deduplication and chat rendering. All conversations are synthetic."""

import random
from collections import Counter

from termtide.llm import queries
from termtide.llm.chat import ChatTemplate, format_chats
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_removes_duplicate_and_prefix_conversations_regardless_of_turn_numbering(spark):
    rng = random.Random(0)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "no")
    ]
    long_chat = tuple(rng.choices(messages, k=300))
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 4))) for _ in range(300)]
    chats += [
        long_chat[:299],
        long_chat,
        long_chat[:130],
        long_chat,
        long_chat[:200] + (("user", "other"),),
    ]
    rows = [
        (conv_id, conv_id - 50 + index * (1 + conv_id % 3 * 40), *message)
        for conv_id, chat in enumerate(chats)
        for index, message in enumerate(chat)
    ]
    rng.shuffle(rows)

    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (
            chats.index(chat),
            start // 128,
            len(chat[start : start + 128]),
            copies,
            render_chatml(chat[start : start + 128]),
        )
        for chat, copies in Counter(chats).items()
        if chat not in prefixes
        for start in range(0, len(chat), 128)
    ]
    result = format_chats(make_df(spark, rows, TURN_SCHEMA), turns_per_part=128)
    assert_same_rows(collect_rows(result.drop("loss_spans")), expected)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", "Hello"),
        (1, 0, "user", "Hello"),
        (1, None, "user", "Late"),
        (1, 1, None, None),
        (2, 5, "assistant", long_text),
        (3, 0, "us", "er:Hello"),
        (4, 0, "user", "a"),
        (4, 0, "user", "b"),
        (None, 0, "user", "Stray"),
    ]
    actual = dict(
        collect_rows(
            format_chats(
                with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA), "order")
            ),
            "conv_id",
            "text",
        )
    )
    assert actual.pop(4) in (
        render_chatml([("user", "a"), ("user", "b")]),
        render_chatml([("user", "b"), ("user", "a")]),
    )
    assert actual == {
        1: render_chatml([("user", "Hello"), ("unknown", ""), ("user", "Late")]),
        2: render_chatml([("assistant", long_text)]),
        3: render_chatml([("us", "er:Hello")]),
    }
    assert collect_rows(format_chats(make_df(spark, [], TURN_SCHEMA))) == []


def test_loss_spans_cover_assistant_turns(spark, corpus_dir, corpus_sql):
    result = queries.rendered_chats(spark, corpus_dir)
    rows = collect_rows(result, "conv_id", "text", "loss_spans")
    actual = [
        (conv_id, text[span["start"] : span["end"]])
        for conv_id, text, spans in rows
        for span in spans
    ]
    assistant_turns = corpus_sql(
        "SELECT conv_id, text FROM conversations WHERE role = 'assistant'"
    )
    assert_same_rows(
        actual,
        [
            (conv_id, text + ChatTemplate.end_of_turn)
            for conv_id, text in assistant_turns
        ],
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas")
    )
