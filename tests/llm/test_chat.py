"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest

from tallyward.llm import chat
from tallyward.operators.running import HOT_GROUP_ROWS
from tests.builders import values
from tests.comparison import get_query_plan
from tests.llm.corpus import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def build_conversations(spark, *role_sequences: str):
    rows = [
        (conv_id, turn, ROLES[role], "hi")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    return table(spark, rows[::-1], TURNS_SCHEMA)


def test_segment_loss_flags_follow_template(spark):
    turns_df = table(
        spark, [(1, 0, "user", "a<|im_end|>"), (1, 1, "assistant", "b\\")], TURNS_SCHEMA
    )
    rendered_df = chat.render_conversations(
        with_conflicting_columns(turns_df), chat.CHATML_TEMPLATE
    )
    [conversation] = rendered_df.collect()
    assert (
        conversation.formatted
        == "<|im_start|>user\na\\2<|im_end|>\n<|im_start|>assistant\nb\\0<|im_end|>\n"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "b\\0",
        "<|im_end|>\n",
    ]
    assert "Python" not in get_query_plan(rendered_df)


def test_flags_first_invalid_role_transition(spark):
    rendered_df = chat.render_conversations(
        build_conversations(spark, "suaua", "uau", "au", "uuaa", "uasua", "uat")
    )
    results = [
        row[1:] for row in values(rendered_df, "conv_id", "first_refused", "accepted")
    ]
    assert results == [
        (None, True),
        (None, False),
        (0, False),
        (1, False),
        (2, False),
        (2, False),
    ]


def test_template_supports_custom_roles(spark):
    transitions = {
        **chat.ALTERNATING_TURNS,
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }
    rendered_df = chat.render_conversations(
        build_conversations(spark, "uatta", "uta"),
        chat.ChatTemplate(transitions=transitions),
    )
    assert values(rendered_df, "conv_id", "accepted") == [(0, True), (1, False)]


@pytest.mark.parametrize(
    "template",
    [chat.HEADINGS_TEMPLATE, chat.CHATML_TEMPLATE],
    ids=["headings", "chatml"],
)
def test_round_trip_preserves_arbitrary_text_and_roles(spark, template):
    rng = random.Random(1)
    parts = [
        *template.role_controls,
        template.opening,
        template.closing,
        *"0123#<|:\n é",
        "</turn",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "### " * 300_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    rendered_df = chat.render_conversations(
        table(spark, rows, TURNS_SCHEMA), template
    ).orderBy("conv_id")
    parsed_df = rendered_df.select(
        chat.parse_turns("formatted", template),
        chat.extract_loss_text("segments", template),
    )
    suffix = template.closing * template.train_on_closing
    for turns, (parsed_turns, loss_text) in zip(
        conversations, parsed_df.collect(), strict=True
    ):
        assert list(map(tuple, parsed_turns)) == turns
        assert loss_text == "".join(
            text + suffix for role, text in turns if role == "assistant"
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    [conversation] = (
        chat.render_conversations(table(spark, rows, TURNS_SCHEMA))
        .withColumn("turns", chat.parse_turns("formatted"))
        .collect()
    )
    assert list(map(tuple, conversation.turns)) == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (conversation.conv_id, conversation.first_refused) == (None, 0)
    assert chat.render_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_large_conversation_is_validated_in_blocks(spark, setting):
    setting(HOT_GROUP_ROWS, 10)
    turns_df = chat.format_turns(
        build_conversations(spark, "ua" * 500 + "a" + "ua" * 500, "ua")
    )
    assert "_block" in get_query_plan(turns_df)
    assert values(turns_df.filter("NOT allowed"), "conv_id", "position") == [(0, 1000)]
    assert values(turns_df.filter("conv_id = 0"), "position") == list(range(2001))


@pytest.mark.parametrize(
    "flaw",
    [{"escape": "#"}, {"closing": "\n"}, {"closing": "--"}, {"reserved": ("1>",)}],
)
def test_rejects_template_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**flaw)
