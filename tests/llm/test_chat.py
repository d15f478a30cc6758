"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from zonelake.llm.chat import (
    TokenBudget,
    ChatTemplate,
    format_conversations,
    parse_windows,
)
from zonelake.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations

ZERO_OVERHEAD_TEMPLATE = ChatTemplate(marker_tokens=0)


def collect_windows(turns_df, *format_args):
    template = format_args[1] if len(format_args) > 1 else ChatTemplate()
    windows_df = parse_windows(format_conversations(turns_df, *format_args), template)
    windows_df = windows_df.withColumn("all", template.parse(windows_df.text))
    windows_by_conv = defaultdict(list)
    for window in windows_df.sort("first_turn").collect():
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def assert_round_trip(conversations, windows_by_conv):
    assert set(windows_by_conv) == set(conversations)
    for conv_id, turns in conversations.items():
        assert [
            tuple(turn) for window in windows_by_conv[conv_id] for turn in window.turns
        ] == turns
        expected_loss_text = "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            "".join(window.loss_text for window in windows_by_conv[conv_id])
            == expected_loss_text
        )


def create_conversations_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, rows, CONVERSATIONS_SCHEMA)


def test_short_conversation_fits_in_one_window(spark):
    turns_df = create_conversations_df(
        spark, {1: [("user", "</s>[INST] hi"), ("assistant", "é\\")]}
    )
    assert format_conversations(turns_df).select("text", "loss_spans").collect() == [
        ("<|user|>\n<\\/s>[\\INST] hi</s><|assistant|>\né\\\\</s>", [(42, 45)])
    ]
    turn_end_loss_df = format_conversations(
        turns_df, template=ChatTemplate(loss_on_turn_end=True)
    )
    assert turn_end_loss_df.first().loss_spans == [(42, 49)]


def test_windows_match_hand_computed_values(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns = [(role, letter * 10) for role, letter in zip(roles, "sabcdef")]
    windows = collect_windows(
        create_conversations_df(spark, {1: turns}),
        TokenBudget(40, 10),
        ZERO_OVERHEAD_TEMPLATE,
        F.length("text"),
    )[1]
    assert ["".join(turn.text[0] for turn in w["all"]) for w in windows] == [
        "sabc",
        "scde",
        "sef",
    ]
    assert [w.loss_text for w in windows] == ["b" * 10, "d" * 10, "f" * 10]
    assert [(w.first_turn, w.n_context_turns, w.n_tokens) for w in windows] == [
        (0, 0, 40),
        (4, 2, 40),
        (6, 2, 30),
    ]


def test_window_invariants_hold_for_random_and_long_conversations(spark):
    rng = random.Random(9)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "\n",
        "<",
        "|",
        ">",
        "/s>",
        "a",
        " ",
        "😀",
        "$1",
    ]

    def generate_conversation(n_turns):
        roles = rng.choices(
            ["user", "assistant", "assistant", "system", "|>\n<|"], k=n_turns
        )
        lengths = rng.choices([0, 3, 9, 40], k=n_turns)
        return [
            (role, "".join(rng.choices(fragments, k=n)))
            for role, n in zip(roles, lengths)
        ]

    conversations = {
        conv_id: generate_conversation(rng.randint(1, 30)) for conv_id in range(150)
    }
    conversations[-1] = [("system", "rules"), *generate_conversation(3000)]
    budget = TokenBudget(tokens=120, history_tokens=40, history_turns=2)
    windows_by_conv = collect_windows(
        create_conversations_df(spark, conversations),
        budget,
        ChatTemplate(),
        F.length("text"),
    )
    assert_round_trip(conversations, windows_by_conv)

    for conv_id, turns in conversations.items():
        for window in windows_by_conv[conv_id]:
            system_turns = (
                turns[:1] if turns[0][0] == "system" and window.first_turn else []
            )
            context = list(map(tuple, window["all"][: window.n_context_turns]))
            history = context[len(system_turns) :]
            assert (
                context
                == system_turns
                + turns[window.first_turn - len(history) : window.first_turn]
            )
            assert len(history) <= 2 and sum(len(text) + 4 for _, text in history) <= 40
            assert window.n_tokens == sum(len(turn.text) + 4 for turn in window["all"])
            assert window.over_budget == (window.n_tokens > 120)
            assert not window.over_budget or (len(window.turns), history) == (1, [])


def test_handles_nulls_ties_duplicate_rows_long_texts_and_extra_columns(spark):
    rows = [
        *((None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, None, None),
        *[(1, 7, "assistant", "twice")] * 2,
    ]
    expected = {
        None: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        1: [("", ""), ("user", "tie"), *[("assistant", "twice")] * 2, ("user", "last")],
    }
    turns_df = with_conflicting_columns(table(spark, rows, CONVERSATIONS_SCHEMA))
    assert_round_trip(expected, collect_windows(turns_df))


def test_sample_round_trips_with_custom_template(spark, sample_dir):
    turns_df = read_conversations(spark, sample_dir)
    conversations = defaultdict(list)
    for row in turns_df.sort("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))
    template = ChatTemplate(
        "<start_of_turn>", "<end_of_role>", "<end_of_turn>", reserved=()
    )
    assert_round_trip(
        conversations, collect_windows(turns_df, TokenBudget(512, 128), template)
    )


def test_empty_input_and_invalid_config(spark):
    assert format_conversations(create_conversations_df(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="escaped"):
        ChatTemplate(turn_end="###")
    with pytest.raises(ValueError, match="room"):
        TokenBudget(100, 100)
