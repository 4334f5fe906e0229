"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tastemesh.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TurnFormat,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tastemesh.llm.queries import conversation_digests
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

TURN_COLUMNS = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, TURN_COLUMNS),
        "piece",
        "segments",
        "valid",
        "conversation",
    )


def test_formats_example_conversation(spark):
    rows = [
        (1, 2, "assistant", "Say </s>"),
        (1, 0, "system", r"C:\dir"),
        (1, 1, "user", "Hi"),
    ]
    (actual,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert actual.text == r"<s>[SYSTEM]C:\dir[/SYSTEM][INST]Hi[/INST]Say <\/s></s>"
    assert [segment.text for segment in actual.segments if segment.loss] == [
        r"Say <\/s>"
    ]
    assert (actual.valid, actual.accepted_turns) == (True, 3)


def test_custom_template_can_include_end_marker_in_loss(spark):
    roles = {
        "user": TurnFormat("<user>", "</user>"),
        "assistant": TurnFormat("<bot>", "</bot>", True, True),
    }
    template = replace(INSTRUCTION_TEMPLATE, begin="", roles=roles)
    formatted_df = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "<bot>"), (1, 1, "assistant", "b")]),
        template,
    )
    actual = formatted_df.select(
        "text", extract_loss_text(F.col("segments"), template)
    ).first()
    assert tuple(actual) == (r"<user><\bot></user><bot>b</bot>", "b</bot>")


def test_arbitrary_text_and_roles_round_trip_with_markers_escaped(spark):
    rng = random.Random(10)
    fragments = [
        *INSTRUCTION_TEMPLATE.marks,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$0",
        "😀",
        " ",
    ]
    texts = [
        None,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(1198)),
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[TEXT]</s>"]
    rows = [
        (index // 4, index % 4, rng.choice(roles), text)
        for index, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rng.sample(rows, len(rows)))
    )
    parsed_cols = parse_turns(F.col("text")), extract_loss_text(F.col("segments"))
    actual = formatted_df.select("conv_id", "segments", *parsed_cols).collect()
    assert len(actual) == 300
    for conv_id, segments, turns, loss_text in actual:
        expected_turns = [
            (role or "", text or "")
            for _, _, role, text in rows[4 * conv_id : 4 * conv_id + 4]
        ]
        assert list(map(tuple, turns)) == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert not any(
            marker in text
            for text, loss in segments
            if loss
            for marker in INSTRUCTION_TEMPLATE.marks
        )


@pytest.mark.parametrize("turns_per_piece", [256, 2])
def test_role_state_machine_matches_regex_for_any_chunk_size(spark, turns_per_piece):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    expected = [
        (
            conv_id,
            bool(re.fullmatch("s?(ua)+", sequence)),
            re.match("s?(ua)*u?", sequence).end(),
        )
        for conv_id, sequence in enumerate(sequences)
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), turns_per_piece=turns_per_piece
    )
    assert (
        collect_sorted_rows(
            formatted_df.select("conv_id", "valid", "accepted_turns").distinct()
        )
        == expected
    )


def test_handles_null_ids_null_turns_and_ties(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    assert collect_sorted_rows(
        format_conversations(create_turns_df(spark, rows)),
        "conv_id",
        "piece",
        "text",
        "accepted_turns",
    ) == [
        (None, None, "z</s>", 1),
        (None, 0, "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]", 1),
    ]


def test_many_unnumbered_turns_are_chunked_by_position_and_hashed_in_order(spark):
    messages = [
        ("user", "first"),
        *(("assistant", f"{index:04d}") for index in range(3000)),
    ]
    rows = [
        (1, 0 if role == "user" else None, role, text)
        for role, text in random.Random(3).sample(messages, len(messages))
    ]
    turns_df = create_turns_df(spark, rows)
    chunk_sizes = [
        size
        for (size,) in collect_sorted_rows(
            format_conversations(turns_df), F.size(parse_turns(F.col("text")))
        )
    ]
    assert (sum(chunk_sizes), max(chunk_sizes)) == (3001, 256)
    turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1:])
    expected = (
        3001,
        *(sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)),
        2,
    )
    digests_df = conversation_digests(turns_df)
    assert collect_sorted_rows(
        digests_df, "n_turns", "turns_sha256", "loss_sha256", "accepted_turns"
    ) == [expected]


def test_handles_empty_input(spark):
    assert format_conversations(create_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize("begin", ["<<s>", "[INST]:", "\\s", "<"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="mark"):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
