"""Tests for chat formatting and auditing. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelwright.llm.chat import (
    EVENT_SCHEMA,
    turns_to_events,
    audit_chats,
    format_chats,
)
from funnelwright.llm.chat_template import ChatTemplate
from tests.compare import assert_rows_equal
from tests.datasets import make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [
    *TEMPLATE.control_strings,
    "<",
    "</",
    "s>",
    "|>",
    "&",
    "#",
    "&#60;",
    "60;",
    "\n",
    "é😀",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def log(spark, *events):
    """Build an event log for conversation 1 from `(message_id, kind, fields)` tuples, in reverse sequence order."""
    rows = [
        {
            "conv_id": 1,
            "sequence": sequence,
            "message_id": message_id,
            "kind": kind,
            **fields,
        }
        for sequence, (message_id, kind, fields) in enumerate(events)
    ]
    return make_dataframe(spark, EVENT_SCHEMA, rows[::-1])


def parse_transcript(formatted_df):
    return list(
        TEMPLATE.read(
            "".join(
                row.text
                for row in sorted(formatted_df.collect(), key=lambda row: row.part)
            )
        )
    )


def digests(spark, turns, **options):
    return audit_chats(
        format_chats(
            turns_to_events(make_dataframe(spark, TURNS_SCHEMA, turns)), **options
        )
    )


@given(st.lists(st.tuples(adversarial_texts, adversarial_texts), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join("".join(TEMPLATE.turn(role, text)) for role, text in turns)
    assert list(TEMPLATE.read(formatted)) == turns
    assert [formatted.count(text) for text in TEMPLATE.control_strings] == [
        len(turns)
    ] * 3 + [0] * 5


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(closing="\n\n")


def test_loss_mask_covers_only_assistant_text(spark):
    turns = [(1, 1, "assistant", "é😀</s>"), (1, 0, "user", "[INST]")]
    (row,) = format_chats(
        turns_to_events(make_dataframe(spark, TURNS_SCHEMA, turns))
    ).collect()
    assert (
        row.text
        == "<|role|>user<|text|>&#91;INST]</s><|role|>assistant<|text|>é😀&#60;/s></s>"
        and row.is_whole
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é😀&#60;/s>"]


@pytest.mark.parametrize("is_hot", [False, True])
def test_applies_deltas_edits_regenerations_and_deletions(spark, request, is_hot):
    if is_hot:
        request.getfixturevalue("hot_keys_everywhere")
    events_df = log(
        spark,
        (7, "message", {"turn": 0, "role": "user", "text": "What is 😀 2+3?"}),
        (3, "message", {"turn": 1, "role": "assistant", "attempt": 1}),
        (3, "delta", {"text": "It is ", "attempt": 1}),
        (7, "edit", {"text": "2+2", "start": 10, "end": 13}),
        (3, "regenerate", {"attempt": 2}),
        (3, "delta", {"text": "Four<", "attempt": 2}),
        (3, "delta", {"text": "five.", "attempt": 1}),
        (3, "delta", {"text": "/s>", "attempt": 2}),
        (3, "thumbs_up", {"text": "ignored"}),
        (3, None, {"text": "ignored"}),
        (4, "message", {"turn": 2, "role": "user", "text": "Oops"}),
        (4, "delete", {}),
        (4, "delta", {"text": "too late"}),
        (5, "message", {"turn": 3, "role": "user", "text": "Thx"}),
        (5, "edit", {"text": "Thanks"}),
        (5, "edit", {"text": "!", "start": 99, "end": -1}),
        (6, "delta", {"text": "never opened"}),
    )
    expected = [
        ("user", "What is 😀 2+2?"),
        ("assistant", "Four</s>"),
        ("user", "Thanks!"),
        ("", "never opened"),
    ]
    assert parse_transcript(format_chats(events_df.union(events_df))) == expected


def test_edge_case_rows_round_trip(spark):
    turns = [
        (i % 3, i // 2, role, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", None)
    ]
    turns += [(None, None, "assistant", "no ids")] * 2 + [
        (4, 0, "assistant", "long</s> " * 300_000),
        (4, 1, "a\n", ""),
    ]
    input_df = with_conflicting_columns(
        make_dataframe(spark, TURNS_SCHEMA, turns),
        "kind",
        "sequence",
        "start",
        "share",
        "part",
    )
    audit_df = audit_chats(format_chats(turns_to_events(input_df)))
    assert_rows_equal(audit_df.drop("formatted_chars"), brute_force.chat_digests(turns))


def test_skewed_conversation_is_split_across_tasks(spark, request):
    rng = random.Random(1)
    roles = ["user", "assistant"]
    turns = [
        (0, rng.choice([None, 5, turn]), rng.choice(roles), prose(rng, 4))
        for turn in range(300)
    ]
    turns += [turns[0]] * 100 + [
        (conv_id, turn, roles[turn], "hi")
        for conv_id in range(1, 50)
        for turn in (0, 1)
    ]
    single_task_rows = digests(spark, turns).collect()
    assert sorted(row[:-1] for row in single_task_rows) == sorted(
        brute_force.chat_digests(turns)
    )
    assert_rows_equal(digests(spark, turns, part_chars=200), single_task_rows)

    request.getfixturevalue("hot_keys_everywhere")
    assert (
        format_chats(turns_to_events(make_dataframe(spark, TURNS_SCHEMA, turns)))
        .where("conv_id = 0 AND NOT is_whole")
        .count()
        >= 8
    )
    assert_rows_equal(digests(spark, turns, part_chars=200), single_task_rows)


def test_empty_log_and_fully_deleted_conversation_return_no_rows(spark):
    assert digests(spark, []).collect() == []
    assert (
        format_chats(
            log(spark, (1, "message", {"text": "Hi"}), (1, "delete", {}))
        ).collect()
        == []
    )
