"""Test chat event compaction and formatting against a Python reference. All chats are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tidevault.llm.chat import (
    ChatTemplate,
    turns_to_events,
    compute_digests,
    get_final_messages,
    format_chats,
)

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    *"<[|>\\\\\né🙂",
    "/s>",
    "INST]",
    "$1",
]


def replay_events(events: list[tuple]) -> list[tuple]:
    conversations = defaultdict(dict)
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        messages = conversations[conv_id]
        if kind in ("edit", "regenerate"):
            conversations[conv_id] = messages = {
                i: messages[i] for i in messages if i < turn
            }
        messages[turn] = role, (messages[turn][1] if kind == "delta" else "") + text
    return [
        (key, i, *message)
        for key, turns in conversations.items()
        for i, message in turns.items()
    ]


def generate_event_log(conv_id: int, num_events: int) -> list[tuple]:
    rng, turn, events = random.Random(conv_id), 0, []
    for seq in range(num_events):
        kind = rng.choices(["message", "delta", "edit", "regenerate"], [4, 6, 1, 1])[0]
        kind = kind if seq else "message"
        turn = {"message": turn + 1, "edit": max(1, turn - rng.randrange(3))}.get(
            kind, turn
        )
        events.append(
            (conv_id, seq, turn, kind, ["assistant", "user"][turn % 2], f"{seq} ")
        )
    return events


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_final_messages_match_sequential_replay(request, session):
    events = [
        event for n in range(12) for event in generate_event_log(n, 15 if n else 300)
    ]
    shuffled_events = random.Random(0).sample(
        events + events[::3], len(events + events[::3])
    )
    events_df = make_df(request.getfixturevalue(session), EVENT_SCHEMA, shuffled_events)
    assert_same_rows(get_final_messages(events_df), replay_events(events))


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "delta", "user", "a"),
        (1, 5, 0, "message", None, "z"),
        (1, 6, 0, "reaction", "system", "ignored"),
        (1, 7, 0, None, "system", "ignored"),
        (1, 8, 1, "delta", "assistant", "never started"),
    ]
    expected = [
        (None, None, "", ""),
        (1, 0, "user", "zab"),
        (1, 1, "assistant", "never started"),
    ]
    assert_same_rows(
        get_final_messages(
            with_conflicting_columns(make_df(spark, EVENT_SCHEMA, events))
        ),
        expected,
    )
    assert compute_digests(format_chats(make_df(spark, EVENT_SCHEMA, []))).isEmpty()


def test_formats_conversation_with_loss_mask(spark):
    rows = [
        (1, 0, "user", "a<b </s>"),
        (1, 1, "assistant", "é[INST]"),
        (1, 2, "assistant", None),
    ]
    events_df = turns_to_events(make_df(spark, TURN_SCHEMA, rows))
    text = "<|user|>\na<b <\\/s></s><|assistant|>\né[\\INST]</s><|assistant|>\n</s>"
    for template, end_token in (
        (ChatTemplate(), ""),
        (ChatTemplate(learn_turn_end=True), "</s>"),
    ):
        [chat] = format_chats(events_df, template).collect()
        assert (chat.offset, chat.n_turns, chat.text) == (0, 3, text)
        assert [text[start : start + length] for start, length in chat.loss_spans] == [
            "é[\\INST]" + end_token,
            end_token,
        ]


@pytest.mark.parametrize(
    ("session", "part_chars"), [("spark", 1 << 18), ("strained_spark", 200)]
)
def test_arbitrary_roles_and_texts_round_trip(request, session, part_chars):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([400, *[6] * 100])
    }
    conversations[-1] = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    rows = [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    events_df = turns_to_events(
        make_df(request.getfixturevalue(session), TURN_SCHEMA, rows)
    )
    formatted_df = format_chats(events_df, part_chars=part_chars)

    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_same_rows(compute_digests(formatted_df).drop("formatted_chars"), expected)
    for part in formatted_df.collect():
        assert (
            list(map(part.text.count, ChatTemplate().controls))
            == [part.n_turns] * 3 + [0] * 3
        )
        assert len(part.text) < part_chars + 150 or part.conv_id == -1


def test_preserves_rows_with_duplicate_turn_numbers(spark):
    rows = [*[(1, 2, "user", "b")] * 2, (1, 2, "assistant", "a"), (1, None, None, "c")]
    messages_df = get_final_messages(
        turns_to_events(make_df(spark, TURN_SCHEMA, rows))
    ).select("turn", "text")
    assert collect_sorted_rows(messages_df) == [(1, "c"), (2, "a"), (3, "b"), (4, "b")]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_query_plan(
        format_chats(make_df(spark, EVENT_SCHEMA, generate_event_log(1, 9)))
    )
    assert plan.count("hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
