"""Tests for chat event replay and formatting. All turns are synthetic."""

import random

import pytest

from cabtally.llm.chat import ChatTemplate, replay_events, format_chats
from tests.builders import collect_rows
from tests.llm.texts import table, with_conflicting_columns

EVENT_SCHEMA = "conv_id long, message_id int, seq int, action string, turn int, role string, text string"
ACTIONS = ["message", "regenerate", "delta", "edit", "delete"]


def make_conversation_log(spark, turns):
    """Build one conversation's log from complete messages given as (turn, role, text) tuples."""
    return table(
        spark, EVENT_SCHEMA, [(None, None, None, None, *turn) for turn in turns]
    )


def replayed(events):
    """Replay one message's events in order and return its final text, or None if deleted."""
    text, is_streaming = "", True
    for _, action, content in sorted(
        set(events), key=lambda e: (e[0], ACTIONS.index(e[1]), e[2])
    ):
        if action != "delta":
            text = None if action == "delete" else content
            is_streaming = action in ACTIONS[:2]
        elif is_streaming:
            text += content
    return text


def test_merges_deltas_edits_and_regenerations_into_final_turns(spark):
    log = [
        (1, 10, 1, "message", 0, "user", "Whats 2+2"),
        (1, 11, 2, "message", 1, "assistant", None),
        (1, 11, 3, "delta", 1, None, "Five"),
        (1, 10, 4, "edit", 0, None, "What is 2+2?"),
        (1, 11, 5, "regenerate", 1, None, "It"),
        (1, 11, 7, "delta", 1, None, " 4."),
        (1, 11, 6, "delta", 1, None, " is"),
        (1, 11, 6, "delta", 1, None, " is"),
        (1, 10, 8, "delta", 0, None, " stale"),
        (1, 12, 9, None, 2, "user", "oops"),
        (1, 12, 10, "delete", 2, None, None),
        (1, 11, 11, "typing", 1, None, "..."),
    ]
    ((text, spans),) = collect_rows(
        format_chats(table(spark, EVENT_SCHEMA, log)), "text", "loss_spans"
    )
    assert text == "<|user|>\nWhat is 2+2?</s>\n<|assistant|>\nIt is 4.</s>\n"
    assert [text[span["start"] : span["end"]] for span in spans] == ["It is 4."]


def test_random_log_matches_sequential_replay(spark, like_a_cluster):
    rng = random.Random(1)
    events_by_message = {
        message_id: [
            (
                rng.randrange(6),
                rng.choices(ACTIONS, [1, 1, 6, 1, 1])[0],
                rng.choice("abc"),
            )
            for _ in range(rng.randint(1, 9))
        ]
        for message_id in range(300)
    }
    log = [
        (m % 3, m, seq, action, m, "user", content)
        for m in events_by_message
        for seq, action, content in events_by_message[m]
    ]
    expected = {
        m: text
        for m in events_by_message
        if (text := replayed(events_by_message[m])) is not None
    }
    assert (
        dict(
            collect_rows(replay_events(table(spark, EVENT_SCHEMA, log)), "turn", "text")
        )
        == expected
    )


def test_arbitrary_text_and_roles_round_trip_in_bounded_parts(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [*template.controls, "\\", "<", "|", ">", "/s>", "\n", "😀", "a", "$0"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(500)
    ]
    log = make_conversation_log(spark, [(i, *turn) for i, turn in enumerate(turns)])
    parts = collect_rows(
        format_chats(log, turns_per_part=64).orderBy("part"), "text", "loss_spans"
    )
    full_text = "".join(text for text, _ in parts)

    assert len(parts) == 8 and list(template.parse(full_text)) == turns
    assert full_text.count("</s>") == len(turns) and "[INST]" not in full_text
    loss_span_texts = (
        text[span["start"] : span["end"]] for text, spans in parts for span in spans
    )
    training_targets = list(map(template.unescape, loss_span_texts))
    assert training_targets == [text for role, text in turns if role == "assistant"]


def test_orders_edge_case_rows_deterministically(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, "user", "last"),
        *[(0, "user", "b")] * 2,
        (0, None, None),
        (1, "tool", long_text),
    ]
    log = with_conflicting_columns(make_conversation_log(spark, rows))
    full_text = "".join(
        text for (text,) in collect_rows(format_chats(log).orderBy("part"), "text")
    )
    expected = [
        ("", ""),
        ("user", "b"),
        ("user", "b"),
        ("tool", long_text),
        ("user", "last"),
    ]
    assert list(ChatTemplate().parse(full_text)) == expected
    assert format_chats(log.limit(0)).count() == 0


def test_splits_rows_with_same_turn_number_into_parts(spark):
    log = make_conversation_log(spark, [(0, "user", "again")] * 10)
    assert format_chats(log, turns_per_part=4).count() == 3


def test_shuffles_log_once(spark, capsys):
    format_chats(make_conversation_log(spark, [(0, "user", "hello")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rejects_template_vulnerable_to_marker_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="END\n")
