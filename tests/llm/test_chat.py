"""Tests for chat event replay and template round trips. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from scopecast.llm import chat
from scopecast.operators.small import create_small_df
from tests.llm.corpus import generate_prose
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = (
    *chat.CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "\\\\",
    "/s>",
    "INST]",
    "s>",
    "\n",
    "é🙂",
    "$1",
    "word ",
    "",
)


def make_event_log(spark, rows):
    events_df = create_small_df(
        spark, [(*row, *[None] * (8 - len(row))) for row in rows], chat.EVENTS_SCHEMA
    )
    return events_df.repartition(3).withColumns(
        dict.fromkeys(["part", "event", "last_start", "turn"], lit("clash"))
    )


def reference_replay(events):
    message = ""
    for _, kind, _, text, position, n_deleted in events:
        if kind in ("start", "regenerate"):
            message = text
        elif kind == "delete" or message is None:
            message = None
        elif kind == "delta":
            message += text
        elif position is None:
            message = text
        else:
            message = (
                message[: max(position, 0)]
                + text
                + message[max(position, 0) + max(n_deleted, 0) :]
            )
    return message


def test_replay_matches_reference_for_out_of_order_and_duplicate_events(spark):
    rng, rows, expected = random.Random(0), [], []
    for message_no in range(300):
        kinds = rng.choices(chat.KINDS, [1, 1, 8, 5, 1], k=rng.randint(1, 12))
        events = [
            (
                seq,
                kind,
                "user",
                rng.choice(FRAGMENTS),
                rng.choice([None, -1, 0, 2, 7, 99]),
                rng.randint(-1, 9),
            )
            for seq, kind in enumerate(kinds)
        ]
        rows += [(message_no % 3, message_no, *event) for event in events + events[:2]]
        if (text := reference_replay(events)) is not None:
            expected.append((message_no, text))
    messages_df = chat.replay_events(make_event_log(spark, rng.sample(rows, len(rows))))
    assert collect_sorted_rows(messages_df.select("message_no", "text")) == expected


def test_replay_handles_nulls_ties_and_unknown_event_kinds(spark):
    rows = [
        (None, 0, 0, "delta", None, None),
        *[
            (1, 0, 0, "start", None, "a"),
            (1, 0, 1, "delta", "tool", "c"),
            (1, 0, 1, "delta", "user", "b"),
        ],
        *[
            (1, 0, None, "delta", "user", "x"),
            (1, None, 2, "delta", "user", "x"),
            (1, 0, 3, None, "user", "x"),
        ],
        (1, 0, 4, "thumbs_up", "user", "x"),
        *[(1, 1, 0, "delta", "user", "after"), (1, 1, 0, "start", "user", "tied ")],
    ]
    assert collect_sorted_rows(chat.replay_events(make_event_log(spark, rows))) == [
        (None, 0, 0, "", ""),
        (1, 0, 0, "tool", "abc"),
        (1, 0, 1, "user", "tied after"),
    ]
    assert chat.render_conversations(
        chat.replay_events(make_event_log(spark, []))
    ).isEmpty()


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "</s>[INST] hi"),
        ("assistant", "é <b>"),
        ("tool", "7"),
    ]
    events_df = make_event_log(
        spark,
        [(1, message_no, 0, "start", *turn) for message_no, turn in enumerate(turns)],
    )
    rendered_df = chat.render_conversations(chat.replay_events(events_df))
    expected_text = r"[SYS]Be brief.[/SYS][INST]<\/s>[\INST] hi[/INST]<s>é <b></s>[ROLE]tool[TEXT]7[/ROLE]"
    assert collect_sorted_rows(rendered_df) == [
        (1, 0, 4, expected_text, [(expected_text.index("é"), 5)])
    ]


@pytest.mark.usefixtures("many_partitions")
def test_long_adversarial_conversation_round_trips_across_parts(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", "", "[TEXT]</s>\\"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))))
        for _ in range(2000)
    ]
    turns += [
        ("assistant", generate_prose(0, 20_000)),
        ("assistant", "<" + "\\" * 50_000 + "s>"),
    ]
    events_df = make_event_log(
        spark,
        [(1, message_no, 0, "start", *turn) for message_no, turn in enumerate(turns)],
    )
    formatted_col = col("formatted")
    parsed_cols = [
        chat.parse_turns(formatted_col),
        chat.extract_loss_texts(formatted_col, col("loss_spans")),
    ]
    parts = sorted(
        chat.render_conversations(chat.replay_events(events_df, 100))
        .select("part", *parsed_cols)
        .collect()
    )
    assert len(parts) == 21
    assert [turn for _, part_turns, _ in parts for turn in part_turns] == turns
    assert [text for _, _, loss_texts in parts for text in loss_texts] == [
        text for role, text in turns if role == "assistant"
    ]


def test_replay_and_render_use_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.render_conversations(
            chat.replay_events(
                create_small_df(
                    spark, [(1, 0, 0, "start", "", "", 0, 0)], chat.EVENTS_SCHEMA
                )
            )
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
