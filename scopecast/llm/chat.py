"""Build training text from chat logs using only DataFrame operations.

A chat service logs events rather than messages: a response is streamed as deltas and may then be edited, regenerated
or deleted. ``replay_events`` reconstructs the final state of each message, and ``render_conversations`` applies a chat
template and computes the loss mask. Both partition by ``conv_id`` and ``part``, so they share one shuffle and long
conversations are distributed across tasks. Concatenating a conversation's parts in order gives its full text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

EVENTS_SCHEMA = "conv_id bigint, message_no bigint, seq bigint, kind string, role string, text string, position int, n_deleted int"
START, REGENERATE, DELTA, EDIT, DELETE = KINDS = (
    "start",
    "regenerate",
    "delta",
    "edit",
    "delete",
)
MESSAGES_PER_PART = 256

# Opening and closing delimiters by role. Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    *(tag for tags in TURN_DELIMITERS.values() for tag in tags),
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
)
TRAINED_ROLE = "assistant"

_PART_KEY = ("conv_id", "part")
_CONTROL_HEAD = (
    "(" + "|".join(sorted({re.escape(tag[0]) for tag in CONTROL_STRINGS})) + ")"
)
_CONTROL_TAIL = (
    r"(?=\\*+(?:" + "|".join(re.escape(tag[1:]) for tag in CONTROL_STRINGS) + "))"
)


def replay_events(
    events: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Reconstruct the final messages from an event log matching ``EVENTS_SCHEMA``.

    Returns ``conv_id``, ``part``, ``message_no``, ``role`` and ``text``.

    Each message's events are applied in ``seq`` order, with ties broken by kind as listed below, then by content:

    - ``start`` and ``regenerate`` reset the message to their text, and ``delta`` appends to it.
    - ``edit`` replaces ``n_deleted`` code points with its text, starting at the zero-based ``position`` and clamped
      to the message bounds. If ``position`` is null, it replaces the whole message.
    - ``delete`` removes the message, unless a later event restarts it.

    The first non-null role is used. Null text or role is treated as empty, and events are deduplicated. Events with
    an unknown kind or a null ``message_no`` or ``seq`` are ignored. A null ``conv_id`` is treated as a regular key.
    """
    message_window = Window.partitionBy(*_PART_KEY, "message_no")
    text = coalesce(col("text"), lit("")).alias("text")
    precedence = array_position(lit(list(KINDS)), col("kind")).alias("precedence")
    event = struct("seq", precedence, "kind", text, "position", "n_deleted").alias(
        "event"
    )
    first_role = F.min(when(col("role").isNotNull(), struct("event.seq", "role"))).over(
        message_window
    )["role"]
    last_start = F.max(
        when(col("event.kind").isin(START, REGENERATE), col("event.seq"))
    ).over(message_window)
    return (
        events.filter(
            col("kind").isin(*KINDS)
            & col("message_no").isNotNull()
            & col("seq").isNotNull()
        )
        .select("conv_id", "message_no", "role", event)
        .withColumn("part", expr(f"message_no DIV {messages_per_part}"))
        .repartition(*_PART_KEY)
        .withColumns({"role": coalesce(first_role, lit("")), "last_start": last_start})
        # Drop events from superseded drafts so they are never collected.
        .filter(col("last_start").isNull() | (col("event.seq") >= col("last_start")))
        .groupBy(*_PART_KEY, "message_no", "role")
        .agg(
            aggregate(sort_array(collect_set("event")), lit(""), _apply_event).alias(
                "text"
            )
        )
        .filter(col("text").isNotNull())
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """Apply the chat template to replayed messages.

    Returns ``n_turns``, the ``formatted`` text and its ``loss_spans`` for each ``conv_id`` and ``part``. Each span
    holds the zero-based ``start`` and the ``length`` of one assistant message within the part, in code points.
    """
    role = col("role")
    open_tag = coalesce(
        *[when(role == name, tags[0]) for name, tags in TURN_DELIMITERS.items()],
        concat(lit(ROLE_OPEN), escape(role), lit(ROLE_TEXT)),
    )
    close_tag = coalesce(
        *[when(role == name, tags[1]) for name, tags in TURN_DELIMITERS.items()],
        lit(ROLE_CLOSE),
    )
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("message_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        F.sum(length("turn")).over(running_window) - length("turn") + length(open_tag)
    )
    span = when(
        role == TRAINED_ROLE,
        struct(start.alias("start"), length("body").cast("bigint").alias("length")),
    )
    turns = sort_array(collect_list(struct("message_no", "turn")))["turn"]
    return (
        messages.select(
            *_PART_KEY, "message_no", "role", escape(col("text")).alias("body")
        )
        .withColumn("turn", concat(open_tag, col("body"), close_tag))
        .withColumn("span", span)
        .groupBy(*_PART_KEY)
        .agg(
            count("*").alias("n_turns"),
            array_join(turns, "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), unescape(text).alias("text"))

        role_and_text = split(
            substr(turn, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_TEXT), 2
        )
        standard_role_cases = [
            when(
                turn.startswith(open_tag),
                build_turn(lit(name), substr(turn, lit(len(open_tag) + 1))),
            )
            for name, (open_tag, _) in TURN_DELIMITERS.items()
        ]
        return coalesce(
            *standard_role_cases,
            build_turn(unescape(role_and_text[0]), role_and_text[1]),
        )

    close_tag_pattern = "|".join(
        map(
            re.escape,
            [*(close_tag for _, close_tag in TURN_DELIMITERS.values()), ROLE_CLOSE],
        )
    )
    return transform(array_remove(split(formatted, close_tag_pattern), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    r"""Escape control strings with a backslash: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``."""
    return regexp_replace(text, _CONTROL_HEAD + _CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """Unescape control strings. Inverse of ``escape``."""
    return regexp_replace(text, _CONTROL_HEAD + r"\\" + _CONTROL_TAIL, "$1")


def _apply_event(message: Column, event: Column) -> Column:
    """Apply one event to a message's text. Null represents a deleted message."""
    kind, text = event["kind"], event["text"]
    edit_start = least(greatest(event["position"], lit(0)), length(message))
    n_deleted = least(greatest(event["n_deleted"], lit(0)), length(message))
    return (
        when(kind.isin(START, REGENERATE), text)
        .when((kind == DELETE) | message.isNull(), None)
        .when(kind == DELTA, concat(message, text))
        .when(event["position"].isNull(), text)
        .otherwise(overlay(message, text, edit_start + 1, n_deleted))
    )
