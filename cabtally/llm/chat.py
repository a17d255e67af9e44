"""Convert chat logs to training text by replaying message events and rendering the final state.

A log has one row per event. ``conv_id``, ``turn`` (the position in the conversation) and
``message_id`` identify the message, ``seq`` orders its events, and ``action``, ``role`` and
``text`` are the payload. The log is shuffled once, by conversation and block of turns, so that
very long conversations are spread across partitions.

============== =====================================================================
``message``    starts a message with its initial or complete text
``regenerate`` discards the existing text and restarts, accepting further deltas
``delta``      appends a streamed chunk
``edit``       replaces the text and ends the stream; later deltas are ignored
``delete``     deletes the message
============== =====================================================================
"""

import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cabtally.llm.arrays import prefix_scan

TURNS_PER_PART = 512

_OPENING_ACTIONS = ("message", "regenerate")
_ACTIONS = (*_OPENING_ACTIONS, "delta", "edit", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string: ``</s>`` becomes ``<\/s>``. This prevents text from
    injecting a turn, and ``unescape`` restores the original exactly.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        markers = (self.opening, self.separator, self.closing)
        if not all(marker.startswith(self.controls) for marker in markers):
            raise ValueError("Every marker must begin with a control string")

    def escape(self, text: Column) -> Column:
        control_patterns = [
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in the rendered text."""
        markers = map(re.escape, (self.opening, self.separator, self.closing))
        for turn in re.finditer("(.*?)".join(markers), rendered, re.DOTALL):
            yield self.unescape(turn[1]), self.unescape(turn[2])


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render a chat log as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Events are applied as in ``replay_events``. ``loss_spans`` holds the start and end offsets, in
    code points, of the texts from ``trained_roles``. Turns are ordered by ``turn`` (nulls last),
    then role, then text. An empty log produces no rows.

    Each row contains at most ``turns_per_part`` turns. Concatenating a conversation's rows in
    ``part`` order reconstructs the full conversation.
    """
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    role = template.escape(col("role"))
    turn = struct(
        "place",
        concat(lit(template.opening), role, lit(template.separator)).alias("head"),
        template.escape(col("text")).alias("body"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    parts_df = (
        _replay_in_blocks(events, turns_per_part)
        .withColumn("place", row_number().over(turn_window))
        .groupBy("conv_id", "block", ceil(col("place") / turns_per_part).alias("piece"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        span = struct((end - length(turn.body)).alias("start"), end.alias("end"))
        return when(turn.trained, span)

    texts = transform("turns", lambda t: concat(t.head, t.body, lit(template.closing)))
    end_offsets = prefix_scan(transform(texts, lambda text: length(text)), operator.add)
    return parts_df.select(
        "conv_id",
        struct(isnull("block").alias("unplaced"), "block", "piece").alias("part"),
        concat_ws("", texts).alias("text"),
        array_compact(zip_with("turns", end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    Events are applied in ``seq`` order (nulls first). Ties are broken by action, in the order
    listed in the module docstring, then by text. Duplicate events are applied once. Each message
    takes its earliest non-null role.

    A null action defaults to ``message`` and unknown actions are skipped. A null text or role
    becomes an empty string. Each row without a ``message_id`` is a separate, complete message and
    is not deduplicated. A null ``conv_id`` or ``turn`` is a valid grouping key. Other columns are
    ignored.
    """
    return _replay_in_blocks(events, TURNS_PER_PART).drop("block")


def _replay_in_blocks(events: DataFrame, turns_per_block: int) -> DataFrame:
    surrogate_id = when(isnull("message_id"), monotonically_increasing_id())
    valid_df = events.select(
        "conv_id",
        floor(col("turn") / turns_per_block).alias("block"),
        "turn",
        "message_id",
        surrogate_id.alias("lone_row"),
        "seq",
        "role",
        coalesce("action", lit("message")).alias("action"),
        coalesce("text", lit("")).alias("text"),
    ).filter(col("action").isin(*_ACTIONS))

    sort_key = struct(
        "seq", array_position(lit(list(_ACTIONS)), col("action")).alias("tie")
    )
    is_delta = col("action") == "delta"
    message_key = ["conv_id", "block", "turn", "message_id", "lone_row"]
    last_reset = F.max(when(~is_delta, sort_key)).over(Window.partitionBy(*message_key))
    is_active_delta = is_delta & coalesce(sort_key > col("last_reset"), lit(True))
    messages_df = (
        valid_df.repartition("conv_id", "block")
        .withColumn("last_reset", last_reset)
        .groupBy(*message_key)
        .agg(
            F.min(when(isnotnull("role"), struct(sort_key, "role"))).alias("first"),
            F.max(when(~is_delta, struct(sort_key, "action", "text"))).alias("base"),
            sort_array(collect_set(when(is_active_delta, struct("seq", "text")))).alias(
                "tail"
            ),
        )
    )
    action = coalesce("base.action", lit("message"))
    delta_texts = when(action.isin(*_OPENING_ACTIONS), col("tail.text"))
    return messages_df.filter(action != "delete").select(
        "conv_id",
        "block",
        "turn",
        coalesce("first.role", lit("")).alias("role"),
        concat_ws("", "base.text", delta_texts).alias("text"),
    )
