"""Turn conversations into training text with a loss mask.

A template names the control strings, the allowed order of roles (a finite
state machine) and the roles whose text is trained on. Control strings that
occur inside a text are escaped, so the formatted conversation can always be
read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written down."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    #: Stands for a line break inside a role's name.
    role_break: str = "<|break|>"
    #: Roles that may follow each role; the empty name is the start.
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Roles that may end a conversation.
    last_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escaped(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ... so that no ``<|`` remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def formatted_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format every conversation of (conv_id, turn, role, text).

    Turns are taken in order of turn, then role, then text, so ties and
    repeated rows have one result. Null roles and texts count as empty; a null
    conv_id is a conversation of its own. Returns conv_id, formatted,
    segments (text, loss), whose texts make up ``formatted``, and bad_turn:
    the place of the first turn that breaks the role order (the number of
    turns where only the end is wrong), null for a valid conversation. Invalid
    conversations are formatted all the same; the caller decides.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(template.role_break))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.turn_start), role, F.lit("\n")), F.lit(False)),
            part(escaped(turn["text"]), turn["role"].isin(*template.trained_roles)),
            part(F.lit(template.turn_end), F.lit(False)),
        )

    roles = F.transform("turns", lambda turn: turn["role"])
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, following in template.next_roles.items() for b in following])
    before = lambda at: F.when(at > 0, F.get("roles", at - 1)).otherwise("")
    breaks = F.filter(
        F.transform("roles", lambda role, at: F.when(~F.array_contains(steps, F.concat(before(at), F.lit("\n"), role)), at)), lambda at: at.isNotNull()
    )
    end = F.when(~F.element_at("roles", -1).isin(*template.last_roles), F.size("roles"))
    out = grouped.withColumn("roles", roles).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.coalesce(F.get(breaks, F.lit(0)), end).cast("long").alias("bad_turn")
    )
    return out.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "bad_turn")


def read_back(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template.turn_start))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.turn_end))
        return F.struct(unescaped(F.replace(role, F.lit(template.role_break), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format all conversations and describe what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (over role, line break, text, line
    break of each turn), loss_chars and loss_sha256 (over all text under the
    loss mask), formatted_chars and bad_turn.
    """
    out = formatted_conversations(conversations, template).select(
        "conv_id", "bad_turn", read_back(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescaped(part["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
        "bad_turn",
    )
