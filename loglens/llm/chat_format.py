"""Chat formatting: conversations as marked text with a loss flag for every segment.

A template states the marks, the roles whose texts are learned and the turns that may follow each
other. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``start role header_end text end``.

    ``reserved`` lists further strings that a tokenizer or another template treats as control
    strings. Inside texts they are written with a backslash after their first character, as are
    the template's own marks, and one more where there are backslashes already, so that every text
    can be read back.

    ``transitions`` is the state machine over roles: from each state, the roles that may come next,
    which are the next state. ``final`` lists the states in which a conversation may end.
    """

    start: str = "<s>"
    header_end: str = "\n"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        places = "|".join(rf"(?<={re.escape(x[0])})\\*(?={re.escape(x[1:])})" for x in self.controls)
        return F.regexp_replace(text, places, r"\\$0")

    def unescape(self, text: Column) -> Column:
        places = "|".join(rf"(?<={re.escape(x[0])})\\(?=\\*{re.escape(x[1:])})" for x in self.controls)
        return F.regexp_replace(text, places, "")


def _turn_state(template: ChatTemplate, turns: Column) -> Column:
    """Last state of the machine over the roles, or null from the first turn out of order."""
    allowed = [f"{state}>{role}" for state, roles in template.transitions.items() for role in roles]
    return F.aggregate(
        turns,
        F.lit("start"),
        lambda state, turn: F.when(F.concat(state, F.lit(">"), turn["role"]).isin(allowed), turn["role"]),
    )


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments, formatted``.

    ``segments`` holds the output's pieces in order, each with its ``loss`` flag: true for the texts
    of learned roles, false for marks and all other texts. ``formatted`` is their concatenation.
    ``valid`` tells whether the turns follow the template's order; others are formatted too.

    Turns are ordered by ``turn``, ties by role and text, null first. Null texts and roles count as
    empty. Repeated rows are turns of their own. Rows with a null ``conv_id`` form one conversation.
    Other columns are not read.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(x: Column) -> Column:
        # Role names are URL-encoded, so none can hold a mark.
        header = F.concat(F.lit(template.start), F.url_encode(x["role"]), F.lit(template.header_end))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(header, F.lit(False)),
            piece(template.escape(x["text"]), x["role"].isin(*template.learned)),
            piece(F.lit(template.end), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.coalesce(_turn_state(template, F.col("turns")).isin(*template.final), F.lit(False)).alias("valid"),
        F.flatten(F.transform("turns", pieces)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda x: x["text"]), ""))


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read ``format_chats``' output back: ``conv_id, valid, turns, learned, formatted_chars``.

    ``turns`` (role, text) come from the formatted text alone, ``learned`` from the segments under
    the loss mask; both are unescaped. ``valid`` is carried through.
    """
    template = template or ChatTemplate()

    def turn(part: Column) -> Column:
        header = F.substring_index(part, template.header_end, 1)
        text = F.substr(part, F.length(header) + F.lit(len(template.header_end) + 1), F.length(part) - F.length(header) - F.lit(len(template.header_end) + len(template.end)))
        return F.struct(F.url_decode(header).alias("role"), template.unescape(text).alias("text"))

    parts = F.split("formatted", re.escape(template.start))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: template.unescape(x["text"]))
    return formatted.select(
        "conv_id",
        "valid",
        F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn).alias("turns"),
        learned.alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Sizes and digests of every conversation as read back from its formatted form, and whether its turns are in order."""
    read = read_chats(format_chats(conversations, template), template)
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
