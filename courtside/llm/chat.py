"""Chat formatting for training, with Spark expressions only.

A conversation's turns are collected, sorted and joined to one text. Adjacent turns of one role
share a frame. The layout is

    <s>ROLE[INST]TEXT</s>      a turn the model reads
    <s>ROLE[/INST]TEXT</s>     a turn the model learns to write (the loss mask covers TEXT)

with ``[SEP]`` between the texts of merged turns. If a text or role contains one of these control
strings, a backslash is put after its bracket, and one more where there are some already, so the
original is always restored exactly.

The result has one row for each conversation, so a conversation has to fit into one value.

Defined results: turns are sorted by ``turn`` (null first), then role and text. A null role or text
counts as empty. Repeated rows are turns of their own. A null ``conv_id`` is a conversation. Other
columns are ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(?=/?(?:s>|INST\]|SEP\]))"


def escape(text: Column | str) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column | str) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id`` and its ``formatted`` text, also cut into ``segments`` (``text``, ``loss``).

    The segments in order make up the formatted text; ``loss`` marks those under the loss mask.
    """
    def clean(name: str) -> Column:
        return escape(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)

    turns = (conversations.select("conv_id", F.struct("turn", clean("role"), clean("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def pieces(turn: Column, i: Column) -> Column:
        learned = turn["role"] == learned_role
        opening = F.concat(F.lit("<s>"), turn["role"], F.when(learned, "[/INST]").otherwise("[INST]"))
        frame = (F.when(i == 0, opening).when(F.get("turns", i - 1)["role"] == turn["role"], "[SEP]")
                 .otherwise(F.concat(F.lit("</s>"), opening)))
        return F.array(F.struct(frame.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["text"].alias("text"), learned.alias("loss")))

    end = F.array(F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return (turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column | str) -> Column:
    """The original turns (``role``, ``text``) of a formatted conversation, merged ones apart again."""
    def turns(frame: Column) -> Column:
        body = F.split(frame, r"\[/?INST\]", 2)
        role = unescape(F.substring(body[0], 4, 1 << 30))
        return F.transform(F.split(body[1], r"\[SEP\]"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    frames = F.split(formatted, "</s>")
    return F.flatten(F.transform(F.slice(frames, 1, F.size(frames) - 1), turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text, read back from its formatted text.

    They tell whether formatting lost anything: ``turns_sha256`` is over role, newline, text and
    newline of each turn, ``loss_sha256`` over the text under the loss mask.
    """
    read = format_conversations(conversations).select(
        "conv_id", "formatted", read_turns("formatted").alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
