"""Chat formatting: one training text per conversation, with a loss mask, and the way back.

A formatted conversation is a row of marked blocks, one per run of turns by the same role:

    <|turn|>user\\nfirst text<|next|>second text<|end|><|turn|>assistant\\nanswer<|end|>

Control strings inside roles and texts are escaped, so a text can never open or close a block, and
unescaping gives back exactly the original. The loss mask covers the assistant's texts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>"
LOSS_ROLE = "assistant"

# Strings that a text may not carry raw: the escape mark itself (first), this template's marks, and
# the control strings of common chat models. Number i is written as `<\i>`.
CONTROL_STRINGS = ("<\\", "<|", "</s>", "<s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Write every control string in a text as its numbered code; `unescape` undoes it."""
    for i, control in enumerate(CONTROL_STRINGS):
        text = F.replace(text, F.lit(control), F.lit(f"<\\{i}>"))
    return text


def unescape(text: Column) -> Column:
    for i, control in reversed(list(enumerate(CONTROL_STRINGS))):
        text = F.replace(text, F.lit(f"<\\{i}>"), F.lit(control))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments and formatted, from rows (conv_id, turn, role, text).

    `segments` holds the formatted text in pieces (text, loss); the pieces with `loss` set are what a
    model should learn. `formatted` is all pieces joined. Turns are ordered by (turn, role, text), so
    equal turn numbers have a fixed order and repeated rows stay. A null role or text counts as empty,
    a null turn comes first, and rows with a null conv_id form one conversation. Columns other than
    these four are ignored. A conversation is one value of the result and so must fit one row.
    """
    row = F.struct(
        "turn",
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<\\n>")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    runs = F.transform(
        "starts",
        lambda s, k: F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - s),
    )
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    said = lambda t: F.struct(t["text"].alias("text"), (t["role"] == LOSS_ROLE).alias("loss"))
    block = lambda run: F.concat(
        F.array(mark(F.concat(F.lit(TURN), F.get(run, F.lit(0))["role"], F.lit("\n")))),
        F.flatten(
            F.transform(run, lambda t, j: F.when(j == 0, F.array(said(t))).otherwise(F.array(mark(F.lit(NEXT)), said(t))))
        ),
        F.array(mark(F.lit(END))),
    )
    return (
        sorted_turns.select("conv_id", "turns", starts.alias("starts"))
        .select("conv_id", runs.alias("runs"))
        .select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
        .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    blocks = F.split(formatted, r"\Q" + END + r"\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)
    role = lambda b: F.substring_index(b, "\n", 1)
    name = lambda b: unescape(F.replace(F.substr(role(b), F.lit(len(TURN) + 1)), F.lit("<\\n>"), F.lit("\n")))
    texts = lambda b: F.split(F.substr(b, F.length(role(b)) + 2), r"\Q" + NEXT + r"\E")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(texts(b), lambda t: F.struct(name(b).alias("role"), unescape(t).alias("text"))),
        )
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (length and digest of the unescaped text under the loss mask), formatted_chars.
    """
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    turns_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learnt, "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
