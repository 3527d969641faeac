"""Chat formatting with a reversible template and a loss mask, in Spark expressions.

A run of turns by one role becomes ``<|im_start|>role``, a line break, the
texts with ``<|sep|>`` between them, ``<|im_end|>`` and a line break.  Control
strings inside texts, those of other common templates included, get a
backslash after their first character, so a tokenizer never takes them for
control tokens; one that is already followed by backslashes gets one more,
which makes the escape reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|sep|>", "<|im_end|>"
CONTROLS = (
    START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_TAILS = "|".join(re.sub(r"([|\[\]])", r"\\\1", c[1:]) for c in CONTROLS)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained: str = "assistant",
) -> DataFrame:
    """One training example per conversation.

    Returns the id, ``formatted`` and ``segments``, whose ``text`` fields join
    to ``formatted`` and whose ``loss`` marks what the model learns: each text
    of the role ``trained``, without the template around it.  Turns are in
    order of number, role and text; null numbers come first, null roles and
    texts are empty, repeated rows are repeated turns, and rows with a null id
    form one conversation.  A conversation is one row of the result, so it has
    to fit in a task's memory.
    """
    told = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def piece(turn: Column, at: Column) -> Column:
        # ``get`` is null beyond either end.
        first = ~F.get("turns", at - 1)["role"].eqNullSafe(turn["role"])
        last = ~F.get("turns", at + 1)["role"].eqNullSafe(turn["role"])
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(" "))
        return F.array(
            F.struct(
                F.when(first, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(F.lit(SEPARATOR)).alias("text"),
                F.lit(False).alias("loss"),
            ),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained).alias("loss")),
            F.struct(F.when(last, F.lit(END + "\n")).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        turns.select(F.col(id_col).alias("id"), told.alias("told"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("told")).alias("turns"))
        .select("id", F.flatten(F.transform("turns", piece)).alias("segments"))
        .select(F.col("id").alias(id_col), F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of structs ``role`` and ``text``."""

    def texts(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        said = F.substr(block, F.length(role) + 2)
        said = F.substring_index(said, END, 1)
        return F.transform(
            F.split(said, SEPARATOR.replace("|", r"\|")),
            lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    blocks = F.split(formatted, START.replace("|", r"\|"))
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), texts))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Figures read back from the formatted conversations, to check that nothing was lost.

    Per conversation: ``n_turns`` and ``turns_sha256`` (role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` of the
    unescaped text under the loss mask, and ``formatted_chars``.
    """
    told = F.transform("told", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.filter("segments", lambda s: s["loss"])
    return (
        format_chats(turns)
        .select(
            "conv_id",
            read_turns(F.col("formatted")).alias("told"),
            F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "").alias("learnt"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size("told").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(told, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
