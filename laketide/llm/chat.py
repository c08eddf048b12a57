"""Formatting conversations as training text, with the part that is trained on.

A conversation becomes blocks of one role each:

    <|im_start|>ROLE
    TEXT<|im_end|>

Neighbouring turns of one role share a block, with <|im_next|> between their
texts. Inside texts and roles every ``<|`` is escaped by a backslash between
its characters (and ``<\\|`` by one more), so only the template itself writes control
strings, and reading back restores every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each ``conv_id`` from its ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``formatted`` and ``trained``, the character ranges
    (start, end) of the assistant's texts within it. Turns are sorted by
    number, then role, then text; repeated rows stay. Null roles and texts
    count as empty, and line breaks in roles become spaces.
    """
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn",
        escaped(F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    ))).alias("turns"))
    t = F.col("turns")
    # A block begins wherever the role changes; the end of the list closes the last one.
    begins = F.filter(F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, F.greatest(i - 1, F.lit(0)))["role"]))
    blocks = turns.select("conv_id", "turns", begins.alias("begins"))
    b = F.col("begins")
    merged = F.transform(b, lambda begin, i: F.struct(
        F.get(t, begin)["role"].alias("role"),
        F.transform(F.slice(t, begin + 1, F.coalesce(F.get(b, i + 1), F.size(t)) - begin), lambda x: x["text"]).alias("texts"),
    ))
    blocks = blocks.select("conv_id", merged.alias("blocks"))
    formatted = F.array_join(F.transform("blocks", lambda x: F.concat(F.lit(START), x["role"], F.lit("\n"), F.array_join(x["texts"], NEXT), F.lit(END))), "")

    def add_text(state: Column, text: Column, trained: Column) -> Column:
        end = state["at"] + F.length(text)
        ranges = F.when(trained, F.concat(state["ranges"], F.array(F.struct(state["at"].alias("start"), end.alias("end"))))).otherwise(state["ranges"])
        return F.struct((end + len(NEXT)).alias("at"), ranges.alias("ranges"))

    def add_block(state: Column, block: Column) -> Column:
        head = F.struct((state["at"] + len(START) + 1 + F.length(block["role"])).alias("at"), state["ranges"].alias("ranges"))
        return F.aggregate(
            block["texts"], head, lambda s, text: add_text(s, text, block["role"] == TRAINED_ROLE),
            lambda s: F.struct((s["at"] - len(NEXT) + len(END)).alias("at"), s["ranges"].alias("ranges")),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))
    return blocks.select(
        "conv_id", formatted.alias("formatted"), F.aggregate("blocks", nothing, add_block, lambda s: s["ranges"]).alias("trained")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_next\|>", -1)
        role = unescaped(F.substr(head, F.lit(len(START) + 1)))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(formatted: Column, trained: Column) -> Column:
    """All text under the ranges ``trained``, as it was before formatting."""
    return F.array_join(F.transform(trained, lambda r: unescaped(F.substr(formatted, r["start"] + 1, r["end"] - r["start"]))), "")
