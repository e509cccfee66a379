"""Chat formatting: conversations as one training text each, with its loss mask.

A conversation becomes ``<|role|>`` headers, texts and end marks. Neighbouring
turns of one role share a header and are kept apart by ``<|next|>``. Control
strings inside texts are escaped so that the turns can be read back exactly.
Everything is an expression on a sorted array of turns; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"
NEXT, END = f"{OPEN}next{CLOSE}", f"{OPEN}end{CLOSE}"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """As :func:`escape`, and likewise for ``|>``, which ends a header, and for roles that are named like a mark."""
    return F.regexp_replace(F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>"), r"^(\\*)(next|end)\z", r"\\$1$2")


def unescape_role(role: Column) -> Column:
    """The inverse of :func:`escape_role`."""
    named = F.regexp_replace(role, r"^\\(\\*)(next|end)\z", r"$1$2")
    return unescape(F.regexp_replace(named, r"\|\\(\\*)>", r"|$1>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, formatted text and ``loss`` spans in it.

    Needs conv_id, turn, role and text. Turns are ordered by turn, null turns
    last; ties by role, then text. Null roles and texts count as empty, and a
    null conv_id is a conversation of its own. ``loss`` lists start and length
    (in characters) of every text of ``TRAINED_ROLE`` as it stands in the
    formatted text; headers and marks lie outside.
    """
    turn = F.struct(F.isnull("turn").alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def before(i: Column) -> Column:
        return F.when(i > 0, F.element_at("turns", F.greatest(i, F.lit(1)))["role"])

    # Each turn with the mark in front of it: a header where the role changes, else the mark between turns.
    marked = F.transform("turns", lambda t, i: F.struct(
        F.when(before(i) == t["role"], F.lit(NEXT))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(OPEN), escape_role(t["role"]), F.lit(CLOSE)))
        .alias("mark"), escape(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))
    rows = rows.select("conv_id", marked.alias("marked"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(done: Column, t: Column) -> Column:
        first, length = done["at"] + F.length(t["mark"]), F.length(t["text"])
        span = F.struct(first.alias("start"), length.alias("length"))
        return F.struct((first + length).alias("at"),
                        F.when(t["trained"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    body = F.array_join(F.transform("marked", lambda t: F.concat(t["mark"], t["text"])), "")
    return rows.select("conv_id", F.concat(body, F.lit(END)).alias("formatted"),
                       F.aggregate("marked", start, place)["spans"].alias("loss"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text: an array of (role, text), one for each input row."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.split(formatted, r"<\|end\|>", -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(OPEN) + 1)), CLOSE, 1)
        texts = F.split(F.substr(block, F.length(role) + F.lit(len(OPEN + CLOSE) + 1)), r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_back(conversations: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, taken from the formatted text and its loss spans alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    rows = conversations.withColumn("turns", read_turns("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return rows.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
