"""Format conversations as training text, with a mask of what the loss covers.

Turns of a conversation are collected and sorted, neighbours of the same role
merge into one block, and blocks are concatenated:

    <turn:user>first text<next>second text</turn>
    <turn:assistant>reply</turn>

``&``, ``<`` and ``>`` inside roles and texts are written as ``&amp;``, ``&lt;``
and ``&gt;``, so no text can imitate a mark and the original reads back exactly.
The text comes as segments, each marked as covered by the loss or not;
assistant texts are covered, marks never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, NEXT, CLOSE = "<turn:", ">", "<next>", "</turn>\n"
# What is written for each character that marks use; the ampersand comes first, and last when reading.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: conv_id, segments (array of text, loss), formatted (their concatenation).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null
    roles and texts count as empty. Turns with the same number sort by role and
    text, null numbers first; repeated rows stay repeated. Rows with a null
    conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def edges(other: int) -> Column:
        """Positions of the turns whose neighbour ``other`` places on has another role or does not exist."""
        turns = F.col("turns")
        places = F.sequence(F.lit(0), F.size(turns) - 1)
        return F.filter(places, lambda i: F.coalesce(turns[i]["role"] != F.get(turns, i + other)["role"], F.lit(True)))

    def block(first: Column, last: Column) -> Column:
        texts = F.slice("turns", first + 1, last - first + 1)["text"]
        return F.struct(F.col("turns")[first]["role"].alias("role"), texts.alias("texts"))

    blocks = F.zip_with(edges(-1), edges(1), block)

    def mark(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def segments(block: Column) -> Column:
        """The block's opening, its texts with marks between them, and its closing."""
        texts = F.transform(
            block["texts"],
            lambda text, i: F.array(mark(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT))), F.struct(escape(text).alias("text"), (block["role"] == trained_role).alias("loss"))),
        )
        return F.concat(F.array(mark(F.concat(F.lit(OPEN), escape(block["role"]), F.lit(ROLE_END)))), F.flatten(texts), F.array(mark(F.lit(CLOSE))))

    written = sorted_turns.select("conv_id", blocks.alias("blocks")).select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
    return written.select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was written from."""
    blocks = F.filter(F.split(formatted, CLOSE, -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, 2**31 - 1), ROLE_END, 1)
        texts = F.split(F.substring(block, F.length(role) + len(OPEN) + len(ROLE_END) + 1, F.lit(2**31 - 1)), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the output, one row per conv_id.

    n_turns, turns_sha256 (role, line end, text, line end of every turn),
    loss_chars, loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    done = format_conversations(turns)
    back = done.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
