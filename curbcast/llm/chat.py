"""Training examples from conversations: one per assistant turn, with all turns before it as context.

A turn is written as ``### <role>: <text></turn>`` and a line break.  Control strings
inside roles and texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"

#: Escapes in the order they are made; undone in reverse.  The backslash comes first,
#: so that every backslash in an escaped text starts an escape.
ESCAPES = (("\\", "\\0"), ("</turn>", "\\1"), ("###", "\\2"), (": ", "\\3"))


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def chat_examples(conversations: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Make one training example of each assistant turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns go by ``turn``, equal ones by role and text; nulls come first and
    count as empty text.  Returns ``conv_id``, ``example`` (from 1), ``text`` and the
    span ``loss_start`` to ``loss_end`` (code points, end exclusive) that is trained on:
    the reply's text.  Turns after the last reply, or a conversation without one, come
    in a last example whose span is empty, so no turn is lost.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heading = lambda t: F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END))
    parts = F.transform("turns", lambda t: F.struct(heading(t).alias("heading"), escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")))
    turns = turns.select("conv_id", parts.alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.element_at("turns", i)["trained"])
    examples = turns.select("conv_id", "turns", F.posexplode(ends).alias("place", "end"))
    target = F.element_at("turns", F.col("end"))
    before = F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["heading"], t["text"], F.lit(TURN_END)))
    context = F.concat(F.array_join(before, ""), target["heading"])
    examples = examples.select("conv_id", (F.col("place") + 1).alias("example"), context.alias("context"), target.alias("target"))
    start = F.char_length("context")
    return examples.select(
        "conv_id",
        "example",
        F.concat("context", "target.text", F.lit(TURN_END)).alias("text"),
        start.alias("loss_start"),
        F.when(F.col("target.trained"), start + F.char_length("target.text")).otherwise(start).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(text, TURN_END), lambda piece: piece != "")
    split = lambda piece: F.locate(ROLE_END, piece)
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring(piece, len(TURN_START) + 1, split(piece) - len(TURN_START) - 1)).alias("role"),
            unescape(F.substring(piece, split(piece) + len(ROLE_END), F.length(piece))).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and sum up what they hold.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line break, text, line break of
    each turn), ``loss_chars`` and ``loss_sha256`` of all text trained on, and
    ``formatted_chars`` of all examples.
    """
    examples = chat_examples(conversations)
    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    examples = examples.select("conv_id", "example", "text", unescape(trained).alias("trained"))
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    loss = F.array_join(F.col("replies.trained"), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.withColumn("turns", read_turns(F.col("whole"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
