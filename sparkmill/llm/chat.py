"""Chat logs: collapse cumulative snapshots, then render what remains.

A logged conversation is often a snapshot of a longer one: the log holds its
first two turns, later its first four, and so on.  Each turn gets the rolling
hash of all turns up to it; a conversation whose last rolling hash occurs
inside a longer conversation is a prefix of it and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.shared import written

#: Turns of one conversation that one task handles together.
BLOCK_TURNS = 1024


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``h1`` and ``h2``, the hash of a conversation's turns up to each row.

    The rolling hash is the exclusive or of the turns' own hashes, each taken
    with the turn's distance from the first one, so order counts.  It is built
    in two levels (inside blocks of turns, then over blocks), so a
    conversation of any length is spread over tasks.
    """
    first = turns.groupBy("conv_id").agg(F.min("turn").alias("first_turn"))
    placed = turns.join(first, "conv_id").withColumn("at", F.col("turn") - F.col("first_turn"))
    placed = placed.withColumn("block", F.floor(F.col("at") / BLOCK_TURNS))
    own = [F.xxhash64(F.lit(seed), "at", "role", F.col("role").isNull(), "text", F.col("text").isNull()) for seed in (17, 71)]
    placed = placed.withColumns({"t1": own[0], "t2": own[1]})
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({"h1": F.bit_xor("t1").over(inside), "h2": F.bit_xor("t2").over(inside)})
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"))
    blocks = blocks.select(
        "conv_id", "block",
        F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("p1"),
        F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("p2"),
    )
    joined = placed.join(blocks, ["conv_id", "block"])
    return joined.select(
        "conv_id", "turn", "role", "text",
        F.col("h1").bitwiseXOR(F.col("p1")).alias("h1"), F.col("h2").bitwiseXOR(F.col("p2")).alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are no prefix of another one.

    Of equal conversations, the one with the smallest ``conv_id`` stays.
    Rows without a conversation or turn number belong to no conversation and
    are left out; exact repeats of a row count once; two different rows with
    one turn number form that turn together.  A null role or text differs
    from an empty one.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    clean = clean.filter("conv_id is not null and turn is not null").distinct()
    prefixes = written(turn_prefixes(clean), "chat")
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("h1", "h2"), "turn").alias("h"), F.max("turn").alias("turn"))
    ends = last.select("conv_id", "turn", "h.h1", "h.h2")
    inner = prefixes.join(last.select("conv_id", F.col("turn").alias("last_turn")), "conv_id")
    # Every prefix counts once, however many conversations share it.
    inner = inner.filter("turn < last_turn").select("h1", "h2").distinct()
    maximal = ends.groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id")).join(inner, ["h1", "h2"], "left_anti")
    return prefixes.join(maximal.select("conv_id"), "conv_id", "left_semi")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in the chat template: a role header, the text and an end mark."""
    return F.concat(
        F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the turns of the maximal conversations.

    Returns ``conv_id``, ``turn`` and ``text``, one row per turn whatever the
    length of a conversation; its texts in the order of the turns, one after
    the other, are the rendered conversation.  Different rows with one turn
    number give a row each.
    """
    kept = maximal_conversations(turns)
    return kept.select("conv_id", "turn", rendered_turn(F.col("role"), F.col("text")).alias("text"))
