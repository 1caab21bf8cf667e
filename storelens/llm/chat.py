"""Logged chats as training texts, each conversation once at its full length.

Chat logs often hold a snapshot after every turn, so most logged conversations
are beginnings of longer ones.  A running hash over the turns names every
prefix; a conversation whose whole hash is a proper prefix of another is
dropped before any text is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(salt: int) -> Column:
    parts = [F.coalesce(c, F.lit("")) for c in (F.col("role"), F.col("text"))]
    missing = [F.col(c).isNull() for c in ("role", "text")]
    return F.xxhash64(F.lit(salt), F.col("place"), *parts, *missing)


def full_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of conversations that no other one continues.

    ``place`` numbers a conversation's turns from 1 in order of ``turn``, NULL
    first; equal turn numbers go by role, then text.  Of equal conversations the
    smallest ``conv_id`` stays.  Rows without ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.bit_xor(_turn_hash(salt)).over(so_far).alias(f"h{salt}") for salt in (1, 2)]
    prefixes = placed.select("conv_id", "place", *sums, F.lead("place").over(order).isNull().alias("last"))
    whole = prefixes.filter("last").groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.filter("NOT last").select("place", "h1", "h2").distinct()
    kept = whole.join(longer, ["place", "h1", "h2"], "left_anti").select(F.col("conv_id").alias("kept_id"))
    return placed.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").select("conv_id", "place", "role", "text")


def render(turns: DataFrame, before: str = "<|im_start|>", between: str = "\n", after: str = "<|im_end|>\n") -> DataFrame:
    """(conv_id, n_turns, text): each conversation as one text, turn after turn.

    A NULL role is rendered as ``unknown``, a NULL text as an empty one.  Where a
    role or text itself holds the marks of a turn, a space breaks them up, so
    no message can pass for several.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    for mark in {m.strip() for m in (before, after)}:
        if len(mark) > 1:
            role, text = (F.replace(c, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}")) for c in (role, text))
    line = F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))
    lines = F.array_sort(F.collect_list(F.struct("place", line.alias("line"))))  # one conversation is one text
    return turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(lines["line"], "").alias("text"))
