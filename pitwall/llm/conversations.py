"""Render logged conversations for chat training, without snapshots of longer ones.

A chat log often stores the whole conversation again after every turn. Such a
snapshot is a prefix of a longer conversation and would be trained on twice.
Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _next_hash(hashes: Column, turn: Column) -> Column:
    so_far = F.coalesce(F.try_element_at(hashes, F.lit(-1)), F.lit(""))
    role, text = F.coalesce(F.md5(turn["role"]), F.lit("-")), F.coalesce(F.md5(turn["text"]), F.lit("-"))
    return F.md5(F.concat(so_far, role, text))


def prefix_hashes(turns: Column) -> Column:
    """For an array of turns, the rolling hash of its first 1, 2, ... n turns."""
    none = F.array().cast("array<string>")
    return F.aggregate(turns, none, lambda hashes, turn: F.concat(hashes, F.array(_next_hash(hashes, turn))))


def _without_markers(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _message(turn: Column) -> Column:
    role = F.when(F.coalesce(turn["role"], F.lit("")) == "", F.lit("user")).otherwise(_without_markers(turn["role"]))
    return F.concat(F.lit(OPEN), role, F.lit("\n"), _without_markers(turn["text"]), F.lit(CLOSE))


def render(turns: Column) -> Column:
    """One string per conversation; markers inside a message are broken so that it can't end its turn."""
    return F.array_join(F.transform(turns, _message), "\n")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that no longer one starts with, rendered: conv_id, n_turns, chat.

    Input columns: conv_id, turn, role, text; others are ignored. Of equal
    conversations the smallest conv_id stays. A repeated row counts once; rows
    with equal turn numbers follow in order of role and text, a null turn comes
    last, a null role is rendered as ``user`` and a null text as empty. Rows
    without a conv_id belong to no conversation. An empty table gives no rows.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    whole = (
        conversations.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )
    hashed = whole.select("conv_id", prefix_hashes(F.col("turns")).alias("hashes"))
    # One row per distinct conversation before any join, so thousands of copies make no hot key.
    distinct = hashed.groupBy(F.element_at("hashes", -1).alias("hash")).agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.select(F.explode(F.expr("slice(hashes, 1, size(hashes) - 1)")).alias("hash")).distinct()
    kept = distinct.join(inner, "hash", "left_anti").select("conv_id")
    return whole.join(kept, "conv_id", "left_semi").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), render(F.col("turns")).alias("chat")
    )
