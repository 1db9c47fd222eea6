"""Logged conversations: drop snapshots that a longer log continues, render the rest.

A chat log often saves a conversation after every turn, so one conversation appears as a series of
ever longer snapshots. A rolling hash over the turns names every beginning of a conversation; one
whose full hash names a proper beginning of another is a snapshot and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.llm.arrays import running

TURN = "<|{role}|>\n{text}\n<|end|>\n"


def rolling_hashes(turns: Column) -> Column:
    """128-bit digest of every beginning of a list of turns (role, text), shortest first."""
    def extend(before: Column, turn: Column) -> Column:
        return F.md5(F.concat(before, F.to_json(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))))
    return running(turns, F.lit(""), extend, "string")


def collapse_snapshots(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations that no other one continues: conv_id, turns (turn, role, text), in turn order.

    Of equal conversations the one with the smallest id stays. Two conversations are compared by
    role and text of their turns in order, whatever the turn numbers; a null role or text equals
    only null. A repeated message row counts once. Messages without a conversation id belong to no
    conversation and are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    talks = (messages.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id"))
             .agg(F.sort_array(F.collect_set(turn)).alias("turns")))
    hashed = talks.select("conv_id", rolling_hashes(F.col("turns")).alias("hashes"))
    firsts = hashed.groupBy(F.element_at("hashes", -1).alias("hash")).agg(F.min("conv_id").alias("conv_id"))
    beginnings = (hashed.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash"))
                  .groupBy("hash").agg(F.count("*").alias("continued")))
    maximal = firsts.join(beginnings, "hash", "left_anti").select("conv_id")
    return talks.join(maximal, "conv_id", "left_semi")


def _escaped(part: Column) -> Column:
    """A role or text in which nothing reads as a marker: a backslash is put into every ``<|``.

    One is added to ``<\\|`` and the like too, so taking one out of each gives back the text.
    """
    return F.regexp_replace(F.coalesce(part, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def render(conversations: DataFrame, template: str = TURN) -> DataFrame:
    """One training text per conversation: conv_id, n_turns, text. A null role or text is empty.

    Markers that a message itself contains are escaped, so it can't pass for further turns.
    """
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(before), _escaped(t["role"]), F.lit(between), _escaped(t["text"]), F.lit(after)))
    return conversations.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text"))
