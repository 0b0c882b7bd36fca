"""Preference pairs for training: one shared prompt, two masked completions.

A chosen and a rejected conversation with the same id share their first
turns. That longest common run is rendered once as the prompt; the rest of
each conversation is its completion, with a mask over the text that a model
is to learn. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_CLOSE = "<|end|>\n"
LEARNED_ROLE = "assistant"


def _turns(table: DataFrame, side: str) -> DataFrame:
    """One row per conversation with its turns in order; equal copies of a turn count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return table.where("conv_id is not null and turn is not null").groupBy("conv_id").agg(
        F.array_sort(F.collect_set(turn)).alias(side))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit(TURN_CLOSE))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column) -> Column:
    """Character ranges (start, end exclusive) of the learned role's text and closing mark in the rendered turns."""
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        start = state["at"] + F.length(turn["role"]) + 5
        span = F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))
        return F.struct(end.cast("int").alias("at"), F.when(
            turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs ready for preference training, one row per conversation id present on both sides.

    Both inputs have conv_id, turn, role and text. Returns conv_id,
    prompt_turns, prompt, chosen, chosen_mask, rejected and rejected_mask;
    masks list the character ranges to learn. A null role or text counts as
    empty, rows without conv_id or turn are left out, repeated rows count
    once. Two equal conversations give empty completions; a pair whose first
    turns differ gives an empty prompt.
    """
    pairs = _turns(chosen, "chosen_turns").join(_turns(rejected, "rejected_turns"), "conv_id")
    shorter = F.least(F.size("chosen_turns"), F.size("rejected_turns"))
    both = F.arrays_zip("chosen_turns", "rejected_turns")
    same = F.transform(both, lambda pair: pair["chosen_turns"].eqNullSafe(pair["rejected_turns"]))
    first_other = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int"))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    pairs = pairs.select("conv_id", "prompt_turns", F.slice("chosen_turns", F.lit(1), F.col("prompt_turns")).alias("shared"),
                         rest("chosen_turns").alias("kept"), rest("rejected_turns").alias("refused"))
    return pairs.select("conv_id", "prompt_turns", _text(F.col("shared")).alias("prompt"),
                        _text(F.col("kept")).alias("chosen"), _mask(F.col("kept")).alias("chosen_mask"),
                        _text(F.col("refused")).alias("rejected"), _mask(F.col("refused")).alias("rejected_mask"))
