"""Render pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations start with are rendered once, as the prompt. What follows is rendered for each side,
with the character ranges that are to be learned: the contents of assistant turns.

A null role or text reads as an empty string and equals only the same. A null conversation has no turns. If both sides
are equal, everything is prompt and both completions are empty. Every pair gives a row, also if ids repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
TURNS = "array<struct<role: string, text: string>>"


def collect_turns(turns: DataFrame) -> DataFrame:
    """Conversations from rows of turns(conv_id, turn, role, text): conv_id and turns in order. Rows without a
    conversation id belong to none and are left out; equal turn numbers are ordered by role and text."""
    return (
        turns.where("conv_id is not null").groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).cast(TURNS).alias("turns"))
    )


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def render(turns: Column) -> Column:
    """Turns as text: ``<|role|>``, a line break, the content, ``<|end|>`` and a line break."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("<|end|>\n"))), "")


def learned_ranges(turns: Column, role: str = LEARNED_ROLE) -> Column:
    """Start and end of the contents of one role's turns, in characters of the rendered text."""
    ranges = "array<struct<start: int, stop: int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(ranges).alias("ranges"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(turn["text"])
        own = F.array(F.struct(begin.alias("start"), end.alias("stop")))
        return F.struct(
            (end + len("<|end|>\n")).alias("at"),
            F.when(turn["role"] == role, F.concat(state["ranges"], own)).otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, step, lambda state: state["ranges"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs(pair_id, chosen, rejected)``, both arrays of (role, text), as pair_id, n_prompt_turns, prompt, chosen,
    chosen_learned, rejected, rejected_learned."""
    def filled(side: str) -> Column:
        turns = F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS))
        return F.transform(turns, lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))

    turns = pairs.select("pair_id", filled("chosen").alias("c"), filled("rejected").alias("r"))
    both = F.zip_with("c", "r", lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_other = F.array_position(both, False).cast("int")
    split = turns.withColumn("n", F.when(first_other > 0, first_other - 1).otherwise(F.size(both)))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n") + 1, F.size(side))

    return split.select(
        "pair_id", F.col("n").alias("n_prompt_turns"), render(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        render(rest("c")).alias("chosen"), learned_ranges(rest("c")).alias("chosen_learned"),
        render(rest("r")).alias("rejected"), learned_ranges(rest("r")).alias("rejected_learned"))
