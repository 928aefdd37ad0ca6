"""Format chosen and rejected conversations as one prompt with two masked completions.

Both conversations start alike. The turns they share are rendered once as the prompt; what
follows is rendered for each side, with the spans that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        "conv_id", F.lit(side).alias("side"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))), "")


def _spans(turns: Column, learned: str) -> Column:
    """(start, length) in characters of the texts, with line end, that ``learned`` says."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        text = state["at"] + F.length(_header(turn))
        size = F.length(turn["text"]) + 1
        span = F.array(F.struct(text.alias("start"), size.alias("length")))
        return F.struct((text + size).alias("at"),
                        F.when(turn["role"] == learned, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: prompt, both completions and the spans to learn from in each.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Returns
    ``conv_id``, ``shared_turns``, ``prompt``, ``chosen``, ``chosen_spans``, ``rejected`` and ``rejected_spans``. Turns are ordered by
    number, equal numbers by role and text; turns repeated in full count once. Null roles and texts are empty.
    Rows without conv_id belong to no conversation and are left out. If one side is missing, the
    prompt is empty; if both are equal, the completions are. A conversation is one row of
    the result, so its turns are gathered in one place, and nothing else is.
    """
    turns = _turns(chosen, "chosen").unionAll(_turns(rejected, "rejected"))
    said = {s: F.array_sort(F.collect_set(F.when(F.col("side") == s, F.col("said")))).alias(s) for s in ("chosen", "rejected")}
    both = turns.groupBy("conv_id").agg(*said.values())
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    both = both.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")))
    rest = {s: F.slice(F.col(s), F.col("shared") + 1, F.greatest(F.size(s), F.lit(1))) for s in said}
    return both.select(
        "conv_id", F.col("shared").alias("shared_turns"), _rendered(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        *[c for s in said for c in (_rendered(rest[s]).alias(s), _spans(rest[s], learned).alias(f"{s}_spans"))])
