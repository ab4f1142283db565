"""Formatting pairs of a chosen and a rejected conversation for preference training.

The turns both conversations begin with are rendered once, as the prompt; what
follows on each side is its completion.  Loss is to be taken on assistant turns
only, so each completion comes with the spans to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn as text: its role line, its words and an end mark.
TURN_HEAD, TURN_END = "<|{}|>\n", "<|end|>\n"


def _rendered(turn: Column) -> Column:
    head, rest = TURN_HEAD.split("{}")
    return F.concat(F.lit(head), turn["role"], F.lit(rest), turn["text"], F.lit(TURN_END))


def _trained_spans(turns: Column) -> Column:
    """Code point spans (start, end) of the assistants' words and end marks in the rendered turns."""

    def add(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_rendered(turn))
        start = end - F.length(turn["text"]) - len(TURN_END)
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, begin, add)["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """Return a row per pair: conv_id, common_turns, prompt, chosen, rejected and the spans to train on.

    `turns` has conv_id, chosen (boolean), turn, role and text.  Turns are
    ordered by number, then role and text; an exact repeat counts once.  A null
    role is rendered as "unknown" and a null text as empty.  A missing side
    has an empty completion and shares no turns; equal sides share them all.
    Rows without conv_id or side are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(chosen: bool) -> Column:
        return F.transform(F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, turn))), lambda t: F.struct(t["role"], t["text"]))

    pairs = turns.where("conv_id is not null and chosen is not null").groupBy("conv_id").agg(side(True).alias("yes"), side(False).alias("no"))
    unlike = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("yes"), F.size("no"))),
        lambda k: ~F.coalesce(F.get("yes", k) == F.get("no", k), F.lit(False)),
    )
    split = pairs.withColumn("common_turns", unlike[0])

    def after(turns_of: str) -> Column:
        return F.slice(turns_of, F.col("common_turns") + 1, F.size(turns_of))

    def text(part: Column) -> Column:
        return F.array_join(F.transform(part, _rendered), "")

    return split.select(
        "conv_id",
        "common_turns",
        text(F.slice("yes", 1, F.col("common_turns"))).alias("prompt"),
        text(after("yes")).alias("chosen"),
        text(after("no")).alias("rejected"),
        _trained_spans(after("yes")).alias("chosen_spans"),
        _trained_spans(after("no")).alias("rejected_spans"),
    )
