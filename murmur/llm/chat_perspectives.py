"""Render dialogues for training, once from the perspective of each participant.

In each rendering one speaker is the assistant and the others are named users;
``trained`` marks the assistant's own words, which are the ones to learn.

A rendering is the whole dialogue, also the stretches in which its assistant is
silent. Very long dialogues can be rendered in parts, to spread one over many tasks.
A dialogue of system turns alone has no participants.

Turns that are equal in all fields count once; different ones with one number
follow each other by speaker and text. A turn without a dialogue or number stands
alone. A null speaker is "unknown", a null text is empty. Markers inside texts are
broken up by a space, so a text can't end its own turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import materialise

SYSTEM = "system"


def _opening(speaker: Column, assistant: Column) -> Column:
    named = F.concat(F.lit("<|user name="), speaker, F.lit("|>\n"))
    return F.when(speaker == SYSTEM, F.lit("<|system|>\n")).when(speaker == assistant, F.lit("<|assistant|>\n")).otherwise(named)


def _join(one: DataFrame, other: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``one`` with the other columns of ``other``'s rows of equal keys, null being equal to null."""
    renamed = other.withColumnsRenamed({k: f"_{k}" for k in keys})
    return one.join(renamed, reduce(Column.__and__, [one[k].eqNullSafe(renamed[f"_{k}"]) for k in keys])).drop(*[f"_{k}" for k in keys])


def render(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", part: int | None = None) -> DataFrame:
    """conv_id, assistant (the speaker rendered as such), text and ``trained``: start
    and end of the assistant's words in it, in characters.

    With ``part``, a rendering is cut at every so many turn numbers. Each participant
    gets every part, numbered by ``part``; joined in order they are the whole
    dialogue, and ``start`` says where in it each begins."""
    safe = lambda c: F.replace(F.replace(c, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))
    speaker, text = F.coalesce(F.col(speaker_col), F.lit("unknown")), F.coalesce(F.col(text_col), F.lit(""))
    alone = F.col(id_col).isNull() | F.col(turn_col).isNull()
    said = turns.select(
        F.col(id_col).alias("conv_id"),
        (F.floor(F.col(turn_col) / part) if part else F.lit(0)).alias("part"),
        F.when(alone, F.xxhash64(speaker, text, F.col(turn_col))).alias("alone"),
        F.struct(F.col(turn_col).alias("turn"), safe(speaker).alias("speaker"), safe(text).alias("text")).alias("said"),
    )
    parts = said.groupBy("conv_id", "part", "alone").agg(F.sort_array(F.collect_set("said")).alias("said"))
    if part:
        speakers = said.select("conv_id", "alone", F.col("said.speaker").alias("assistant")).where(F.col("assistant") != SYSTEM).distinct()
        each = _join(parts, speakers, ("conv_id", "alone"))
    else:
        each = parts.withColumn("assistant", F.explode(F.array_remove(F.array_distinct("said.speaker"), SYSTEM)))
    pieces = F.transform("said", lambda t: F.struct(_opening(t["speaker"], F.col("assistant")).alias("opening"), t["text"].alias("text"), (t["speaker"] == F.col("assistant")).alias("own")))
    closing = "<|end|>\n"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("trained"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["opening"])
        end = begin + F.length(piece["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(closing)).alias("at"), F.when(piece["own"], F.concat(done["trained"], span)).otherwise(done["trained"]).alias("trained"))

    rendered = each.withColumn("pieces", pieces).select(
        "conv_id",
        "part",
        "alone",
        "assistant",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], F.lit(closing))), "").alias("text"),
        F.aggregate("pieces", begin, add, lambda done: done["trained"]).alias("trained"),
    )
    if not part:
        return rendered.drop("part", "alone")
    rendered = materialise(rendered, "renderings")
    keys = ("conv_id", "alone", "assistant", "part")
    before = Window.partitionBy(*keys[:3]).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rendered.select(*keys, F.length("text").alias("n")).select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return _join(rendered, starts, keys).drop("alone")
