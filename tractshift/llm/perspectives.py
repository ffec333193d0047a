"""Dialogues rendered from the point of view of each of their speakers.

A dialogue of several people trains a model once for each of them: that speaker's turns
become the assistant's, everyone else becomes a named user, and a mask marks what the
model learns to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM, UNNAMED = "system", "unknown"


def _plain(column: str, missing: str) -> Column:
    """A text whose control marks are no longer marks."""
    return F.replace(F.coalesce(column, F.lit(missing)), F.lit("<|im_"), F.lit("<\\|im_")).alias(column)


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render each conversation (conv_id, turn, role, text) once for each speaker.

    Returns conv_id, part, speaker, text, masks, n_turns and n_own.  ``text`` joins the turns
    in order, each as ``<|im_start|>NAME\\nTEXT<|im_end|>\\n``, where NAME is ``assistant`` for
    the speaker's own, ``system`` for instructions and ``user name=ROLE`` for all others.
    ``masks`` lists the spans (start, length, in characters) of the speaker's own words with
    their closing mark, the only ones to learn from.  ``<|im_`` inside a text or role is written
    ``<\\|im_``, so that nobody's words can end a turn or begin another.

    A conversation goes on in a new part every ``turns_per_part`` turn numbers, so one of any
    length is rendered whole, but never by one task.  Every part is rendered for everyone who
    speaks anywhere in the conversation.  It begins with the first and the latest instruction
    of the parts before it, which ``n_turns`` counts too; each instruction is in its own part in
    any case, and a dialogue full of them doesn't grow with its square.  A null turn number comes first, in part 0; a null role is
    the speaker ``unknown``; a null text is an empty turn.  Turns delivered twice count once.
    Instructions alone give no row.
    """
    turns = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long").alias("part"),
        F.struct("turn", _plain("role", UNNAMED), _plain("text", "")).alias("one"))
    # What the parts of a longer conversation share goes to each of them as one more row.
    role = F.col("one.role")
    told = F.when(role == SYSTEM, F.col("one"))
    by_part = turns.groupBy("conv_id", "part").agg(
        F.collect_set(F.when(role != SYSTEM, role)).alias("roles"), F.min(told).alias("first"), F.max(told).alias("last"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shared = by_part.select(
        "conv_id", "part", F.count("*").over(whole).alias("n_parts"), F.collect_set("roles").over(whole).alias("roles"),
        F.array_distinct(F.array_compact(F.array(F.min("first").over(before), F.max("last").over(before)))).alias("told"))
    shared = shared.where("n_parts > 1").select("conv_id", "part", F.array_distinct(F.flatten("roles")).alias("speakers"), "told")
    parts = turns.unionByName(shared, allowMissingColumns=True).groupBy("conv_id", "part").agg(
        F.collect_set("one").alias("own"), F.first("speakers", ignorenulls=True).alias("speakers"),
        F.first("told", ignorenulls=True).alias("told"))
    parts = parts.withColumn("turns", F.concat(F.array_sort(F.coalesce("told", F.array())), F.array_sort("own")))
    speakers = F.coalesce("speakers", F.filter(F.array_distinct(F.col("own.role")), lambda role: role != SYSTEM))
    parts = parts.select("conv_id", "part", "turns", F.explode(speakers).alias("speaker"))

    def rendered(one):
        own = one["role"] == F.col("speaker")
        name = F.when(own, "assistant").when(one["role"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), one["role"]))
        return F.struct(F.concat(F.lit("<|im_start|>"), name, F.lit("\n")).alias("head"),
                        F.concat(one["text"], F.lit("<|im_end|>")).alias("body"), own.alias("own"))

    parts = parts.withColumn("turns", F.transform("turns", rendered))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("masks"))

    def mask(state, one):
        begin, length = state["at"] + F.length(one["head"]), F.length(one["body"]).cast("long")
        masks = F.when(one["own"], F.array_append(state["masks"], F.struct(begin.alias("start"), length.alias("length")))).otherwise(state["masks"])
        return F.struct((begin + length + 1).alias("at"), masks.alias("masks"))

    text = F.array_join(F.transform("turns", lambda one: F.concat(one["head"], one["body"], F.lit("\n"))), "")
    return parts.select("conv_id", "part", "speaker", text.alias("text"),
                        F.aggregate("turns", start, mask, lambda state: state["masks"]).alias("masks"),
                        F.size("turns").alias("n_turns"), F.size(F.filter("turns", lambda one: one["own"])).alias("n_own"))
