"""Preference pairs for training: one prompt and two completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; the role comes before and the text between the marks.
TURN_START, TURN_TEXT, TURN_END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.select("conv_id", turn.alias("each")).distinct().groupBy("conv_id").agg(F.array_sort(F.collect_list("each")).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_TEXT))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _mask(turns: Column) -> Column:
    """Start and end (exclusive, in characters) of what is trained: texts and end marks of the assistant."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables that share a ``conv_id``.

    The longest run of first turns that are equal in role and text is the prompt and is rendered once; what
    follows in each is a completion.  Returns ``conv_id``, ``prompt_turns``, ``prompt``, ``chosen``,
    ``rejected`` and for both completions a mask: the spans to train on, which are the assistant's words.

    Turns go by ``turn``, then role and text; repeated rows count once.  A NULL role is rendered as
    ``unknown`` and a NULL text as an empty one.  Equal conversations have empty completions.  Conversations
    that only one table has, and rows without a conv_id, make no pair.  Other columns are ignored.
    """
    both = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    plain = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    equal = F.zip_with("good", "bad", lambda x, y: F.coalesce(plain(x) == plain(y), F.lit(False)) & x.isNotNull() & y.isNotNull())
    first_other = F.array_position(equal, False)
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("good")).cast("int")
    cut = both.withColumn("prompt_turns", shared).select(
        "conv_id",
        "prompt_turns",
        F.expr("slice(good, 1, prompt_turns)").alias("start"),
        F.expr("slice(good, prompt_turns + 1, size(good))").alias("good"),
        F.expr("slice(bad, prompt_turns + 1, size(bad))").alias("bad"),
    )
    return cut.select(
        "conv_id",
        "prompt_turns",
        _render(F.col("start")).alias("prompt"),
        _render(F.col("good")).alias("chosen"),
        _render(F.col("bad")).alias("rejected"),
        _mask(F.col("good")).alias("chosen_mask"),
        _mask(F.col("bad")).alias("rejected_mask"),
    )
