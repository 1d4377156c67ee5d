"""Preference data for chat models, with built-in SQL functions only.

Two conversations, one preferred to the other, usually begin alike. The turns
they share become the prompt, written once; what follows becomes two
completions, in which only the assistant's words count for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _render(turn: Column) -> Column:
    """A turn between marks; a mark within its text is broken, so that no text can pose as a turn."""
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("<|end|>\n"))


def _completion(turns: Column) -> Column:
    """struct(text, trained): the rendered turns, and the (start, end) of what is learned, in code points."""
    def add(done: Column, turn: Column) -> Column:
        whole, begin = _render(turn), F.length(done["text"])
        head = F.length(F.coalesce(turn["role"], F.lit("unknown"))) + 5  # the opening mark and its line end
        span = F.array(F.struct((begin + head).alias("start"), (begin + F.length(whole) - 1).alias("end")))
        return F.struct(F.concat(done["text"], whole).alias("text"),
                        F.when(turn["role"] == TRAINED_ROLE, F.concat(done["trained"], span))
                        .otherwise(done["trained"]).alias("trained"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit("").alias("text"), none.alias("trained")), add)


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: the prompt and two completions with the spans to learn.

    `turns` has a row per turn: the pair, `chosen` (true for the preferred
    side), turn, role and text. Turns count as shared if role and text agree
    (nulls agree) and all turns before them do. The spans reach from behind
    the assistant's opening mark to behind its end mark. Rows without a side
    are left out. A side without further turns has an empty completion; so do
    both sides of a pair of equal conversations. Turns come in the order of
    their numbers, those without a number first, equal numbers by role and
    text. A conversation must fit into a row, as its rendered text does.
    """
    def side(chosen: bool) -> Column:
        turn = F.when(F.col("chosen") == chosen, F.struct("turn", "role", "text"))
        return F.transform(F.sort_array(F.collect_list(turn)),
                           lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    sides = (turns.where("chosen is not null").groupBy(pair_col)
             .agg(side(True).alias("chosen"), side(False).alias("rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    agree = F.zip_with("chosen", "rejected",
                       lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_other = F.coalesce(F.array_position(F.slice(agree, F.lit(1), shorter), False), F.lit(0)).cast("int")
    shared = F.when(first_other > 0, first_other - 1).otherwise(shorter)

    def rest(name: str) -> Column:
        return _completion(F.slice(name, F.col("n_shared") + 1, F.size(name)))

    return (sides.withColumn("n_shared", shared)
            .select(pair_col, "n_shared",
                    F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), _render), "")
                    .alias("prompt"),
                    rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
            .select(pair_col, "n_shared", "prompt", F.col("chosen.text").alias("chosen"),
                    F.col("chosen.trained").alias("chosen_trained"), F.col("rejected.text").alias("rejected"),
                    F.col("rejected.trained").alias("rejected_trained")))
