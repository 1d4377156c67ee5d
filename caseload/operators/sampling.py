"""Repeatable samples of whole entities (all rows of the chosen people)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.hashing import random_score
from caseload.operators.ranking import global_rank


def sample_entities(rows: DataFrame, fraction: float, seed: int, entity: str = "ssn") -> DataFrame:
    """All rows of the first round(n x fraction) people in a seeded MD5 order.

    People are numbered with the range-partitioned global rank, never in a
    single task, and selected with a semi join.
    """
    people = rows.select(entity).distinct()
    ranked = global_rank(people, [random_score(entity, seed).asc(), F.col(entity).asc()], "sample_rank")
    n = people.agg(F.count(F.lit(1)).alias("__n"))
    m = n.select(F.bround(F.col("__n") * F.lit(float(fraction)), 0).cast("bigint").alias("__m"))
    chosen = ranked.crossJoin(F.broadcast(m)).where(F.col("sample_rank") <= F.col("__m")).select(entity)
    return rows.join(chosen, entity, "left_semi")
