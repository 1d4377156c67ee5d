"""Evaluating ranked predictions: confusion matrices, precision and recall at the top k%."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.hashing import random_score
from caseload.operators.ranking import global_rank, rank_within


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).cast("double")


def confusion_matrix(scored: DataFrame, threshold: float = 0.8, label: str = "label",
                     score: str = "score") -> DataFrame:
    """Cells and rates at a fixed threshold, class 1 positive; zero denominators give null."""
    pred = F.col(score) > threshold
    y = F.col(label) == 1
    cells = scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                       F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    pe = _div((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    out = (cells.withColumn("accuracy", _div(tp + tn, n))
           .withColumn("sensitivity", _div(tp, tp + fn))
           .withColumn("specificity", _div(tn, tn + fp))
           .withColumn("ppv", _div(tp, tp + fp))
           .withColumn("npv", _div(tn, tn + fn))
           .withColumn("balanced_accuracy", ((F.col("sensitivity") + F.col("specificity")) / 2).cast("double"))
           .withColumn("kappa", F.when(F.lit(1.0) - pe != 0, (F.col("accuracy") - pe) / (F.lit(1.0) - pe))
                       .cast("double")))
    return out.select(*[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
                      "accuracy", "sensitivity", "specificity", "ppv", "npv", "balanced_accuracy", "kappa")


def score_order(score: str = "score", entity: str = "ssn") -> list[Column]:
    """Falling score, ties broken by the entity id so the order is total."""
    return [F.col(score).desc_nulls_last(), F.col(entity).asc()]


def random_order(entity: str = "ssn", seed: int = 42) -> list[Column]:
    """A repeatable random order: MD5 of '<seed>:<id>', then the id."""
    return [random_score(entity, seed).asc(), F.col(entity).asc()]


def precision_recall(scored: DataFrame, order: list[Column] | None = None, label: str = "label",
                     entity: str = "ssn") -> DataFrame:
    """Per row in ranking order: rank, hits so far, precision, recall and k = rank / n.

    Ranks come from a range-partitioned global numbering, so no step puts
    all rows in one task and the result does not depend on partitioning.
    """
    order = order or score_order(entity=entity)
    ranked = global_rank(scored, order, "rank", running={"hits": F.col(label).cast("long")})
    totals = scored.agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col(label).cast("long")).alias("__pos"))
    return (ranked.crossJoin(F.broadcast(totals))
            .withColumn("precision", (F.col("hits") / F.col("rank")).cast("double"))
            .withColumn("recall", _div(F.col("hits").cast("double"), F.col("__pos").cast("double")))
            .withColumn("k", (F.col("rank") / F.col("__n")).cast("double"))
            .drop("__n", "__pos"))


def cutoff_for(n: Column, k: float) -> Column:
    """trunc(k x n) in double precision (0.29 x 100 gives 28)."""
    return (F.lit(float(k)) * n.cast("double")).cast("bigint")


def at_cutoff(table: DataFrame, k: float) -> DataFrame:
    """One row: k, cutoff and the precision and recall at rank = cutoff (null when 0)."""
    n = table.agg(F.count(F.lit(1)).alias("__n")).withColumn("cutoff", cutoff_for(F.col("__n"), k))
    at = table.select(F.col("rank").alias("cutoff"), "precision", "recall", F.col("score").alias("__score"))
    return (n.join(at, "cutoff", "left")
            .select(F.lit(float(k)).alias("k"), F.col("cutoff").cast("bigint"), "precision", "recall", "__score"))


def precision_at_k(table: DataFrame, k: float = 0.1) -> DataFrame:
    return at_cutoff(table, k).drop("__score")


def accuracy_at_k(table: DataFrame, k: float = 0.1, label: str = "label", score: str = "score") -> DataFrame:
    """Accuracy when rows scored strictly above the score at rank cutoff are predicted 1."""
    cut = at_cutoff(table, k).select("k", "cutoff", F.col("__score").alias("threshold"))
    acc = (table.crossJoin(F.broadcast(cut.select("threshold")))
           .agg(F.avg(((F.col(score) > F.col("threshold")).cast("int") == F.col(label)).cast("double"))
                .alias("__acc")))
    return (cut.crossJoin(acc)
            .select("k", F.col("threshold").cast("double"),
                    F.when(F.col("cutoff") > 0, F.col("__acc")).cast("double").alias("accuracy")))


def compare_rankings(scores: DataFrame, k: float = 0.1, by: str = "model") -> DataFrame:
    """Per model: n_test, cutoff, and accuracy, precision and recall at the top k share of its ranking.

    All models are ranked in one pass. A prediction is 1 only above the score
    at the cutoff. The three rates are null when the cutoff is 0, recall also
    without any label 1.
    """
    ranked = rank_within(scores, by, score_order(), size_col="n_test").withColumn("cutoff", cutoff_for(F.col("n_test"), k))
    top = F.col("rank") <= F.col("cutoff")
    tops = ranked.groupBy(by, "n_test", "cutoff").agg(
        F.sum(F.when(top, F.col("label")).otherwise(0)).alias("hits"), F.sum("label").alias("positives"),
        F.max(F.when(F.col("rank") == F.col("cutoff"), F.col("score"))).alias("threshold"))
    right = (F.col("score") > F.col("threshold")).cast("int") == F.col("label")
    accuracy = (scores.join(F.broadcast(tops.select(by, "threshold")), by)  # a row per model
                .groupBy(by).agg(F.avg(right.cast("double")).alias("accuracy")))
    return tops.join(accuracy, by).select(
        by, "n_test", "cutoff", "accuracy", _div(F.col("hits"), F.col("cutoff")).alias("precision"),
        F.when(F.col("cutoff") > 0, _div(F.col("hits"), F.col("positives"))).alias("recall"))


def baseline_comparison(scored: DataFrame, k: float = 0.1, seed: int = 42, label: str = "label",
                        entity: str = "ssn", model_table: DataFrame | None = None) -> DataFrame:
    """Precision at k for the model order, a seeded random order, and the base rate."""
    model = model_table if model_table is not None else precision_recall(scored, label=label, entity=entity)
    rand = precision_recall(scored.withColumn("score", F.lit(0.0)), random_order(entity, seed), label, entity)
    base = scored.agg(F.avg(F.col(label).cast("double")).alias("precision"))
    return (precision_at_k(model, k).select(F.lit("model").alias("ranking"), "precision")
            .unionByName(precision_at_k(rand, k).select(F.lit("random").alias("ranking"), "precision"))
            .unionByName(base.select(F.lit("base_rate").alias("ranking"), F.col("precision").cast("double"))))


def pr_curve(table: DataFrame, points: int = 100) -> DataFrame:
    """Precision and recall at k = g / points for g = 1..points, where trunc(k x n) >= 1."""
    spark = table.sparkSession
    n = table.agg(F.count(F.lit(1)).alias("__n"))
    grid = (spark.range(1, points + 1).select((F.col("id") / F.lit(float(points))).alias("k"))
            .crossJoin(F.broadcast(n))
            .withColumn("rank", (F.col("k") * F.col("__n").cast("double")).cast("bigint"))
            .where(F.col("rank") >= 1))
    return (grid.join(table.select("rank", "precision", "recall"), "rank", "left")
            .select(F.col("k").cast("double"), "rank", "precision", "recall"))
