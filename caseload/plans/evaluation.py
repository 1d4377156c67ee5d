"""Evaluation jobs over a fixed scored test cohort.

The score here is the person's mean weekly pay over the label window in
thousands (0 when unknown), a transparent ranking whose metrics can be
checked exactly; the fitted models are evaluated the same way in
`modeling.py`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import cohort as C
from caseload.operators import disclosure as D
from caseload.operators import evaluation as E
from caseload.plans import features as P
from caseload.plans import inputs as I


def pay_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-cohort labels with score = mean pay in the label window / 1000 (0 when null)."""
    labels = C.duration_label(P.repaired_rows(spark, data_dir), I.HORIZON, I.MIN_PERIODS) \
        .where(F.col("cohort") == "cohort2").select("ssn", "label")
    snap = P.snapshot(spark, data_dir).where(F.col("cohort") == "cohort2").select("ssn", "avg_total_pay")
    return (labels.join(snap, "ssn", "left")
            .select("ssn", "label", F.coalesce(F.col("avg_total_pay") / 1000, F.lit(0.0)).cast("double")
                    .alias("score")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and rates at score threshold 0.8, class 1 positive."""
    return E.confusion_matrix(pay_scored(spark, data_dir), I.SCORE_THRESHOLD)


def pr_table(spark, d):
    return E.precision_recall(pay_scored(spark, d))


def precision_recall_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every rank of the scored test cohort."""
    return pr_table(spark, data_dir).select("ssn", F.col("rank").cast("bigint"), "label", "score", "precision",
                                            "recall", "k")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall in the top 10% of the ranking."""
    return E.precision_at_k(pr_table(spark, data_dir), I.TOP_SHARE)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 10% for the score, a seeded random order and the base rate."""
    scored = pay_scored(spark, data_dir)
    return E.baseline_comparison(scored, I.TOP_SHARE, I.SEED)


def accuracy_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy with the score at the top-10% cutoff as a strict threshold."""
    return E.accuracy_at_k(pr_table(spark, data_dir), I.TOP_SHARE)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on a 100-point grid of k."""
    return E.pr_curve(pr_table(spark, data_dir), 100)


def score_histogram_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin score histogram with bins under ten people blanked."""
    return D.safe_histogram(pay_scored(spark, data_dir), "score")
