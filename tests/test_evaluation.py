"""Ranking metrics against brute-force Python on small scored sets."""

import random

import pytest
from pyspark.sql import functions as F

from caseload.operators import evaluation as E


def scored_example(spark):
    labels = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
    return spark.createDataFrame([(f"p{i:02d}", lab, 1.0 - i / 100) for i, lab in enumerate(labels)],
                                 "ssn string, label int, score double")


def test_precision_recall_and_accuracy_example(spark):
    table = E.precision_recall(scored_example(spark))
    p = E.precision_at_k(table, 0.3).collect()[0]
    assert p["cutoff"] == 3
    assert p["precision"] == pytest.approx(2 / 3) and p["recall"] == pytest.approx(0.5)
    a = E.accuracy_at_k(table, 0.3).collect()[0]
    assert a["accuracy"] == pytest.approx(0.6)


def test_cutoff_truncates_in_double_precision(spark):
    n = spark.range(1).select(F.lit(100).alias("n"))
    assert n.select(E.cutoff_for(F.col("n"), 0.29)).collect()[0][0] == 28


def test_cutoff_zero_gives_null_metrics(spark):
    table = E.precision_recall(scored_example(spark).limit(5))
    p = E.precision_at_k(table, 0.1).collect()[0]
    assert p["cutoff"] == 0 and p["precision"] is None and p["recall"] is None
    assert E.accuracy_at_k(table, 0.1).collect()[0]["accuracy"] is None


def test_recall_reaches_one_at_full_depth(spark):
    table = E.precision_recall(scored_example(spark)).orderBy("rank").collect()
    assert table[-1]["recall"] == 1.0 and table[-1]["k"] == 1.0


def test_confusion_matrix_cells_and_kappa(spark):
    df = spark.createDataFrame([("a", 1, 0.9), ("b", 1, 0.5), ("c", 0, 0.85), ("d", 0, 0.1), ("e", 0, 0.2)],
                               "ssn string, label int, score double")
    r = E.confusion_matrix(df, 0.8).collect()[0]
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (1, 1, 2, 1)
    pe = (2 * 2 + 3 * 3) / 25
    assert r["kappa"] == pytest.approx((0.6 - pe) / (1 - pe))
    assert r["balanced_accuracy"] == pytest.approx((0.5 + 2 / 3) / 2)


def test_baseline_comparison_has_three_rankings(spark):
    out = {r["ranking"]: r["precision"] for r in E.baseline_comparison(scored_example(spark), 0.3).collect()}
    assert set(out) == {"model", "random", "base_rate"}
    assert out["base_rate"] == pytest.approx(0.4)


def test_pr_curve_grid(spark):
    curve = E.pr_curve(E.precision_recall(scored_example(spark)), 100).collect()
    assert len(curve) == 91 and min(r["rank"] for r in curve) == 1


def test_sample_takes_an_exact_share_of_whole_people(spark):
    from caseload.operators.sampling import sample_entities
    rows = [(f"p{i:03d}", w) for i in range(250) for w in range(3)]
    df = spark.createDataFrame(rows, "ssn string, w int")
    s = sample_entities(df, 0.02, 42).collect()
    people = {r["ssn"] for r in s}
    assert len(people) == 5 and len(s) == 15
    import hashlib
    expect = sorted((hashlib.md5(f"42:p{i:03d}".encode()).hexdigest(), f"p{i:03d}") for i in range(250))[:5]
    assert people == {p for _, p in expect}
