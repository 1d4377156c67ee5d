"""Randomised properties over small generated tables (kept to a few examples: each runs Spark jobs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseload.operators import cohort as C
from caseload.operators import disclosure as D
from caseload.operators import evaluation as E

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

people = st.lists(st.tuples(st.integers(0, 30), st.integers(-1, 8), st.sampled_from(["a", "b", None])),
                  min_size=1, max_size=60)


@SETTINGS
@given(rows=people, parts=st.integers(1, 7))
def test_exit_curve_properties(spark, rows, parts):
    df = spark.createDataFrame([(f"p{p}", w, g) for p, w, g in rows], "ssn string, week_number int, g string") \
        .repartition(parts)
    curve = C.exit_curve(df, ["g"]).collect()
    again = C.exit_curve(df.repartition(1), ["g"]).collect()
    assert sorted(map(tuple, curve), key=str) == sorted(map(tuple, again), key=str)
    for r in curve:
        assert abs(r["stay_pct"] + r["exit_pct"] - 1) < 1e-12
        assert r["week_number"] >= 1 and r["claimant_count"] <= r["cohort_start_pop"]
        if r["week_number"] == 1:
            assert r["claimant_count"] == r["cohort_start_pop"]


@SETTINGS
@given(labels=st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.2, 0.5, 0.9])), min_size=1,
                        max_size=80), parts=st.integers(1, 5), k=st.floats(0.01, 1.0))
def test_precision_at_k_matches_brute_force(spark, labels, parts, k):
    rows = [(f"s{i:03d}", lab, sc) for i, (lab, sc) in enumerate(labels)]
    df = spark.createDataFrame(rows, "ssn string, label int, score double").repartition(parts)
    got = E.precision_at_k(E.precision_recall(df), k).collect()[0]
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    cutoff = int(k * len(rows))
    assert got["cutoff"] == cutoff
    if cutoff == 0:
        assert got["precision"] is None
    else:
        hits = sum(r[1] for r in ordered[:cutoff])
        assert abs(got["precision"] - hits / cutoff) < 1e-12
        pos = sum(r[1] for r in rows)
        assert (got["recall"] is None) if pos == 0 else abs(got["recall"] - hits / pos) < 1e-12


@SETTINGS
@given(counts=st.lists(st.one_of(st.none(), st.integers(0, 40)), min_size=1, max_size=30))
def test_no_published_cell_rests_on_one_to_nine(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "id int, n int")
    shown = D.suppress_small_cells(df, "n").collect()
    masked = D.mask_values(df, ["n"], "n").collect()
    assert all(r["n"] >= 10 for r in shown)
    assert len(masked) == len(counts) and all(r["n"] is None or r["n"] >= 10 for r in masked)
    audit = D.audit_cells(df, "n").collect()[0]
    assert audit["n_failing"] == sum(1 for c in counts if c is None or c < 10)
    assert audit["all_pass"] == (audit["n_failing"] == 0)
    assert df.where(F.col("n").isNotNull()).count() >= len(shown)
