"""Worked cohort examples and the disclosure rules on hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from caseload.operators import cohort as C
from caseload.operators import disclosure as D

def D2020(m, d):
    return dt.date(2020, m, d)


def worked_panel(spark):
    rows = []
    weeks = {1: ("03-07", ["03-07", "03-14", "03-21", "03-28"]), 2: ("03-28", ["03-28", "04-04", "04-11"]),
             3: ("03-28", ["03-28", "04-04"]), 4: ("04-04", ["04-04", "04-11"])}
    for p, (entry, present) in weeks.items():
        for w in present:
            rows.append((f"p{p}", dt.date.fromisoformat(f"2020-{w}"), dt.date.fromisoformat(f"2020-{entry}")))
    return spark.createDataFrame(rows, "ssn string, week_end_date date, byr_start_week date")


def test_cross_section_and_cohort_worked_case(spark):
    panel = worked_panel(spark).where(F.col("ssn") != "p4")
    assert panel.where(F.col("week_end_date") == D2020(3, 28)).select("ssn").distinct().count() == 3
    cohort = panel.where(F.col("byr_start_week") == D2020(3, 28))
    assert cohort.count() == 5 and cohort.select("ssn").distinct().count() == 2


def test_exit_curve_worked_case(spark):
    rows = C.assign_cohorts(worked_panel(spark), {"c": ["2020-03-28", "2020-04-04"]})
    rows = C.repair_entry(rows)
    numbers = {(r["ssn"], r["week_end_date"]): r["week_number"] for r in rows.collect()}
    assert numbers[("p2", D2020(4, 11))] == 3 and numbers[("p4", D2020(4, 11))] == 2
    curve = C.exit_curve(C.assign_cohorts(worked_panel(spark), {"c": ["2020-03-28", "2020-04-04"]}))
    got = sorted((r["week_number"], r["claimant_count"]) for r in curve.collect())
    assert got == [(1, 3), (2, 3), (3, 1)]
    assert all(abs(r["stay_pct"] + r["exit_pct"] - 1) < 1e-12 for r in curve.collect())


def test_exit_curve_null_group_keeps_its_denominator(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("b", None, 1), ("c", "x", 1)],
                                 "ssn string, g string, week_number int")
    got = {(r["g"], r["week_number"]): (r["claimant_count"], r["cohort_start_pop"])
           for r in C.exit_curve(rows, ["g"]).collect()}
    assert got == {(None, 1): (2, 2), (None, 2): (1, 2), ("x", 1): (1, 1)}


def test_duration_label_threshold(spark):
    rows = [("p12", "c", w) for w in range(1, 13)] + [("p13", "c", w) for w in range(1, 14)] + [("late", "c", 20)]
    df = spark.createDataFrame(rows, "ssn string, cohort string, week_number int")
    got = {r["ssn"]: (r["stay_weeks"], r["label"]) for r in C.duration_label(df).collect()}
    assert got == {"p12": (12, 0), "p13": (13, 1), "late": (0, 0)}


def test_fuzzy_median_examples(spark):
    vals = [1, 2, 3, 4, 10, 20, 30, 40, 50, 200]
    df = spark.createDataFrame([("a", f"p{i}", v) for i, v in enumerate(vals)] +
                               [("b", f"q{i}", v) for i, v in enumerate([1, 2, 3, 4, 10, 20, 30, 40, 200])],
                               "g string, ssn string, v int")
    got = {r["g"]: (r["p45"], r["p55"], r["fuzzy_median"]) for r in D.fuzzy_percentile(df, "v", ["g"]).collect()}
    assert [round(x, 9) for x in got["a"]] == [10.5, 19.5, 15.0]
    assert [round(x, 9) for x in got["b"]] == [7.6, 14.0, 10.8]


def test_secondary_suppression_hides_next_smallest(spark):
    cells = spark.createDataFrame([("w", "a", 4), ("w", "b", 12), ("w", "c", 30)], "wk string, g string, n_people int")
    got = {r["g"]: r["status"] for r in D.secondary_suppression(cells, ["wk"], "g").collect()}
    assert got == {"a": "primary", "b": "secondary", "c": "shown"}


def test_rate_rule_example(spark):
    df = spark.createDataFrame([(c, 100) for c in (100, 95, 90, 10, 9)], "claimant_count int, cohort_start_pop int")
    kept = sorted(r["claimant_count"] for r in D.suppress_rates(df, "claimant_count", "cohort_start_pop").collect())
    assert kept == [10, 90, 100]


def test_no_published_cell_has_one_to_nine_people(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 5, 9, 10, 11, 50, None])], "id int, n int")
    masked = D.mask_values(df, ["n"], "n").collect()
    assert all(r["n"] is None or r["n"] >= 10 for r in masked) and len(masked) == 8
    audit = D.audit_cells(df, "n").collect()[0]
    assert (audit["n_cells"], audit["n_failing"], audit["all_pass"]) == (8, 5, False)


def test_export_refuses_small_counts(spark, tmp_path):
    support = spark.createDataFrame([(12, 0), (9, 3)], "claimant_count int, total_exits int")
    try:
        D.export_bundle(support, support, str(tmp_path / "out"), ["claimant_count", "total_exits"],
                        zero_ok=["total_exits"])
        raised = False
    except ValueError:
        raised = True
    assert raised and not (tmp_path / "out").exists()


def test_histogram_bins_follow_interval_bounds(spark):
    scores = [0.0, 0.3, 0.29999, 0.7, 0.999, 1.0, 2.5, -0.1]
    df = spark.createDataFrame([(f"p{i}", s) for i, s in enumerate(scores)], "ssn string, score double")
    got = {r["bin"]: r["n_people"] for r in D.safe_histogram(df, "score").collect()}
    assert len(got) == 10
    assert got[0] == 1 and got[2] == 1 and got[3] == 1 and got[7] == 1 and got[9] == 3


def test_exact_percentiles_interpolate(spark):
    from caseload.operators.cross_section import exact_percentiles
    df = spark.createDataFrame([("g", v) for v in (1, 2, 3, 4, 10)], "k string, v int")
    r = exact_percentiles(df, "v", [0.5, 0.9], ["k"]).collect()[0]
    assert r["p50"] == 3.0 and abs(r["p90"] - 7.6) < 1e-9
