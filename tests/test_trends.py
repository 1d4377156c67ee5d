"""Flows, medians, trend lines and publishable tables: worked cases, and laws that hold over the tables."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from caseload.operators import disclosure
from caseload.plans import cohorts, cross_sections
from caseload.plans import inputs as I


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_small_groups_merge_until_they_are_large_enough(spark):
    rows = [(f"{g}{i}", g) for g, n in (("a", 30), ("b", 12), ("c", 11), ("d", 3), (None, 4)) for i in range(n)]
    merged = disclosure.merge_small_groups(spark.createDataFrame(rows, "ssn string, g string"), "g")
    assert {r.g: r["count"] for r in merged.groupBy("g").count().collect()} == {"a": 30, "b": 12, "Other": 18}
    large = spark.createDataFrame(rows[:53], "ssn string, g string")
    assert disclosure.merge_small_groups(large, "g").where("g = 'Other'").count() == 0


def test_flows_add_up(spark, folder):
    flows = {r.week_end_date: r for r in cross_sections.weekly_claimant_flows(spark, folder).collect()}
    totals = {r.week_end_date: r.n_people for r in cross_sections.weekly_claimants(spark, folder).collect()}
    assert {w: r.n_people for w, r in flows.items()} == totals
    for week, row in flows.items():
        assert row.n_people == row.n_continued + row.n_returned + row.n_first
        before = totals.get(week - dt.timedelta(7))
        assert before is None or before == row.n_continued + row.n_left


def test_weekly_median_is_exact(spark, folder):
    pay = defaultdict(list)
    for r in I.stock_rows(spark, folder).select("week_end_date", "total_pay").collect():
        pay[r.week_end_date].append(r.total_pay)
    found = {r.week_end_date: (r.median_pay, r.n_people) for r in cross_sections.weekly_median_pay(spark, folder).collect()}
    assert found == {w: (None if None in p else statistics.median(p), len(p)) for w, p in pay.items()}


def test_demographic_table_hides_small_cells(spark, folder):
    rows = cross_sections.publishable_weekly_demographics(spark, folder).collect()
    assert {r.status for r in rows} <= {"primary", "secondary", "shown"}
    assert all((r.shown_n or 0) >= 10 if r.status == "shown" else r.shown_n is None for r in rows)


def test_trend_chart_marks_the_peaks(spark, folder):
    rows = cross_sections.industry_trend_chart(spark, folder).collect()
    series = {r.industry_group for r in rows}
    assert {r["rank"] for r in rows} == set(range(1, len(series) + 1))
    assert len({r.week_end_date for r in rows if r.is_peak}) == 1
    for name in series:
        own = [r for r in rows if r.industry_group == name]
        assert [r.n_people for r in own if r.is_own_peak] == [max(r.n_people for r in own)]
    cut = cross_sections.industry_trend_chart(spark, folder, "2020-05-01", "2020-05-31").collect()
    assert {tuple(r) for r in cut} == {tuple(r) for r in rows if r.week_end_date.strftime("%Y-%m") == "2020-05"}


def test_wage_bands_and_two_week_periods_cover_the_cohort(spark, folder):
    bands = cohorts.exit_curve_by_prior_wage_band(spark, folder).collect()
    whole = cohorts.cohort_exit_curve(spark, folder).first().cohort_start_pop
    assert sum(dict((r.wage_band, r.cohort_start_pop) for r in bands).values()) == whole
    rates = cohorts.two_week_exit_rates(spark, folder).collect()
    assert all(r.claimant_count >= 10 and (r.total_exits == 0 or r.total_exits >= 10) for r in rates)
    assert all(r.exit_pct == r.total_exits / r.cohort_start_pop for r in rates)
