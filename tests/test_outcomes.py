"""Worked cases of exhausted benefits, earnings around an event and reporting delays."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caseload.functions import dates
from caseload.operators import outcomes as O


def test_exhausted_people_stay_exhausted(spark):
    rows = [("a", "c", 1, 0), ("a", "c", 3, 1), ("a", "c", 5, 0),  # claims again after the final payment
            ("b", "c", 1, None), ("b", "c", 4, 1), ("b", "c", 6, 1), ("d", "c", 0, 1), ("e", "c", -1, 0), ("f", "x", 2, 0)]
    found = O.exhaustion_curve(spark.createDataFrame(
        rows, "ssn string, cohort string, week_number int, last_payment_indicator int")).collect()
    assert {(r.cohort, r.week_number): (r.n_exhausted, r.cohort_size) for r in found} == {
        ("c", 1): (1, 4), ("c", 3): (2, 4), ("c", 4): (3, 4), ("c", 5): (3, 4), ("c", 6): (3, 4), ("x", 2): (0, 1)}


def test_earnings_count_people_without_wages_but_no_uncovered_quarters(spark):
    wages = spark.createDataFrame(
        [("a", 2020, 4, "e1", Decimal(100)), ("a", 2020, 4, "e2", Decimal(50)), ("a", 2021, 2, "e1", Decimal(0)),
         ("b", 2021, 2, "e1", Decimal(-5)), ("b", 2021, 2, "e2", Decimal(3)), ("z", 2020, 3, "e1", None)],
        "ssn string, year int, quarter int, empr_no string, wage decimal(18,2)")
    people = spark.createDataFrame([("a", "c", dt.date(2020, 9, 26)), ("b", "c", dt.date(2020, 12, 31)),
                                    ("d", "c", dt.date(2020, 7, 1))], "ssn string, cohort string, last date")
    found = O.earnings_around(people, dates.quarter_of("last"), O.quarterly_earnings(wages)).collect()
    # The first quarter of 2021 has no wage file: only b's first quarter after and the others' second are missing.
    assert {r.distance: (r.n_people, r.n_paid, r.n_earning, float(r.total_earnings)) for r in found} == {
        -1: (1, 0, 0, 0.0), 0: (3, 0, 0, 0.0), 1: (2, 1, 1, 150.0), 2: (1, 1, 0, -2.0), 3: (2, 0, 0, 0.0)}


def test_only_the_earliest_batch_decides_when_a_week_is_known(spark):
    week = dt.date(2020, 4, 4)
    people = spark.createDataFrame([(p, week) for p in "abcd"], "ssn string, week_end_date date")
    raw = [("a", 2), ("a", 30), ("a", 2), ("b", 9), ("b", 60), ("c", 13), ("d", None), ("other", 1)]
    raw = spark.createDataFrame([(p, week, d and week + dt.timedelta(d)) for p, d in raw],
                                "ssn string, week_end_date date, batch_date date")
    found = O.reporting_delay(people, raw).orderBy("weeks_late").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 1, 1, 4, 0.25), (1, 2, 3, 4, 0.75)]
    assert O.reporting_delay(people, raw.where("ssn <> 'd'").withColumn("batch_date", F.col("week_end_date"))) \
        .first().known_share == 0.75
