"""Rankings within large groups, lists of classifiers, entry features and what they are worth."""

import datetime as dt
import random

import pytest

from caseload.operators import evaluation as E
from caseload.operators import features as M


def scores_of(spark, models):
    draw = random.Random(2)
    rows = [(m, f"s{i:03}", int(draw.random() < 0.4), round(draw.random(), 1)) for i in range(90) for m in "abc"]
    return spark.createDataFrame([r for r in rows if r[0] in models], "model string, ssn string, label int, score double")


def test_models_compared_in_one_pass_equal_those_ranked_alone(spark):
    everything = {r.model: r for r in E.compare_rankings(scores_of(spark, "abc")).collect()}
    assert sorted(everything) == ["a", "b", "c"]
    for model in "ab":
        alone = scores_of(spark, model)
        table = E.precision_recall(alone)
        want, accuracy = E.precision_at_k(table).first(), E.accuracy_at_k(table).first().accuracy
        row = everything[model]
        assert (row.cutoff, row.precision, row.recall, row.accuracy) == (9, want.precision, want.recall, accuracy)
        assert E.compare_rankings(alone).first() == row  # other models change nothing
    few = E.compare_rankings(scores_of(spark, "a").limit(5)).first()
    assert (few.n_test, few.cutoff, few.accuracy, few.precision, few.recall) == (5, 0, None, None, None)


def test_later_weeks_change_no_entry_feature(spark):
    start = dt.date(2020, 10, 3)
    columns = ("ssn string, week_end_date date, byr_start_week date, gender int, race int, ethnicity int, disability int, "
               "education int, naics_code string, occupation_code string, wages_2019 double, county_fips_code string, "
               "birth_date date, weekly_benefit_amount int, total_pay int")
    first = [("a", start, start, 1, 1, 2, 2, 14, "722511", None, None, "043", dt.date(1980, 5, 1), 300, 250),
             ("b", start, start, 2, None, 1, 1, 21, None, "35", 9.5, "001", None, None, None)]
    later = [("a", start + dt.timedelta(7), start, 2, 2, 1, 1, 3, "111111", "11", 7.0, "001", dt.date(1990, 1, 1), 1, 999)]
    weekly = spark.createDataFrame([("043", start - dt.timedelta(28), 0.5), ("043", start, 9.0)],
                                   "county_fips_code string, week_end_date date, avg_spend double")
    groups = spark.createDataFrame([("72", "72", "Food")], "naics_maj_code string, naics_maj_code_rv string, naics_maj_desc_rv string")
    found = [{r.ssn: r for r in M.entry_features(spark.createDataFrame(rows, columns), groups, weekly, ["ssn"]).collect()}
             for rows in (first, first + later)]
    assert found[0] == found[1]
    a, b = found[0]["a"], found[0]["b"]
    assert (a.age, a.first_pay, a.spend_4, a.spend_4_missing, a.spend_8_missing, a.wages_2019_missing) == (40, 250, 0.5, 0, 1, 1)
    assert (a.industry, b.industry, b.age_missing, b.first_pay_missing, b.wages_2019) == ("72", "Unknown", 1, 1, 9.5)
