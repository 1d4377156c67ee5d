"""Approximate jobs against exact brute-force counts and ranks on the test tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from caseload.plans import cross_sections
from caseload.plans import inputs as I


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_claimants_within_five_percent_and_exact_when_small(spark, folder):
    approx = {r["week_end_date"]: r["n_people_approx"]
              for r in cross_sections.approx_weekly_claimants(spark, folder).collect()}
    exact = {r["week_end_date"]: r["n_people"] for r in cross_sections.weekly_claimants(spark, folder).collect()}
    assert set(approx) == set(exact)
    for week, n in exact.items():
        if n < 100:
            assert approx[week] == n
        else:
            assert abs(approx[week] - n) <= 0.05 * n


def test_approx_quantiles_are_values_near_the_exact_rank(spark, folder):
    got = {r["week_end_date"]: r for r in cross_sections.approx_weekly_pay_quantiles(spark, folder).collect()}
    rows = (I.stock_rows(spark, folder).where(F.col("total_pay").isNotNull())
            .groupBy("week_end_date").agg(F.sort_array(F.collect_list("total_pay")).alias("v")).collect())
    assert set(got) == {r["week_end_date"] for r in rows}
    for r in rows:
        values, n = r["v"], len(r["v"])
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            v = got[r["week_end_date"]][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (col, v)
            assert min(abs(pos - target) for pos in positions) <= max(0.01 * n, 0) + 1e-9 or \
                positions[0] <= target <= positions[-1]
