"""Physical plans: no Python UDFs, copies collapse before the shuffle, filters reach the scan."""

import os

import pytest

from caseload.plans import cohorts, cross_sections, evaluation, features, loading

JOBS = [loading.dedupe_claim_weeks, loading.check_panel_key, loading.null_profile, loading.wage_key_conflicts,
        cross_sections.weekly_claimants_by_industry, cross_sections.weekly_claimants_by_demographic,
        cross_sections.fuzzy_median_pay, cross_sections.county_rate_map, cohorts.exit_curve_by_region,
        features.lagged_spend_features, features.claimant_snapshot, evaluation.confusion_matrix]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dedupe_collapses_copies_before_shuffling(spark, small):
    lines = [ln.strip() for ln in plan_text(loading.dedupe_claim_weeks(spark, small)).splitlines()]
    # Read bottom-up: the first operator above the scan side that is an aggregate must come before any exchange.
    ops = [ln for ln in reversed(lines) if "Exchange" in ln or "HashAggregate" in ln]
    assert "HashAggregate" in ops[0] and "Exchange hashpartitioning(ssn" in " ".join(ops)
    assert sum("Sort [" in ln for ln in lines) == 3


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns_and_push_filters(spark, small):
    text = formatted(cross_sections.weekly_claimants(spark, small))
    schemas = [ln for ln in text.splitlines() if ln.startswith("ReadSchema:")]
    assert schemas == ["ReadSchema: struct<ssn:string,week_end_date:date,sub_program_type:int,program_type:int>"]
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters:")][0]
    assert "GreaterThanOrEqual(week_end_date" in pushed and "EqualTo(program_type,1)" in pushed
