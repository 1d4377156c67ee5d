"""Every exactly determined job equals its DuckDB statement on the small and the odd tables."""

import importlib
import os

import pytest

from caseload.plans.reference_sql import ORACLE_SQL
from tests.compare import compare, duckdb_views

MODULES = [importlib.import_module(f"caseload.plans.{m}")
           for m in ("loading", "cross_sections", "cohorts", "features", "evaluation", "outcomes")]


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_views(path)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    diff = compare(job(name)(spark, path), con, ORACLE_SQL[name])
    assert diff is None, diff
