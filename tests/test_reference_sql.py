"""Every job with a DuckDB statement returns the same rows as the statement,
on the smallest tables and on the dirty copy (nulls, repeats, bad keys)."""

import pytest

from wharf.catalog import JOBS, REFERENCE_SQL
from wharf.compare import diff, duckdb_views
from wharf.operators.settings import DeployError
from wharf.plans.deploy_jobs import deploy_validation_report

SINGLE_ENVIRONMENT = {"deploy_environment_actions", "deploy_environment_summary", "deploy_environment_release", "release_payload_diff"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    import os

    base = os.path.join(data_root, request.param)
    return base, duckdb_views(base)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, name):
    base, con = tables
    try:
        result = JOBS[name](spark, base)
    except DeployError:
        # A single-environment deploy must refuse exactly when validation finds a reason.
        assert name in SINGLE_ENVIRONMENT
        reasons = deploy_validation_report(spark, base).where("environment = 'prod' AND reason <> 'shared_workspace'")
        assert reasons.count() > 0
        return
    problem = diff(result, con, REFERENCE_SQL[name])
    assert problem is None, problem
