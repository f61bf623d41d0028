"""Plan shapes: filters reach the scans, deploy plans stay in the JVM (no
Python functions) and contain no Cartesian products."""

import os

from wharf.plans import deploy_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_environment_filters_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(deploy_jobs.deploy_environment_actions(spark, base))
    assert "PushedFilters: [IsNotNull(repository_directory), EqualTo(repository_directory" in plan
    assert "EqualTo(workspace_id" in plan


def test_deploy_plans_have_no_python_or_cartesian_steps(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (
        deploy_jobs.deploy_all_environment_actions,
        deploy_jobs.deploy_all_environment_summaries,
        deploy_jobs.deploy_mode_matrix,
        deploy_jobs.definition_drift,
        deploy_jobs.deploy_validation_report,
    ):
        plan = plan_text(job(spark, base))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_scans_read_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(deploy_jobs.deploy_validation_report(spark, base))
    assert "definition" not in plan
