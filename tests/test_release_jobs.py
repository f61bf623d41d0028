"""Jobs that write: the in-place table merge touches only deployed
workspaces, and the all-environment deploy writes its side outputs."""

import glob
import os

from wharf.compare import spark_rows
from wharf.operators.fleet import environment_checks, validity
from wharf.plans import deploy_jobs
from wharf.plans.common import load, run_dir


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_upsert_rewrites_only_deployed_workspaces(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = spark_rows(deploy_jobs.upsert_published_table(spark, base))
    table = os.path.join(local(run_dir(spark, "upsert_published_table", base, deploy_jobs.DEPLOY_TABLES)), "table")
    cfg, repo, pub = load(spark, base, *deploy_jobs.DEPLOY_TABLES)
    valid_ws = {r.workspace_id for r in validity(environment_checks(cfg, repo, pub)).where("valid").collect()}
    stamps = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(table, "workspace_id=*", "*.parquet"))}
    # A rerun over the same inputs: deployed workspaces are rewritten with
    # the same rows, every other workspace keeps its very files.
    second = spark_rows(deploy_jobs.upsert_published_table(spark, base))
    assert first == second
    for path, stamp in stamps.items():
        ws = os.path.basename(os.path.dirname(path)).split("=", 1)[1]
        if ws not in valid_ws:
            assert os.path.exists(path) and os.path.getmtime(path) == stamp


def test_all_environment_deploy_writes_side_outputs(spark, data_root):
    base = os.path.join(data_root, "odd")
    state = deploy_jobs.deploy_all_environments(spark, base)
    out = local(run_dir(spark, "deploy_all_environments", base, deploy_jobs.DEPLOY_TABLES))
    for part in ("invalid", "actions", "summaries", "releases", "manifest", "checks", "merged"):
        assert os.path.isdir(os.path.join(out, part)), part
    folders = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(out, "releases", "workspace_id=*"))}
    assert folders == {r.workspace_id for r in state.select("workspace_id").distinct().collect()}
    invalid = spark.read.parquet(os.path.join(out, "invalid"))
    assert invalid.count() > 0
    assert {r.environment for r in invalid.collect()}.isdisjoint({r.environment for r in state.select("environment").distinct().collect()})


def test_upsert_replaces_a_workspace_emptied_by_its_deploy(spark, tmp_path):
    # Made-up tables: environment "e" mirrors a directory whose only rows are
    # out of scope, so its workspace (only in-scope rows) ends up empty.
    base = str(tmp_path / "tables")
    from wharf.sources.tables import SCHEMAS

    cfg = spark.createDataFrame([("e", "ws-e", "dir", ["Report"], False, False)], SCHEMAS["deploy_config"])
    repo = spark.createDataFrame([("dir", "Other", 1, None, "x", None, None, 1, "c", None)], SCHEMAS["repo_items"])
    pub = spark.createDataFrame(
        [("ws-e", "Report", 2, None, "old", None, None, 1, "c", None), ("ws-other", "Report", 3, None, "keep", None, None, 1, "c", None)],
        SCHEMAS["published_items"],
    )
    for name, df in (("deploy_config", cfg), ("repo_items", repo), ("published_items", pub)):
        df.write.parquet(os.path.join(base, f"{name}.parquet"))
    result = deploy_jobs.upsert_published_table(spark, base)
    assert [(r.workspace_id, r.item_key) for r in result.collect()] == [("ws-other", 3)]
