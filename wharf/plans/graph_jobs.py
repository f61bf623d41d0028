"""Dependency graph jobs over the repository snapshot (see
:mod:`wharf.operators.graph` for the pointer-doubling method)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.columns import is_listed
from wharf.operators.graph import LOC, cycles, graph_nodes, resolve_levels, upstream_counts
from wharf.operators.impact import change_times, dependency_paths, first_changes, snapshot_items
from wharf.plans.common import load
from wharf.session import checkpoint_dir


def _reach(spark: SparkSession, base_dir: str):
    checkpoint_dir(spark)
    (repo,) = load(spark, base_dir, "repo_items")
    return resolve_levels(graph_nodes(repo))


def dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish level of every item: hops to an item without dependency (null on or into a cycle)."""
    return _reach(spark, base_dir).nodes.select(LOC, "item_key", "item_type", "level")


def dependency_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items on a dependency cycle, with the cycle's length and smallest key."""
    return cycles(_reach(spark, base_dir))


def transitive_dependents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and transitive dependents of every item that has any."""
    reach = _reach(spark, base_dir)
    return upstream_counts(reach, cycles(reach))


def publish_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish order of every valid environment's deploy.

    The items a deploy creates or replaces, each with its ``wave``: its
    dependency level in the snapshot graph of the environment's directory,
    so publishing wave 0, then 1, ... never publishes an item before the item
    it binds to.  Items on or leading into a dependency cycle cannot be
    ordered: their wave is null and ``blocked`` is true.
    """
    from pyspark.sql import functions as F

    from wharf.plans.deploy_jobs import _fleet

    fleet = _fleet(spark, base_dir)
    moving = fleet.actions().where(F.col("action").isin("created", "replaced"))
    located = moving.join(fleet.settings.select("environment", LOC), "environment")
    levels = _reach(spark, base_dir).nodes.select(LOC, "item_key", F.col("level").alias("wave"))
    return located.join(levels, [LOC, "item_key"], "left").select(
        "environment", "item_type", "item_key", "action", "wave", F.col("wave").isNull().alias("blocked")
    )


def pending_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each environment, the in-scope items that changes made since its last
    succeeded deploy affect, with the nearest changed key and the steps to it.

    Environments without a directory or scope have no rows; those never deployed
    successfully count every change."""
    checkpoint_dir(spark)
    cfg, runs, commits, repo = load(spark, base_dir, "deploy_config", "deploy_runs", "item_commits", "repo_items")
    cutoff = runs.where("status = 'succeeded'").groupBy("environment").agg(F.max("queued_at").alias("cutoff"))
    envs = cfg.where(F.col(LOC).isNotNull() & F.col("item_types_in_scope").isNotNull()).join(cutoff, "environment", "left")
    items = snapshot_items(repo)
    scoped = items.join(envs.select("environment", LOC, "item_types_in_scope", "cutoff"), LOC).where(is_listed("item_types_in_scope", "item_type"))
    return first_changes(scoped.select("environment", LOC, "item_type", "item_key", "cutoff"), dependency_paths(items, change_times(commits)))
