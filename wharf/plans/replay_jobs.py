"""Replay every environment's succeeded deploy runs against the change feed:
the states they leave, and the history of releases with their action counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.columns import is_listed, utc_day
from wharf.operators.changefeed import EVENT_ID, item_sequence, main_events, with_payload
from wharf.operators.fleet import identity_counts
from wharf.operators.replay import (
    block_max,
    lookup_rank,
    membership_changes,
    membership_flips,
    rank_intervals,
    release_counts,
    run_positions,
    source_sizes,
    sparse_table,
)
from wharf.operators.sequence import ordered_sequence
from wharf.operators.settings import resolve_settings
from wharf.plans.common import load
from wharf.session import checkpoint_dir, stage
from wharf.sources.tables import ITEM_COLUMNS, SCHEMAS

REPLAY_SCHEMA = T.StructType([T.StructField("environment", T.StringType()), *SCHEMAS["published_items"].fields])
SCOPE = "item_types_in_scope"


def replayable_environments(cfg: DataFrame, published: DataFrame) -> DataFrame:
    """Environments a replay can run for: all settings present, a workspace of
    their own, and no repeated identity among their current in-scope rows."""
    settings = resolve_settings(cfg)
    sharing = settings.where(F.col("workspace_id").isNotNull()).groupBy("workspace_id").agg((F.count(F.lit(1)) - 1).alias("shared_with"))
    repeated = (
        identity_counts(published, "workspace_id").where("n > 1")
        .join(settings.select("environment", "workspace_id", SCOPE), "workspace_id")
        .where(is_listed(SCOPE, "item_type")).select("environment").distinct()
    )
    ok = F.col("repository_directory").isNotNull() & F.col(SCOPE).isNotNull() & (F.col("shared_with") == 0)
    return settings.join(sharing, "workspace_id").where(ok).select(*settings.columns).join(repeated, "environment", "left_anti")


def replayable_runs(runs: DataFrame, envs: DataFrame, commits: DataFrame, flips: DataFrame) -> DataFrame:
    """Succeeded runs that can be rebuilt, with the latest time ``t`` of their
    commit: those whose commit is in the feed and whose source has items."""
    commit_time = commits.groupBy("commit_id").agg(F.max("committed_at").alias("t"))
    known = (
        runs.where(F.col("status") == "succeeded")
        .select("environment", "run_id", "queued_at", "commit_id", "finished_at")
        .join(envs.select("environment", "repository_directory"), "environment")
        .join(commit_time, "commit_id")
    )
    filled = source_sizes(flips, known.select("repository_directory", "t")).where("items > 0")
    return known.join(filled.select("repository_directory", "t"), ["repository_directory", "t"], "left_semi")


def deploy_release_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every release written per environment with its action counts.

    Replays each environment's succeeded runs as ``replay_successful_runs`` does,
    but counts only: items that join or leave a source between two runs are
    found once, and all counts are running sums over them."""
    checkpoint_dir(spark)
    cfg, commits, runs, pub = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs", "published_items")
    envs, _ = stage(replayable_environments(cfg, pub), "history-envs")
    flips, _ = stage(membership_flips(commits), "history-flips")
    replayed = replayable_runs(runs, envs, commits, flips)
    ordered = ordered_sequence(replayed, ["environment"], ["queued_at", "run_id"], F.date_trunc("day", "queued_at"), prev=["t"])
    ordered, _ = stage(ordered.withColumnRenamed("seq_pos", "q"), "history-runs")
    scope = envs.select("environment", "repository_directory", SCOPE)
    scoped = flips.join(scope, "repository_directory").where(is_listed(SCOPE, "item_type")).drop(SCOPE)
    first_day = flips.agg(F.min(utc_day("at"))).first()[0]
    changes, _ = stage(membership_changes(ordered, scoped, first_day), "history-changes")
    current = pub.join(envs.select("environment", "workspace_id", SCOPE), "workspace_id").where(is_listed(SCOPE, "item_type"))
    switches = envs.select("environment", (~F.col("publish_skip")).alias("publish"), (~F.col("unpublish_skip")).alias("unpublish"))
    return release_counts(ordered.select("environment", "q", "run_id", "commit_id", "finished_at"), changes, current, switches)


def replay_successful_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final workspace state of every environment after replaying its
    succeeded runs in queue order.

    Each run deploys, with the environment's switches, the main-branch state
    of its directory at its commit's time (the latest committed_at of the
    commit), onto the state the previous run left; the first run starts from
    the published state.  Runs whose commit is missing or unknown to the feed,
    or whose source is empty, are left out.  Rebuilt rows take display name,
    definition, commit and time from the feed, and logical id, binding and
    revision from ``item_revisions``, null where it has no row.
    """
    checkpoint_dir(spark)
    cfg, commits, runs, pub, revisions = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs", "published_items", "item_revisions")
    # Small (one row per environment) and read four times: compute it once.
    envs, _ = stage(replayable_environments(cfg, pub), "replay-envs")
    replayed = replayable_runs(runs, envs, commits, membership_flips(commits)).select("environment", "run_id", "queued_at", "t")
    positions, _ = stage(run_positions(replayed), "replay-runs")
    totals = positions.groupBy("environment").agg(F.count(F.lit(1)).alias("n"))
    max_n = totals.agg(F.max("n")).first()[0]
    if not max_n:
        return spark.createDataFrame([], REPLAY_SCHEMA)
    first_day = commits.agg(F.min(utc_day("committed_at"))).first()[0]
    intervals = rank_intervals(positions, first_day)
    table = sparse_table(positions, max_n)

    active = envs.join(totals, "environment").select(
        "environment", "workspace_id", "repository_directory", SCOPE, "n",
        (~F.col("publish_skip")).alias("publish"), (~F.col("unpublish_skip")).alias("unpublish"),
    )
    seq = item_sequence(main_events(commits), next_=["committed_at"])
    versions = seq.where(F.col("change_kind") != "deleted").select(
        "repository_directory", "item_type", "item_key",
        F.col("committed_at").alias("valid_from"), F.col("next_committed_at").alias("valid_to"), "commit_id", "committed_at",
    )
    # Sequence and look-ups sort the same rows; apart, no task holds both.
    versions, _ = stage(versions, "replay-versions")
    scoped = versions.join(active.select("environment", "repository_directory", SCOPE), "repository_directory").where(
        is_listed(SCOPE, "item_type")
    )
    ranked = lookup_rank(scoped, "valid_from", intervals, totals, "r_from")
    ranked = lookup_rank(ranked, "valid_to", intervals, totals, "r_to")
    ranked = ranked.withColumn("lo", F.col("r_from") + 1).withColumn("hi", F.col("r_to"))
    ranked = block_max(ranked, "lo", "hi", table, "last_run")
    version = F.struct("last_run", "commit_id", "committed_at", "repository_directory")
    items = ranked.groupBy("environment", "item_type", "item_key").agg(
        F.sum(F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(0))).alias("present"),
        F.max(F.when(F.col("last_run").isNotNull(), version)).alias("src"),
    )
    # Read by the rebuilt and by the kept rows.
    items, _ = stage(items, "replay-items")

    current = pub.join(active.select("environment", "workspace_id", SCOPE), "workspace_id")
    current = current.select(
        "environment", "item_type", "item_key", is_listed(SCOPE, "item_type").alias("in_scope"),
        F.struct(*[c for c in ITEM_COLUMNS if c not in ("item_type", "item_key")]).alias("cur"),
    )
    inside = current.where("in_scope").drop("in_scope")
    outside = current.where(~F.col("in_scope")).drop("in_scope")
    switches = active.select("environment", "workspace_id", "n", "publish", "unpublish")
    pub_on, unpub_on = F.col("publish"), F.col("unpublish")
    take_source = pub_on & F.col("src").isNotNull() & (~unpub_on | (F.col("src.last_run") == F.col("n")))
    keep_current = (
        F.when(pub_on & unpub_on, F.lit(False))
        .when(pub_on, F.col("src").isNull())
        .when(unpub_on, F.coalesce(F.col("present"), F.lit(0)) == F.col("n"))
        .otherwise(F.lit(True))
    )
    taken = items.join(switches, "environment").where(take_source).select(
        "environment", "workspace_id", "item_type", "item_key", "src.commit_id", "src.committed_at", "src.repository_directory"
    ).join(revisions.dropDuplicates(EVENT_ID).select(*EVENT_ID, "logical_id", "depends_on", "revision"), EVENT_ID, "left")
    rebuilt = with_payload(taken, main_events(commits), ["display_name", "definition"])
    met = inside.join(items, ["environment", "item_type", "item_key"], "left").join(switches, "environment")
    kept = met.where(~take_source & keep_current).select(
        "environment", "workspace_id", "item_type", "item_key", *[F.col(f"cur.{c}").alias(c) for c in ITEM_COLUMNS[2:]]
    )
    untouched = outside.join(active.select("environment", "workspace_id"), "environment").select(
        "environment", "workspace_id", "item_type", "item_key", *[F.col(f"cur.{c}").alias(c) for c in ITEM_COLUMNS[2:]]
    )
    cols = REPLAY_SCHEMA.fieldNames()
    return rebuilt.select(*cols).unionByName(kept.select(*cols)).unionByName(untouched.select(*cols))
