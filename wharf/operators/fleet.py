"""Deploy many environments in one Spark job.

Every environment's deploy is the same relational plan, so instead of
looping over environments on the driver, the settings table is joined to
the snapshot (on ``repository_directory``) and to the published state (on
``workspace_id``) and every deploy runs at once, keyed by ``environment``.

Validation works on pre-aggregated identities: the snapshot and the
published state are first reduced to one row per (location, type, key) with
a row count, and only those counts are joined to the settings.  That keeps
the fan-out (several environments share one directory) off the raw rows and
bounds the work of a hot directory by its number of distinct items.

The settings side is small but grows with the number of environments, so no
broadcast is forced: Spark's size check (``autoBroadcastJoinThreshold``,
re-evaluated at runtime by adaptive execution) decides, and a sort-merge
join with skew splitting takes over beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import is_listed
from wharf.operators.deploy import (
    ACTIONS,
    action_counts,
    merge_for_deploy,
    responses_from_merge,
    state_from_merge,
    summary_columns,
)
from wharf.operators.settings import MODES, DeployError, directory_row_counts, resolve_settings
from wharf.sources.tables import ITEM_COLUMNS

SCOPE = "item_types_in_scope"

# Validation reasons, in report order.
REASONS = [
    "missing_workspace",
    "missing_directory",
    "missing_scope",
    "empty_directory",
    "shared_workspace",
    "null_key_source",
    "null_key_current",
    "repeated_identity_source",
    "repeated_identity_current",
]


def identity_profile(ids: DataFrame, settings: DataFrame, location: str, suffix: str) -> DataFrame:
    """Per environment: in-scope rows with a null key, and repeated identities.

    ``ids`` holds one row per (location, item_type, item_key) with count ``n``.
    """
    scoped = (
        ids.join(settings.select("environment", location, SCOPE).where(F.col(SCOPE).isNotNull()), location)
        .where(is_listed(SCOPE, "item_type"))
    )
    return scoped.groupBy("environment").agg(
        F.coalesce(F.sum(F.when(F.col("item_key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(f"null_key_{suffix}"),
        F.count_if(F.col("item_key").isNotNull() & (F.col("n") > 1)).cast("long").alias(f"repeated_identity_{suffix}"),
    )


def identity_counts(df: DataFrame, location: str) -> DataFrame:
    """One row per (location, item_type, item_key) with its row count."""
    return df.groupBy(location, "item_type", "item_key").agg(F.count(F.lit(1)).alias("n"))


def environment_checks(config: DataFrame, repo_items: DataFrame, published_items: DataFrame) -> DataFrame:
    """Resolved settings of every environment plus the facts validation needs.

    Columns: the resolved settings, ``dir_rows``, ``shared_with`` (other
    environments naming the same workspace), and null-key / repeated-identity
    counts for the source and the current side.
    """
    settings = resolve_settings(config)
    dirs = directory_row_counts(repo_items)
    sharing = (
        settings.where(F.col("workspace_id").isNotNull())
        .groupBy("workspace_id")
        .agg((F.count(F.lit(1)) - 1).alias("shared_with"))
    )
    src = identity_profile(identity_counts(repo_items, "repository_directory"), settings, "repository_directory", "source")
    cur = identity_profile(identity_counts(published_items, "workspace_id"), settings, "workspace_id", "current")
    joined = (
        settings.join(dirs, "repository_directory", "left")
        .join(sharing, "workspace_id", "left")
        .join(src, "environment", "left")
        .join(cur, "environment", "left")
    )
    counts = ["dir_rows", "shared_with", "null_key_source", "repeated_identity_source", "null_key_current", "repeated_identity_current"]
    return joined.select(
        *settings.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def _reason_values(checks: DataFrame) -> list:
    """(reason, offending) per reason; offending is null when the reason does not apply."""
    c = F.col
    scope_set = c(SCOPE).isNotNull()

    def positive(x, guard=F.lit(True)):
        return F.when(guard & (x > 0), x)

    return [
        ("missing_workspace", F.when(c("workspace_id").isNull(), F.lit(1).cast("long"))),
        ("missing_directory", F.when(c("repository_directory").isNull(), F.lit(1).cast("long"))),
        ("missing_scope", F.when(~scope_set, F.lit(1).cast("long"))),
        ("empty_directory", F.when(c("repository_directory").isNotNull() & (c("dir_rows") == 0), F.lit(1).cast("long"))),
        ("shared_workspace", positive(c("shared_with"))),
        ("null_key_source", positive(c("null_key_source"), scope_set)),
        ("null_key_current", positive(c("null_key_current"), scope_set)),
        ("repeated_identity_source", positive(c("repeated_identity_source"), scope_set)),
        ("repeated_identity_current", positive(c("repeated_identity_current"), scope_set)),
    ]


def validation_report(checks: DataFrame) -> DataFrame:
    """One row per environment and reason it cannot be deployed."""
    reasons = F.array(*[F.struct(F.lit(name).alias("reason"), value.alias("offending")) for name, value in _reason_values(checks)])
    return (
        checks.select("environment", F.explode(reasons).alias("r"))
        .where(F.col("r.offending").isNotNull())
        .select("environment", "r.reason", "r.offending")
    )


def validity(checks: DataFrame, require_unshared: bool = True) -> DataFrame:
    """``checks`` plus a boolean ``valid``."""
    ok = (
        F.col("workspace_id").isNotNull()
        & F.col("repository_directory").isNotNull()
        & F.col(SCOPE).isNotNull()
        & (F.col("dir_rows") > 0)
        & (F.col("null_key_source") == 0)
        & (F.col("null_key_current") == 0)
        & (F.col("repeated_identity_source") == 0)
        & (F.col("repeated_identity_current") == 0)
    )
    if require_unshared:
        ok = ok & (F.col("shared_with") == 0)
    return checks.withColumn("valid", ok)


@dataclass
class FleetDeploy:
    """Lazy plans for deploying a set of environments at once."""

    settings: DataFrame  # valid environments: resolved settings
    merged: DataFrame  # output of merge_for_deploy keyed by environment

    def state(self) -> DataFrame:
        """environment, workspace_id, then the item columns."""
        return state_from_merge(self.merged, ITEM_COLUMNS, leading=["environment", "workspace_id"])

    def actions(self) -> DataFrame:
        return responses_from_merge(self.merged, by=["environment"])

    def summaries(self) -> DataFrame:
        counts = action_counts(self.actions(), by=["environment"])
        every = self.settings.select("environment").join(counts, "environment", "left")
        return summary_columns(every, leading=["environment"])

    def category_counts(self) -> DataFrame:
        """Per environment: in-scope identities by side, and pass-through rows."""
        has_src = F.col("src").isNotNull()
        has_cur = F.col("cur").isNotNull()
        counts = self.merged.groupBy("environment").agg(
            F.count_if(has_src & ~has_cur).alias("source_only"),
            F.count_if(has_src & has_cur).alias("both"),
            F.count_if(~has_src & F.col("in_scope")).alias("current_only"),
            F.count_if(~F.col("in_scope")).alias("passing"),
        )
        every = self.settings.select("environment").join(counts, "environment", "left")
        return every.select(
            "environment",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("source_only", "both", "current_only", "passing")],
        )


def plan_fleet(
    config: DataFrame,
    repo_items: DataFrame,
    published_items: DataFrame,
    environments: Sequence[str] | None = None,
    require_unshared: bool = True,
    switches: tuple[bool, bool] | None = None,
) -> FleetDeploy:
    """Plan the deploys of every valid environment (or the named ones).

    ``switches`` = (publish_skip, unpublish_skip) overrides the configured
    switches for every environment.
    """
    from wharf.session import checkpoint_dir, stage

    cfg = config if environments is None else config.where(F.col("environment").isin(list(environments)))
    checkpoint_dir(config.sparkSession)
    # One row per environment: small, but read by every output of the deploy,
    # so it is computed once and its lineage cut.
    checks, _ = stage(validity(environment_checks(cfg, repo_items, published_items), require_unshared), "checks")
    valid = checks.where("valid").select(*resolve_settings(cfg).columns)
    return fleet_from_settings(valid, repo_items, published_items, switches)


def fleet_from_settings(
    valid: DataFrame,
    repo_items: DataFrame,
    published_items: DataFrame,
    switches: tuple[bool, bool] | None = None,
) -> FleetDeploy:
    if switches is not None:
        valid = valid.withColumn("publish_skip", F.lit(switches[0])).withColumn("unpublish_skip", F.lit(switches[1]))
    keyed = valid.select(
        "environment",
        "workspace_id",
        "repository_directory",
        SCOPE,
        (~F.col("publish_skip")).alias("publish"),
        (~F.col("unpublish_skip")).alias("unpublish"),
    )
    carry = ["workspace_id", SCOPE, "publish", "unpublish"]
    source = repo_items.join(keyed, "repository_directory").drop("repository_directory")
    current = published_items.join(keyed.drop("repository_directory"), "workspace_id")
    columns = ["environment", *ITEM_COLUMNS, *carry]
    merged = merge_for_deploy(
        source.select(*columns),
        current.select(*columns),
        keys=["item_key"],
        types=SCOPE,
        publish=F.col("publish"),
        unpublish=F.col("unpublish"),
        by=["environment"],
        carry=carry,
    )
    return FleetDeploy(settings=valid, merged=merged)


def mode_matrix(fleet: FleetDeploy) -> DataFrame:
    """State size and action counts of each environment under all four modes."""
    c = F.col
    counts = fleet.category_counts()
    rows = []
    for name, (pskip, uskip) in MODES.items():
        pub, unpub = not pskip, not uskip
        created = c("source_only") if pub else F.lit(0)
        replaced = c("both") if pub else F.lit(0)
        skipped = F.lit(0) if pub else c("source_only") + c("both")
        removed = c("current_only") if unpub else F.lit(0)
        retained = F.lit(0) if unpub else c("current_only")
        state_rows = c("passing") + c("both") + (c("source_only") if pub else F.lit(0)) + (F.lit(0) if unpub else c("current_only"))
        rows.append(
            F.struct(
                F.lit(name).alias("mode"),
                state_rows.cast("long").alias("state_rows"),
                created.cast("long").alias("created"),
                replaced.cast("long").alias("replaced"),
                skipped.cast("long").alias("skipped"),
                removed.cast("long").alias("removed"),
                retained.cast("long").alias("retained"),
            )
        )
    exploded = counts.select("environment", F.explode(F.array(*rows)).alias("m")).select("environment", "m.*")
    changed = c("created") + c("replaced") + c("removed")
    return exploded.withColumn("status", F.when(changed > 0, "applied").otherwise("noop"))


def require_deployable(checks_row, environment: str) -> None:
    """Raise unless one environment's checks allow a deploy."""
    if checks_row is None:
        raise DeployError(f"unknown environment {environment!r}")
    problems = []
    for name in ("workspace_id", "repository_directory", SCOPE):
        if checks_row[name] is None:
            problems.append(f"missing {name}")
    if checks_row["repository_directory"] is not None and checks_row["dir_rows"] == 0:
        problems.append("repository directory has no rows")
    if checks_row[SCOPE] is not None:
        for name in ("null_key_source", "null_key_current", "repeated_identity_source", "repeated_identity_current"):
            if checks_row[name]:
                problems.append(f"{name}={checks_row[name]}")
    if problems:
        raise DeployError(f"environment {environment!r} cannot be deployed: {'; '.join(problems)}")


__all__ = [
    "ACTIONS",
    "REASONS",
    "FleetDeploy",
    "environment_checks",
    "validation_report",
    "validity",
    "plan_fleet",
    "fleet_from_settings",
    "mode_matrix",
    "require_deployable",
]
