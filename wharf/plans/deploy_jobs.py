"""Deploy jobs: settings, validation, one environment, every environment.

Single-environment jobs resolve the environment's settings first (one small
row to the driver), then filter both sides by literal directory / workspace
so the predicates reach the Parquet scans, validate eagerly and fail before
any output is written.  Fleet jobs deploy every valid environment in one
plan keyed by ``environment`` (see :mod:`wharf.operators.fleet`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.columns import code_points, is_listed
from wharf.operators.edits import workspace_merges
from wharf.operators.fleet import (
    FleetDeploy,
    environment_checks,
    fleet_from_settings,
    mode_matrix,
    plan_fleet,
    require_deployable,
    validation_report,
    validity,
)
from wharf.operators.renames import renamed
from wharf.operators.settings import Settings, resolve_environment_settings, resolve_settings
from wharf.plans.common import load, run_dir
from wharf.session import checkpoint_dir
from wharf.sources.release import publish_once
from wharf.sources.tables import ITEM_COLUMNS, SCHEMAS

DEPLOY_TABLES = ("deploy_config", "repo_items", "published_items")
PAYLOAD_COLUMNS = [c for c in ITEM_COLUMNS if c not in ("item_type", "item_key")]

STATE_SCHEMA = SCHEMAS["published_items"]
FLEET_STATE_SCHEMA = T.StructType([T.StructField("environment", T.StringType()), *STATE_SCHEMA.fields])


# --------------------------------------------------------------- settings

def resolve_environment_settings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each environment's settings with shipped defaults and a usability flag."""
    cfg, repo = load(spark, base_dir, "deploy_config", "repo_items")
    return resolve_environment_settings(cfg, repo)


def deploy_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reason each environment cannot be deployed, with offending counts.

    The report is a table below the run folder before any deploy starts."""
    cfg, repo, pub = load(spark, base_dir, *DEPLOY_TABLES)
    out = run_dir(spark, "deploy_validation_report", base_dir, DEPLOY_TABLES)
    return spark.read.parquet(publish_once(validation_report(environment_checks(cfg, repo, pub)), f"{out}/report"))


def missing_source_directories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Environments whose configured directory has no snapshot rows."""
    cfg, repo = load(spark, base_dir, "deploy_config", "repo_items")
    present = repo.select("repository_directory").distinct()
    return (
        cfg.where(F.col("repository_directory").isNotNull())
        .join(present, "repository_directory", "left_anti")
        .select("environment", "repository_directory")
    )


def shared_workspace_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workspaces that two or more environments deploy into."""
    (cfg,) = load(spark, base_dir, "deploy_config")
    return (
        cfg.where(F.col("workspace_id").isNotNull())
        .groupBy("workspace_id")
        .agg(F.array_sort(F.collect_set("environment")).alias("environments"))
        .withColumn("n", F.size("environments").cast("long"))
        .where(F.col("n") >= 2)
    )


def scope_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of its directory each environment's scope list selects."""
    cfg, repo = load(spark, base_dir, "deploy_config", "repo_items")
    per_type = repo.groupBy("repository_directory", "item_type").agg(F.count(F.lit(1)).alias("n"))
    settings = cfg.where(F.col("repository_directory").isNotNull() & F.col("item_types_in_scope").isNotNull())
    joined = settings.select("environment", "repository_directory", "item_types_in_scope").join(
        per_type, "repository_directory", "left"
    )
    listed = is_listed("item_types_in_scope", "item_type")
    agg = joined.groupBy("environment").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(listed, F.col("n"))), F.lit(0)).cast("long").alias("in_scope"),
        F.array_sort(F.collect_set(F.when(~listed & F.col("item_type").isNotNull() & F.col("n").isNotNull(), F.col("item_type")))).alias("left_out"),
    )
    return agg.select(
        "environment",
        "rows",
        "in_scope",
        F.when(F.col("rows") > 0, F.col("in_scope") / F.col("rows")).alias("share"),
        "left_out",
    )


# -------------------------------------------------------- one environment

def plan_environment(spark: SparkSession, base_dir: str, environment: str) -> tuple[Settings, FleetDeploy]:
    """Validate one environment eagerly and plan its deploy.

    Raises :class:`~wharf.operators.settings.DeployError` for an unknown
    environment, a missing setting, an empty directory, or null keys or
    repeated identities among in-scope rows of either side.
    """
    cfg, repo, pub = load(spark, base_dir, *DEPLOY_TABLES)
    settings = Settings.from_table(cfg, environment).require_complete()
    cfg_e = cfg.where(F.col("environment") == F.lit(environment))
    repo_e = repo.where(F.col("repository_directory") == F.lit(settings.repository_directory))
    pub_e = pub.where(F.col("workspace_id") == F.lit(settings.workspace_id))
    rows = environment_checks(cfg_e, repo_e, pub_e).collect()
    require_deployable(rows[0] if rows else None, environment)
    return settings, fleet_from_settings(resolve_settings(cfg_e), repo_e, pub_e)


def deploy_environment_actions(spark: SparkSession, base_dir: str, environment: str = "prod") -> DataFrame:
    """What deploying one environment does to each in-scope item."""
    _, fleet = plan_environment(spark, base_dir, environment)
    return fleet.actions()


def deploy_environment_summary(spark: SparkSession, base_dir: str, environment: str = "prod") -> DataFrame:
    """One row: action counts, applied/noop status and message."""
    _, fleet = plan_environment(spark, base_dir, environment)
    return fleet.summaries()


def deploy_environment_release(spark: SparkSession, base_dir: str, environment: str = "prod") -> DataFrame:
    """Deploy one environment and write its new workspace state as a release.

    The run folder is named after the inputs' fingerprint, so a rerun after a
    stop finds (or completes) the same release instead of writing another;
    an existing release folder is never overwritten.  Next to the release the
    run keeps the per-item actions and the one-row summary.
    """
    settings, fleet = plan_environment(spark, base_dir, environment)
    out = run_dir(spark, "deploy_environment_release", base_dir, DEPLOY_TABLES, extra=environment)
    merged = _materialize(fleet.merged, f"{out}/merged")
    fleet = FleetDeploy(settings=fleet.settings, merged=merged)
    release = publish_once(fleet.state().drop("environment"), f"{out}/release")
    publish_once(fleet.actions(), f"{out}/actions")
    publish_once(fleet.summaries(), f"{out}/summary")
    return spark.read.schema(STATE_SCHEMA).parquet(release)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once into the shared folder and read it
    back: later outputs reuse it instead of recomputing the join, and the
    lineage is cut (a lost executor re-reads files, not the whole plan)."""
    return df.sparkSession.read.schema(df.schema).parquet(publish_once(df, path))


def _by_workspace(df: DataFrame) -> DataFrame:
    """Rows of a workspace together before a write partitioned by workspace, so
    that a task opens few folders; adaptive execution splits large workspaces."""
    return df.hint("rebalance", "workspace_id")


# ------------------------------------------------------- all environments

def _fleet(spark: SparkSession, base_dir: str, switches=None) -> FleetDeploy:
    cfg, repo, pub = load(spark, base_dir, *DEPLOY_TABLES)
    return plan_fleet(cfg, repo, pub, switches=switches)


def deploy_all_environments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy every valid environment at once; return every resulting state.

    Writes, below a run folder named after the inputs: the invalid
    environments with their reasons, one release folder per workspace
    (``releases/workspace_id=...``) with a manifest of every deployed
    workspace and its row count, the per-item actions and the
    per-environment summaries.
    """
    cfg, repo, pub = load(spark, base_dir, *DEPLOY_TABLES)
    out = run_dir(spark, "deploy_all_environments", base_dir, DEPLOY_TABLES)
    checks = _materialize(validity(environment_checks(cfg, repo, pub)), f"{out}/checks")
    invalid = checks.where(~F.col("valid"))
    publish_once(validation_report(invalid), f"{out}/invalid")
    valid = checks.where("valid").select(*resolve_settings(cfg).columns)
    fleet = fleet_from_settings(valid, repo, pub)
    fleet = FleetDeploy(settings=valid, merged=_materialize(fleet.merged, f"{out}/merged"))
    releases = publish_once(_by_workspace(fleet.state()), f"{out}/releases", partition_by=["workspace_id"])
    # Every deployed workspace with its row count, zero included (an empty
    # state has no partition folder of its own).
    back = spark.read.schema(FLEET_STATE_SCHEMA).parquet(releases)
    counts = back.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("rows"))
    manifest = valid.select("environment", "workspace_id").join(counts, "workspace_id", "left").select(
        "environment", "workspace_id", F.coalesce("rows", F.lit(0)).alias("rows")
    )
    publish_once(manifest, f"{out}/manifest")
    publish_once(fleet.actions(), f"{out}/actions")
    publish_once(fleet.summaries(), f"{out}/summaries")
    return back.select(*FLEET_STATE_SCHEMA.fieldNames())


def deploy_all_environment_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action per in-scope item for every valid environment."""
    return _fleet(spark, base_dir).actions()


def deploy_all_environment_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per valid environment."""
    return _fleet(spark, base_dir).summaries()


def deploy_mode_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """State size and action counts of every valid environment in all four modes."""
    return mode_matrix(_fleet(spark, base_dir))


def definition_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope items whose published definition differs from the repository's."""
    m = _fleet(spark, base_dir).merged
    both = m.where(F.col("src").isNotNull() & F.col("cur").isNotNull())
    return both.where(~F.col("src.definition").eqNullSafe(F.col("cur.definition"))).select(
        "environment",
        "item_type",
        "item_key",
        F.col("src.revision").alias("source_revision"),
        F.col("cur.revision").alias("current_revision"),
        code_points("src.definition").alias("source_chars"),
        code_points("cur.definition").alias("current_chars"),
    )


def revision_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope items whose published revision is newer than the repository's."""
    m = _fleet(spark, base_dir).merged
    return m.where(F.col("cur.revision") > F.col("src.revision")).select(
        "environment",
        "item_type",
        "item_key",
        F.col("src.revision").alias("source_revision"),
        F.col("cur.revision").alias("current_revision"),
    )


def unbound_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports in the deployed states whose semantic model binding is missing."""
    state = _fleet(spark, base_dir).state()
    models = (
        state.where(F.col("item_type") == "SemanticModel")
        .select("environment", F.col("item_key").alias("depends_on"))
        .distinct()
        .withColumn("bound", F.lit(True))
    )
    reports = state.where(F.col("item_type") == "Report").select("environment", "item_key", "depends_on")
    joined = reports.join(models, ["environment", "depends_on"], "left")
    return joined.where(F.col("bound").isNull()).select(
        "environment",
        "item_key",
        "depends_on",
        F.when(F.col("depends_on").isNull(), "no_binding").otherwise("missing_model").alias("reason"),
    )


def release_payload_diff(spark: SparkSession, base_dir: str, environment: str = "prod") -> DataFrame:
    """Column-by-column change each in-scope identity undergoes in one deploy."""
    _, fleet = plan_environment(spark, base_dir, environment)
    m = fleet.merged.where(F.col("in_scope"))
    differs = [F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in PAYLOAD_COLUMNS]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    has_cur, has_row = F.col("cur").isNotNull(), F.col("row").isNotNull()
    change = (
        F.when(has_cur & ~has_row, "removed")
        .when(~has_cur & has_row, "added")
        .when(has_cur & has_row & (F.size(changed) > 0), "changed")
    )
    out = m.select(
        "item_type",
        "item_key",
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


# Instant the history job deploys at.
HISTORY_DEPLOY_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def workspace_history_merge(spark: SparkSession, base_dir: str, deploy_at: dt.datetime = HISTORY_DEPLOY_AT) -> DataFrame:
    """Versioned history: current rows open; a deploy at ``deploy_at`` closes
    replaced and removed versions and opens the created and replaced ones."""
    fleet = _fleet(spark, base_dir)
    m = fleet.merged
    at = F.lit(deploy_at).cast("timestamp")
    none = F.lit(None).cast("timestamp")
    closes = F.col("action").isin("replaced", "removed")
    old = m.where(F.col("cur").isNotNull()).select(
        "environment", "workspace_id", "item_type", "item_key",
        *[F.col(f"cur.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        none.alias("valid_from"),
        F.when(closes, at).otherwise(none).alias("valid_to"),
    )
    new = m.where(F.col("action").isin("created", "replaced")).select(
        "environment", "workspace_id", "item_type", "item_key",
        *[F.col(f"src.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        at.alias("valid_from"),
        none.alias("valid_to"),
    )
    cols = ["environment", "workspace_id", *ITEM_COLUMNS, "valid_from", "valid_to"]
    return old.unionByName(new).select(*cols)


def upsert_published_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the deploys of all valid environments into a published-items
    table in place and return the whole table.

    The table is kept partitioned by ``workspace_id``; the merge overwrites
    only the partitions of the deployed workspaces (dynamic partition
    overwrite) and leaves every other workspace's files untouched.  A
    deployed workspace whose new state is empty gets a single tombstone row
    (``_live`` false, hidden on read), so its partition is replaced too.  The
    new states are materialised first, so the overwrite never reads the
    files it replaces.  Deploys are idempotent, so a rerun after a stop (even
    one that replaced only some partitions) ends with the same table.
    """
    cfg, repo, pub = load(spark, base_dir, *DEPLOY_TABLES)
    out = run_dir(spark, "upsert_published_table", base_dir, DEPLOY_TABLES)
    cols = STATE_SCHEMA.fieldNames()
    stored = T.StructType([*STATE_SCHEMA.fields, T.StructField("_live", T.BooleanType())])
    table = publish_once(_by_workspace(pub.withColumn("_live", F.lit(True))), f"{out}/table", partition_by=["workspace_id"])
    current = spark.read.schema(stored).parquet(table).where("_live").select(*cols)
    fleet = plan_fleet(cfg, repo, current)
    state = fleet.state().drop("environment").withColumn("_live", F.lit(True))
    emptied = fleet.settings.select("workspace_id").join(state.select("workspace_id").distinct(), "workspace_id", "left_anti")
    tombstones = emptied.select(
        "workspace_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields[1:]], F.lit(False).alias("_live")
    )
    staged = _materialize(state.unionByName(tombstones), f"{out}/staged")
    (
        _by_workspace(staged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("workspace_id")
        .parquet(table)
    )
    return spark.read.schema(stored).parquet(table).where("_live").select(*cols)


# ---------------------------------------------------- between environments

def environment_promotion_gap(spark: SparkSession, base_dir: str, env_a: str = "test", env_b: str = "prod") -> DataFrame:
    """What promoting environment ``env_a``'s published state to ``env_b`` changes."""
    cfg, pub = load(spark, base_dir, "deploy_config", "published_items")
    a = Settings.from_table(cfg, env_a)
    b = Settings.from_table(cfg, env_b)
    types = list(b.item_types_in_scope or [])

    def side(ws):
        if ws is None or not types:
            return None
        rows = pub.where((F.col("workspace_id") == F.lit(ws)) & F.col("item_type").isin(types) & F.col("item_key").isNotNull())
        return rows.groupBy("item_type", "item_key").agg(
            F.max(F.struct("revision", "committed_at", "commit_id", "definition")).alias("top")
        ).select("item_type", "item_key", F.col("top.revision").alias("rev"), F.col("top.definition").alias("def"))

    empty = spark.createDataFrame([], "item_type string, item_key bigint, rev int, def string")
    sa = side(a.workspace_id) or empty
    sb = side(b.workspace_id) or empty
    j = sa.withColumnRenamed("rev", "revision_a").withColumnRenamed("def", "def_a").withColumn("in_a", F.lit(True)).join(
        sb.withColumnRenamed("rev", "revision_b").withColumnRenamed("def", "def_b").withColumn("in_b", F.lit(True)),
        ["item_type", "item_key"],
        "full_outer",
    )
    ra, rb = F.col("revision_a"), F.col("revision_b")
    gap = (
        F.when(F.col("in_b").isNull(), "only_in_a")
        .when(F.col("in_a").isNull(), "only_in_b")
        .when((ra > rb) | (ra.isNotNull() & rb.isNull()), "newer_in_a")
        .when((rb > ra) | (rb.isNotNull() & ra.isNull()), "newer_in_b")
        .when(~F.col("def_a").eqNullSafe(F.col("def_b")), "same_revision_other_definition")
    )
    return j.select("item_type", "item_key", gap.alias("gap"), "revision_a", "revision_b").where(F.col("gap").isNotNull())


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the five tables (registered as views under their names)
# stating what the jobs above return; the tests compare the two.

RESOLVED_SETTINGS_SQL = """
SELECT environment, workspace_id, repository_directory, item_types_in_scope,
       coalesce(publish_skip, false) AS publish_skip,
       coalesce(unpublish_skip, true) AS unpublish_skip,
       CASE WHEN NOT coalesce(publish_skip, false) AND coalesce(unpublish_skip, true) THEN 'upsert'
            WHEN NOT coalesce(publish_skip, false) THEN 'mirror'
            WHEN NOT coalesce(unpublish_skip, true) THEN 'prune'
            ELSE 'hold' END AS mode,
       workspace_id IS NOT NULL AND repository_directory IS NOT NULL AND item_types_in_scope IS NOT NULL
         AND repository_directory IN (SELECT repository_directory FROM repo_items WHERE repository_directory IS NOT NULL) AS usable
FROM deploy_config
"""

# Per-environment validation facts, shared by the fleet statements below.
ENVIRONMENT_CHECKS_CTES = """
settings AS (
  SELECT environment, workspace_id, repository_directory, item_types_in_scope AS scope,
         coalesce(publish_skip, false) AS publish_skip, coalesce(unpublish_skip, true) AS unpublish_skip
  FROM deploy_config),
dir_rows AS (SELECT repository_directory, count(*) AS n FROM repo_items GROUP BY 1),
src_ids AS (
  SELECT s.environment, r.item_type, r.item_key, count(*) AS n
  FROM settings s JOIN repo_items r ON r.repository_directory = s.repository_directory
  WHERE s.scope IS NOT NULL AND list_contains(s.scope, r.item_type)
  GROUP BY 1, 2, 3),
cur_ids AS (
  SELECT s.environment, p.item_type, p.item_key, count(*) AS n
  FROM settings s JOIN published_items p ON p.workspace_id = s.workspace_id
  WHERE s.scope IS NOT NULL AND list_contains(s.scope, p.item_type)
  GROUP BY 1, 2, 3),
src_bad AS (
  SELECT environment, sum(CASE WHEN item_key IS NULL THEN n ELSE 0 END) AS null_keys,
         count(*) FILTER (WHERE item_key IS NOT NULL AND n > 1) AS repeated
  FROM src_ids GROUP BY 1),
cur_bad AS (
  SELECT environment, sum(CASE WHEN item_key IS NULL THEN n ELSE 0 END) AS null_keys,
         count(*) FILTER (WHERE item_key IS NOT NULL AND n > 1) AS repeated
  FROM cur_ids GROUP BY 1),
shared AS (SELECT workspace_id, count(*) - 1 AS others FROM settings WHERE workspace_id IS NOT NULL GROUP BY 1),
checks AS (
  SELECT s.*, coalesce(d.n, 0) AS dir_rows, coalesce(w.others, 0) AS others,
         coalesce(sb.null_keys, 0) AS src_null, coalesce(sb.repeated, 0) AS src_rep,
         coalesce(cb.null_keys, 0) AS cur_null, coalesce(cb.repeated, 0) AS cur_rep
  FROM settings s
  LEFT JOIN dir_rows d ON d.repository_directory = s.repository_directory
  LEFT JOIN shared w ON w.workspace_id = s.workspace_id
  LEFT JOIN src_bad sb ON sb.environment = s.environment
  LEFT JOIN cur_bad cb ON cb.environment = s.environment)
"""

FLEET_CTES = ENVIRONMENT_CHECKS_CTES + """,
valid AS (
  SELECT * FROM checks
  WHERE workspace_id IS NOT NULL AND repository_directory IS NOT NULL AND scope IS NOT NULL
    AND dir_rows > 0 AND others = 0 AND src_null = 0 AND src_rep = 0 AND cur_null = 0 AND cur_rep = 0),
src AS (
  SELECT v.environment, v.workspace_id, r.item_type, r.item_key, r.logical_id, r.display_name, r.definition,
         r.depends_on, r.revision, r.commit_id, r.committed_at, v.publish_skip, v.unpublish_skip
  FROM valid v JOIN repo_items r ON r.repository_directory = v.repository_directory
  WHERE list_contains(v.scope, r.item_type)),
cur AS (
  SELECT v.environment, p.*, coalesce(list_contains(v.scope, p.item_type), false) AS in_scope,
         v.publish_skip, v.unpublish_skip
  FROM valid v JOIN published_items p ON p.workspace_id = v.workspace_id),
pairs AS (
  SELECT coalesce(s.environment, c.environment) AS environment,
         coalesce(s.item_type, c.item_type) AS item_type,
         coalesce(s.item_key, c.item_key) AS item_key,
         s.item_key IS NOT NULL AS has_src, c.item_key IS NOT NULL AS has_cur,
         s.revision AS src_revision, c.revision AS cur_revision,
         s.definition AS src_definition, c.definition AS cur_definition
  FROM src s FULL OUTER JOIN (SELECT * FROM cur WHERE in_scope) c
    ON s.environment = c.environment AND s.item_type = c.item_type AND s.item_key = c.item_key),
actions AS (
  SELECT p.environment, p.item_type, p.item_key,
         CASE WHEN p.has_src THEN CASE WHEN v.publish_skip THEN 'skipped' WHEN p.has_cur THEN 'replaced' ELSE 'created' END
              ELSE CASE WHEN v.unpublish_skip THEN 'retained' ELSE 'removed' END END AS action
  FROM pairs p JOIN valid v ON v.environment = p.environment),
state AS (
  SELECT environment, workspace_id, item_type, item_key, logical_id, display_name, definition,
         depends_on, revision, commit_id, committed_at
  FROM src WHERE NOT publish_skip
  UNION ALL
  SELECT c.environment, c.workspace_id, c.item_type, c.item_key, c.logical_id, c.display_name, c.definition,
         c.depends_on, c.revision, c.commit_id, c.committed_at
  FROM cur c LEFT JOIN (SELECT DISTINCT environment, item_type, item_key FROM src) s
    ON s.environment = c.environment AND s.item_type = c.item_type AND s.item_key = c.item_key
  WHERE NOT c.in_scope
     OR (s.item_key IS NOT NULL AND c.publish_skip)
     OR (s.item_key IS NULL AND c.unpublish_skip)),
summaries AS (
  SELECT v.environment,
         CASE WHEN count(*) FILTER (WHERE a.action IN ('created', 'replaced', 'removed')) > 0 THEN 'applied' ELSE 'noop' END AS status,
         format('{} created, {} replaced, {} removed',
                count(*) FILTER (WHERE a.action = 'created'), count(*) FILTER (WHERE a.action = 'replaced'),
                count(*) FILTER (WHERE a.action = 'removed')) AS message,
         count(*) FILTER (WHERE a.action = 'created')::BIGINT AS created,
         count(*) FILTER (WHERE a.action = 'replaced')::BIGINT AS replaced,
         count(*) FILTER (WHERE a.action = 'skipped')::BIGINT AS skipped,
         count(*) FILTER (WHERE a.action = 'removed')::BIGINT AS removed,
         count(*) FILTER (WHERE a.action = 'retained')::BIGINT AS retained
  FROM valid v LEFT JOIN actions a ON a.environment = v.environment
  GROUP BY v.environment)
"""

DEPLOY_VALIDATION_REPORT_SQL = "WITH " + ENVIRONMENT_CHECKS_CTES + """,
reasons AS (
  SELECT environment, 'missing_workspace' AS reason, 1 AS offending FROM checks WHERE workspace_id IS NULL
  UNION ALL SELECT environment, 'missing_directory', 1 FROM checks WHERE repository_directory IS NULL
  UNION ALL SELECT environment, 'missing_scope', 1 FROM checks WHERE scope IS NULL
  UNION ALL SELECT environment, 'empty_directory', 1 FROM checks WHERE repository_directory IS NOT NULL AND dir_rows = 0
  UNION ALL SELECT environment, 'shared_workspace', others FROM checks WHERE others > 0
  UNION ALL SELECT environment, 'null_key_source', src_null FROM checks WHERE scope IS NOT NULL AND src_null > 0
  UNION ALL SELECT environment, 'null_key_current', cur_null FROM checks WHERE scope IS NOT NULL AND cur_null > 0
  UNION ALL SELECT environment, 'repeated_identity_source', src_rep FROM checks WHERE scope IS NOT NULL AND src_rep > 0
  UNION ALL SELECT environment, 'repeated_identity_current', cur_rep FROM checks WHERE scope IS NOT NULL AND cur_rep > 0)
SELECT environment, reason, offending::BIGINT AS offending FROM reasons
"""

DEPLOY_ALL_ENVIRONMENTS_SQL = "WITH " + FLEET_CTES + "SELECT * FROM state"
DEPLOY_ALL_ENVIRONMENT_ACTIONS_SQL = "WITH " + FLEET_CTES + "SELECT * FROM actions"
DEPLOY_ALL_ENVIRONMENT_SUMMARIES_SQL = "WITH " + FLEET_CTES + "SELECT * FROM summaries"

DEPLOY_MODE_MATRIX_SQL = "WITH " + FLEET_CTES + """,
cats AS (
  SELECT v.environment,
         count(*) FILTER (WHERE p.has_src AND NOT p.has_cur) AS so,
         count(*) FILTER (WHERE p.has_src AND p.has_cur) AS bo,
         count(*) FILTER (WHERE p.has_cur AND NOT p.has_src) AS co
  FROM valid v LEFT JOIN pairs p ON p.environment = v.environment GROUP BY 1),
passing AS (
  SELECT v.environment, count(c.environment) AS pa
  FROM valid v LEFT JOIN (SELECT * FROM cur WHERE NOT in_scope) c ON c.environment = v.environment GROUP BY 1),
modes(mode, pub, unpub) AS (VALUES ('upsert', true, false), ('mirror', true, true), ('prune', false, true), ('hold', false, false)),
m AS (
  SELECT c.environment, mode,
         (pa + bo + CASE WHEN pub THEN so ELSE 0 END + CASE WHEN unpub THEN 0 ELSE co END)::BIGINT AS state_rows,
         (CASE WHEN pub THEN so ELSE 0 END)::BIGINT AS created,
         (CASE WHEN pub THEN bo ELSE 0 END)::BIGINT AS replaced,
         (CASE WHEN pub THEN 0 ELSE so + bo END)::BIGINT AS skipped,
         (CASE WHEN unpub THEN co ELSE 0 END)::BIGINT AS removed,
         (CASE WHEN unpub THEN 0 ELSE co END)::BIGINT AS retained
  FROM cats c JOIN passing USING (environment) CROSS JOIN modes)
SELECT *, CASE WHEN created + replaced + removed > 0 THEN 'applied' ELSE 'noop' END AS status FROM m
"""

DEFINITION_DRIFT_SQL = "WITH " + FLEET_CTES + """
SELECT environment, item_type, item_key, src_revision AS source_revision, cur_revision AS current_revision,
       length(src_definition)::INT AS source_chars, length(cur_definition)::INT AS current_chars
FROM pairs WHERE has_src AND has_cur AND src_definition IS DISTINCT FROM cur_definition
"""

REVISION_REGRESSIONS_SQL = "WITH " + FLEET_CTES + """
SELECT environment, item_type, item_key, src_revision AS source_revision, cur_revision AS current_revision
FROM pairs WHERE has_src AND has_cur AND cur_revision > src_revision
"""

UNBOUND_REPORTS_SQL = "WITH " + FLEET_CTES + """
SELECT r.environment, r.item_key, r.depends_on,
       CASE WHEN r.depends_on IS NULL THEN 'no_binding' ELSE 'missing_model' END AS reason
FROM state r
WHERE r.item_type = 'Report'
  AND (r.depends_on IS NULL OR NOT EXISTS (
        SELECT 1 FROM state m WHERE m.environment = r.environment AND m.item_type = 'SemanticModel'
          AND m.item_key = r.depends_on))
"""

WORKSPACE_HISTORY_MERGE_SQL = "WITH " + FLEET_CTES + """
SELECT c.environment, c.workspace_id, c.item_type, c.item_key, c.logical_id, c.display_name, c.definition,
       c.depends_on, c.revision, c.commit_id, c.committed_at, NULL::TIMESTAMPTZ AS valid_from,
       CASE WHEN a.action IN ('replaced', 'removed') THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS valid_to
FROM cur c LEFT JOIN actions a
  ON c.in_scope AND a.environment = c.environment AND a.item_type = c.item_type AND a.item_key = c.item_key
UNION ALL
SELECT s.environment, s.workspace_id, s.item_type, s.item_key, s.logical_id, s.display_name, s.definition,
       s.depends_on, s.revision, s.commit_id, s.committed_at, TIMESTAMPTZ '2026-07-01 00:00:00+00', NULL
FROM src s JOIN actions a ON a.environment = s.environment AND a.item_type = s.item_type AND a.item_key = s.item_key
WHERE a.action IN ('created', 'replaced')
"""

UPSERT_PUBLISHED_TABLE_SQL = "WITH " + FLEET_CTES + """
SELECT workspace_id, item_type, item_key, logical_id, display_name, definition, depends_on, revision, commit_id, committed_at
FROM state
UNION ALL
SELECT * FROM published_items WHERE workspace_id NOT IN (SELECT workspace_id FROM valid)
"""

# One environment ('prod'): the same statements over its settings row alone,
# so the shared-workspace rule cannot apply (a single deploy does not check it).
PROD_CTES = FLEET_CTES.replace("FROM deploy_config),", "FROM deploy_config WHERE environment = 'prod'),", 1)

DEPLOY_ENVIRONMENT_ACTIONS_SQL = "WITH " + PROD_CTES + "SELECT * FROM actions"
DEPLOY_ENVIRONMENT_SUMMARY_SQL = "WITH " + PROD_CTES + "SELECT * FROM summaries"
DEPLOY_ENVIRONMENT_RELEASE_SQL = "WITH " + PROD_CTES + "SELECT * EXCLUDE (environment) FROM state"

RELEASE_PAYLOAD_DIFF_SQL = "WITH " + PROD_CTES + """,
old AS (SELECT * FROM cur WHERE in_scope),
new AS (SELECT * FROM state s WHERE EXISTS (
          SELECT 1 FROM actions a WHERE a.item_type = s.item_type AND a.item_key = s.item_key)),
j AS (
  SELECT coalesce(o.item_type, n.item_type) AS item_type, coalesce(o.item_key, n.item_key) AS item_key,
         o.item_key IS NOT NULL AS had, n.item_key IS NOT NULL AS has,
         list_filter([
           CASE WHEN o.logical_id IS DISTINCT FROM n.logical_id THEN 'logical_id' END,
           CASE WHEN o.display_name IS DISTINCT FROM n.display_name THEN 'display_name' END,
           CASE WHEN o.definition IS DISTINCT FROM n.definition THEN 'definition' END,
           CASE WHEN o.depends_on IS DISTINCT FROM n.depends_on THEN 'depends_on' END,
           CASE WHEN o.revision IS DISTINCT FROM n.revision THEN 'revision' END,
           CASE WHEN o.commit_id IS DISTINCT FROM n.commit_id THEN 'commit_id' END,
           CASE WHEN o.committed_at IS DISTINCT FROM n.committed_at THEN 'committed_at' END], lambda x: x IS NOT NULL) AS diff
  FROM old o FULL OUTER JOIN new n ON o.item_type = n.item_type AND o.item_key = n.item_key)
SELECT item_type, item_key,
       CASE WHEN had AND NOT has THEN 'removed' WHEN has AND NOT had THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN had AND has THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT (had AND has) OR len(diff) > 0
"""

SHARED_WORKSPACE_CONFLICTS_SQL = """
SELECT workspace_id, list_sort(list(DISTINCT environment)) AS environments, count(DISTINCT environment)::BIGINT AS n
FROM deploy_config WHERE workspace_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

MISSING_SOURCE_DIRECTORIES_SQL = """
SELECT environment, repository_directory FROM deploy_config c
WHERE repository_directory IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repo_items r WHERE r.repository_directory = c.repository_directory)
"""

SCOPE_COVERAGE_SQL = """
WITH per_type AS (SELECT repository_directory, item_type, count(*) AS n FROM repo_items GROUP BY 1, 2)
SELECT c.environment,
       coalesce(sum(p.n), 0)::BIGINT AS rows,
       coalesce(sum(p.n) FILTER (WHERE list_contains(c.item_types_in_scope, p.item_type)), 0)::BIGINT AS in_scope,
       CASE WHEN coalesce(sum(p.n), 0) > 0
            THEN coalesce(sum(p.n) FILTER (WHERE list_contains(c.item_types_in_scope, p.item_type)), 0) / sum(p.n) END AS share,
       coalesce(list_sort(list(DISTINCT p.item_type) FILTER (
         WHERE p.item_type IS NOT NULL AND NOT coalesce(list_contains(c.item_types_in_scope, p.item_type), false))), []) AS left_out
FROM deploy_config c LEFT JOIN per_type p ON p.repository_directory = c.repository_directory
WHERE c.repository_directory IS NOT NULL AND c.item_types_in_scope IS NOT NULL
GROUP BY c.environment
"""

ENVIRONMENT_PROMOTION_GAP_SQL = """
WITH a AS (SELECT workspace_id AS ws FROM deploy_config WHERE environment = 'test'),
b AS (SELECT workspace_id AS ws, item_types_in_scope AS scope FROM deploy_config WHERE environment = 'prod'),
rows_a AS (SELECT p.* FROM published_items p JOIN a ON p.workspace_id = a.ws CROSS JOIN b
           WHERE list_contains(b.scope, p.item_type) AND p.item_key IS NOT NULL),
rows_b AS (SELECT p.* FROM published_items p JOIN b ON p.workspace_id = b.ws
           WHERE list_contains(b.scope, p.item_type) AND p.item_key IS NOT NULL),
top_a AS (SELECT item_type, item_key, revision, definition FROM (
            SELECT *, row_number() OVER (PARTITION BY item_type, item_key ORDER BY revision DESC NULLS LAST,
                   committed_at DESC NULLS LAST, commit_id DESC NULLS LAST, definition DESC NULLS LAST) AS rn
            FROM rows_a) WHERE rn = 1),
top_b AS (SELECT item_type, item_key, revision, definition FROM (
            SELECT *, row_number() OVER (PARTITION BY item_type, item_key ORDER BY revision DESC NULLS LAST,
                   committed_at DESC NULLS LAST, commit_id DESC NULLS LAST, definition DESC NULLS LAST) AS rn
            FROM rows_b) WHERE rn = 1),
j AS (
  SELECT coalesce(x.item_type, y.item_type) AS item_type, coalesce(x.item_key, y.item_key) AS item_key,
         x.item_key IS NOT NULL AS in_a, y.item_key IS NOT NULL AS in_b,
         x.revision AS revision_a, y.revision AS revision_b, x.definition AS def_a, y.definition AS def_b
  FROM top_a x FULL OUTER JOIN top_b y ON x.item_type = y.item_type AND x.item_key = y.item_key),
g AS (
  SELECT item_type, item_key, revision_a, revision_b,
         CASE WHEN NOT in_b THEN 'only_in_a'
              WHEN NOT in_a THEN 'only_in_b'
              WHEN coalesce(revision_a > revision_b, revision_a IS NOT NULL AND revision_b IS NULL) THEN 'newer_in_a'
              WHEN coalesce(revision_b > revision_a, revision_b IS NOT NULL AND revision_a IS NULL) THEN 'newer_in_b'
              WHEN def_a IS DISTINCT FROM def_b THEN 'same_revision_other_definition' END AS gap
  FROM j)
SELECT item_type, item_key, gap, revision_a, revision_b FROM g WHERE gap IS NOT NULL
"""


def renamed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that a deploy would create anew although the workspace still holds
    them under an old key, so that they can be moved instead."""
    checkpoint_dir(spark)
    return renamed(*load(spark, base_dir, "deploy_config", "repo_items", "published_items"))


def merge_workspace_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed members of items that were edited in a workspace, in the repository
    or in both since their common revision, and which of them conflict.

    Below the run folder, ``merged`` holds the merged definition of every item
    without a conflict, and ``conflicts`` the three values of each conflicting
    member for review."""
    tables = ["deploy_config", "published_items", "item_commits", "item_revisions"]
    out = run_dir(spark, "merge_workspace_edits", base_dir, tables)
    merges = spark.read.parquet(publish_once(workspace_merges(*load(spark, base_dir, *tables)), f"{out}/merges"))
    item = ["environment", "item_type", "item_key"]
    publish_once(merges.where("merged is not null").select(*item, F.col("merged").alias("definition")), f"{out}/merged")
    changes = merges.select(*item, F.inline(F.arrays_zip("path", "outcome", "base", "workspace", "repository")))
    publish_once(changes.where("outcome = 'conflict'").drop("outcome"), f"{out}/conflicts")
    return changes.select(*item, "path", "outcome")
