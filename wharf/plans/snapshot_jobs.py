"""Jobs over the repository snapshot and the published state: duplicates,
sizes, inventories, definition checks, secrets and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.columns import code_points
from wharf.functions.definitions import client_secrets, definition_facts, name_key
from wharf.plans.common import load, run_dir
from wharf.sources.release import publish_once
from wharf.sources.tables import SCHEMAS

REPO_COLUMNS = SCHEMAS["repo_items"].fieldNames()
PUBLISHED_COLUMNS = SCHEMAS["published_items"].fieldNames()

# The item types the snapshot may hold, exactly as written.
KNOWN_TYPES = ["Report", "SemanticModel", "Notebook", "DataPipeline", "Lakehouse", "Dataflow"]


def latest_source_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per directory and identity: the highest revision (then later
    commit time, then greater commit id)."""
    (repo,) = load(spark, base_dir, "repo_items")
    order = ["revision", "committed_at", "commit_id", "logical_id", "display_name", "definition", "depends_on"]
    top = (
        repo.where(F.col("item_key").isNotNull())
        .groupBy("repository_directory", "item_type", "item_key")
        .agg(F.max(F.struct(*order)).alias("top"))
    )
    return top.select("repository_directory", "item_type", "item_key", *[F.col(f"top.{c}").alias(c) for c in order]).select(*REPO_COLUMNS)


def _duplicate_identities(df: DataFrame, location: str) -> DataFrame:
    every = F.struct(*df.columns)
    return (
        df.where(F.col("item_key").isNotNull())
        .groupBy(location, "item_type", "item_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("revision").alias("revisions"),
            (F.count_distinct(every) == 1).alias("exact_repeat"),
        )
        .where(F.col("rows") > 1)
    )


def source_duplicate_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities repeated within one directory's snapshot: exact repeats or conflicts."""
    (repo,) = load(spark, base_dir, "repo_items")
    return _duplicate_identities(repo, "repository_directory")


def current_duplicate_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities repeated within one workspace's published state."""
    (pub,) = load(spark, base_dir, "published_items")
    return _duplicate_identities(pub, "workspace_id")


def definition_size_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definition length profile (code points) per item type."""
    (repo,) = load(spark, base_dir, "repo_items")
    n = code_points("definition").cast("long")
    return (
        repo.where(F.col("definition").isNotNull())
        .groupBy("item_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(n).alias("min_chars"),
            F.max(n).alias("max_chars"),
            F.sum(n).alias("total_chars"),
            F.avg(n).alias("avg_chars"),
        )
    )


def approx_definition_size_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile published definition length per type."""
    (pub,) = load(spark, base_dir, "published_items")
    n = code_points("definition").cast("double")
    agg = pub.where(F.col("definition").isNotNull()).groupBy("item_type").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(n, [0.5, 0.95], accuracy).alias("q")
    )
    return agg.select("item_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def item_environment_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per published item: how many workspaces hold it and how its revisions differ."""
    (pub,) = load(spark, base_dir, "published_items")
    return (
        pub.where(F.col("item_key").isNotNull())
        .groupBy("item_type", "item_key")
        .agg(
            F.count_distinct("workspace_id").alias("workspaces"),
            F.min("revision").alias("min_revision"),
            F.max("revision").alias("max_revision"),
            F.count_distinct("revision").alias("revisions"),
        )
    )


def workspace_inventory_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct items per workspace and type, per workspace, and in total."""
    (pub,) = load(spark, base_dir, "published_items")
    r = pub.rollup("workspace_id", "item_type").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"), F.count_distinct("item_key").alias("items")
    )
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "workspace").otherwise("total")
    return r.select(level.alias("level"), "workspace_id", "item_type", "rows", "items")


def unmanaged_workspace_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published items in workspaces that no environment deploys to."""
    pub, cfg = load(spark, base_dir, "published_items", "deploy_config")
    managed = cfg.where(F.col("workspace_id").isNotNull()).select("workspace_id").distinct()
    return (
        pub.join(managed, "workspace_id", "left_anti")
        .groupBy("workspace_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("item_key").alias("items"),
            F.array_sort(F.collect_set("item_type")).alias("types"),
        )
    )


def items_unknown_to_source_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows whose key appears in no snapshot and nowhere in the feed."""
    pub, repo, c = load(spark, base_dir, "published_items", "repo_items", "item_commits")
    known = repo.select("item_key").unionByName(c.select("item_key")).where(F.col("item_key").isNotNull()).distinct()
    return (
        pub.where(F.col("item_key").isNotNull())
        .join(known, "item_key", "left_anti")
        .select("workspace_id", "item_type", "item_key", "display_name", "revision")
    )


def display_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of one type and directory whose names collide ignoring case,
    Unicode form and outer white space."""
    (repo,) = load(spark, base_dir, "repo_items")
    named = (
        repo.where(F.col("item_type").isNotNull() & F.col("item_key").isNotNull() & F.col("display_name").isNotNull())
        .select("repository_directory", "item_type", "item_key", "display_name")
        .distinct()
        .withColumn("name_key", name_key("display_name"))
    )
    return (
        named.groupBy("repository_directory", "item_type", "name_key")
        .agg(F.array_sort(F.collect_set("item_key")).alias("item_keys"))
        .withColumn("n", F.size("item_keys").cast("long"))
        .where(F.col("n") >= 2)
    )


def malformed_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows whose definition is missing or not one well-formed JSON object."""
    (repo,) = load(spark, base_dir, "repo_items")
    facts = repo.select("repository_directory", "item_type", "item_key", "definition", definition_facts("definition").alias("f"))
    problem = F.when(F.col("definition").isNull(), "missing").when(~F.col("f.is_object"), "invalid_json")
    return facts.select(
        "repository_directory", "item_type", "item_key", problem.alias("problem"), code_points("definition").alias("chars")
    ).where(F.col("problem").isNotNull())


def definition_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of the parts list of every well-formed definition."""
    (repo,) = load(spark, base_dir, "repo_items")
    facts = repo.select("repository_directory", "item_type", "item_key", definition_facts("definition").alias("f"))
    parts = facts.where(F.col("f.has_parts")).select(
        "repository_directory", "item_type", "item_key",
        F.posexplode(F.arrays_zip(F.col("f.part_paths").alias("path"), F.col("f.part_bytes").alias("bytes"))).alias("part_index", "p"),
    )
    return parts.select(
        "repository_directory", "item_type", "item_key",
        F.col("part_index").cast("int"), F.col("p.path").alias("path"), F.col("p.bytes").alias("bytes"),
    )


def definition_field_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose definition's own key or displayName disagrees with the row."""
    (repo,) = load(spark, base_dir, "repo_items")
    facts = repo.select("repository_directory", "item_type", "item_key", "display_name", definition_facts("definition").alias("f"))
    objects = facts.where(F.col("f.is_object"))
    key_bad = ~F.coalesce(F.col("f.key_is_int") & (F.col("f.key") == F.col("item_key")), F.lit(False))
    name_bad = ~F.coalesce(F.col("f.name_is_str") & (F.col("f.name") == F.col("display_name")), F.lit(False))
    fields = F.array(F.when(key_bad, F.lit("key")), F.when(name_bad, F.lit("displayName")))
    return objects.select(
        "repository_directory", "item_type", "item_key", F.explode(F.filter(fields, lambda x: x.isNotNull())).alias("field")
    )


def embedded_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client secrets written into definitions, in the snapshot and the feed,
    reported by location with only their last four characters."""
    repo, c = load(spark, base_dir, "repo_items", "item_commits")

    def scan(df: DataFrame, name: str) -> DataFrame:
        hits = df.select(
            F.lit(name).alias("found_in"),
            F.col("repository_directory").alias("location"),
            "item_key",
            "commit_id",
            F.explode(client_secrets(F.col("definition"))).alias("secret"),
        )
        return hits.select("found_in", "location", "item_key", "commit_id", F.substring("secret", -4, 4).alias("masked"))

    return scan(repo, "repo_items").unionByName(scan(c, "item_commits"))


def _row_digest(cols) -> F.Column:
    """SHA-256 over an unambiguous text form of a row (nulls included)."""
    parts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("~")) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def quarantine_bad_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the snapshot into clean rows and quarantined rows with a reason.

    The first reason that applies wins: ``null_key``, ``bad_type``,
    ``bad_definition``, ``repeated_row`` (extra copies of an otherwise clean
    row).  Copies are found by a digest of the whole row: the first copy in
    scan order stays clean, the others are quarantined; the one-row-per-
    digest side joins back to the rows, and adaptive execution splits a hot
    group of copies.  Clean rows and quarantined rows are written to two
    folders of the run; the quarantined rows are returned.
    """
    (repo,) = load(spark, base_dir, "repo_items")
    facts = repo.withColumn("_obj", definition_facts("definition")["is_object"])
    reason = (
        F.when(F.col("item_key").isNull(), "null_key")
        .when(~F.coalesce(F.col("item_type").isin(KNOWN_TYPES), F.lit(False)), "bad_type")
        .when(F.col("definition").isNull() | ~F.col("_obj"), "bad_definition")
    )
    tagged = facts.select(*REPO_COLUMNS, reason.alias("reason"), F.monotonically_increasing_id().alias("_id"))
    candidates = tagged.where(F.col("reason").isNull()).withColumn("_digest", _row_digest(REPO_COLUMNS))
    firsts = candidates.groupBy("_digest").agg(F.min("_id").alias("_first"))
    judged = candidates.join(firsts, "_digest").select(
        *REPO_COLUMNS, F.when(F.col("_id") != F.col("_first"), F.lit("repeated_row")).alias("reason")
    )
    every = tagged.where(F.col("reason").isNotNull()).select(*REPO_COLUMNS, "reason").unionByName(judged)
    out = run_dir(spark, "quarantine_bad_source_rows", base_dir, ["repo_items"])
    judged_back = spark.read.parquet(publish_once(every, f"{out}/judged"))
    publish_once(judged_back.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    quarantine = publish_once(judged_back.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return spark.read.schema(judged_back.schema).parquet(quarantine)


# ------------------------------------------------------------ reference SQL

LATEST_SOURCE_REVISION_SQL = """
SELECT repository_directory, item_type, item_key, logical_id, display_name, definition, depends_on, revision, commit_id, committed_at
FROM (SELECT *, row_number() OVER (PARTITION BY repository_directory, item_type, item_key
        ORDER BY revision DESC NULLS LAST, committed_at DESC NULLS LAST, commit_id DESC NULLS LAST,
                 logical_id DESC NULLS LAST, display_name DESC NULLS LAST, definition DESC NULLS LAST,
                 depends_on DESC NULLS LAST) AS rn
      FROM repo_items WHERE item_key IS NOT NULL)
WHERE rn = 1
"""

DUPLICATE_IDENTITIES_SQL = """
SELECT {loc}, item_type, item_key, count(*) AS rows, count(DISTINCT revision) AS revisions,
       count(DISTINCT ({cols})) = 1 AS exact_repeat
FROM {table} WHERE item_key IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
SOURCE_DUPLICATE_IDENTITIES_SQL = DUPLICATE_IDENTITIES_SQL.format(
    loc="repository_directory", table="repo_items", cols=", ".join(REPO_COLUMNS))
CURRENT_DUPLICATE_IDENTITIES_SQL = DUPLICATE_IDENTITIES_SQL.format(
    loc="workspace_id", table="published_items", cols=", ".join(PUBLISHED_COLUMNS))

DEFINITION_SIZE_BY_TYPE_SQL = """
SELECT item_type, count(*) AS rows, min(length(definition))::BIGINT AS min_chars, max(length(definition))::BIGINT AS max_chars,
       sum(length(definition))::BIGINT AS total_chars, avg(length(definition)) AS avg_chars
FROM repo_items WHERE definition IS NOT NULL GROUP BY 1
"""

ITEM_ENVIRONMENT_SPREAD_SQL = """
SELECT item_type, item_key, count(DISTINCT workspace_id) AS workspaces, min(revision) AS min_revision,
       max(revision) AS max_revision, count(DISTINCT revision) AS revisions
FROM published_items WHERE item_key IS NOT NULL GROUP BY 1, 2
"""

WORKSPACE_INVENTORY_ROLLUP_SQL = """
SELECT CASE grouping(workspace_id, item_type) WHEN 0 THEN 'type' WHEN 1 THEN 'workspace' ELSE 'total' END AS level,
       workspace_id, item_type, count(*) AS rows, count(DISTINCT item_key) AS items
FROM published_items GROUP BY ROLLUP (workspace_id, item_type)
"""

UNMANAGED_WORKSPACE_ITEMS_SQL = """
SELECT workspace_id, count(*) AS rows, count(DISTINCT item_key) AS items,
       coalesce(list_sort(list(DISTINCT item_type) FILTER (WHERE item_type IS NOT NULL)), []) AS types
FROM published_items
WHERE workspace_id NOT IN (SELECT workspace_id FROM deploy_config WHERE workspace_id IS NOT NULL)
GROUP BY 1
"""

ITEMS_UNKNOWN_TO_SOURCE_CONTROL_SQL = """
SELECT workspace_id, item_type, item_key, display_name, revision FROM published_items p
WHERE item_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repo_items r WHERE r.item_key = p.item_key)
  AND NOT EXISTS (SELECT 1 FROM item_commits c WHERE c.item_key = p.item_key)
"""

EMBEDDED_SECRET_SCAN_SQL = """
WITH hits AS (
  SELECT 'repo_items' AS found_in, repository_directory AS location, item_key, commit_id,
         unnest(regexp_extract_all(definition, '"(?i:clientsecret)"\\s*:\\s*"([^"\\\\]{16,})"', 1)) AS secret
  FROM repo_items
  UNION ALL
  SELECT 'item_commits', repository_directory, item_key, commit_id,
         unnest(regexp_extract_all(definition, '"(?i:clientsecret)"\\s*:\\s*"([^"\\\\]{16,})"', 1))
  FROM item_commits)
SELECT found_in, location, item_key, commit_id, right(secret, 4) AS masked FROM hits
"""

DISPLAY_NAME_CONFLICTS_SQL = """
SELECT repository_directory, item_type, lower(trim(nfc_normalize(display_name))) AS name_key,
       list_sort(list(DISTINCT item_key)) AS item_keys, count(DISTINCT item_key) AS n
FROM repo_items WHERE item_type IS NOT NULL AND item_key IS NOT NULL AND display_name IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT item_key) >= 2
"""

MALFORMED_DEFINITIONS_SQL = """
SELECT repository_directory, item_type, item_key,
       CASE WHEN definition IS NULL THEN 'missing' ELSE 'invalid_json' END AS problem,
       length(definition)::INT AS chars
FROM repo_items
WHERE definition IS NULL OR NOT json_valid(definition) OR json_type(definition) <> 'OBJECT'
"""

WELL_FORMED_CTE = """o AS (
  SELECT *, definition::JSON AS j FROM repo_items
  WHERE definition IS NOT NULL AND json_valid(definition) AND json_type(definition) = 'OBJECT')"""

DEFINITION_PARTS_SQL = "WITH " + WELL_FORMED_CTE + """,
e AS (SELECT repository_directory, item_type, item_key, j,
             unnest(range(json_array_length(j, '$.parts')::BIGINT)) AS i
      FROM o WHERE json_type(j, '$.parts') = 'ARRAY')
SELECT repository_directory, item_type, item_key, i::INT AS part_index,
       CASE WHEN json_type(j, '$.parts[' || i || '].path') = 'VARCHAR'
            THEN json_extract_string(j, '$.parts[' || i || '].path') END AS path,
       CASE WHEN json_type(j, '$.parts[' || i || '].bytes') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.parts[' || i || '].bytes') AS BIGINT) END AS bytes
FROM e
"""

DEFINITION_FIELD_MISMATCH_SQL = "WITH " + WELL_FORMED_CTE + """
SELECT repository_directory, item_type, item_key, 'key' AS field FROM o
WHERE NOT coalesce(json_type(j, '$.key') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract(j, '$.key') AS BIGINT) = item_key, false)
UNION ALL
SELECT repository_directory, item_type, item_key, 'displayName' FROM o
WHERE NOT coalesce(json_type(j, '$.displayName') = 'VARCHAR'
                   AND json_extract_string(j, '$.displayName') = display_name, false)
"""

QUARANTINE_BAD_SOURCE_ROWS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN item_key IS NULL THEN 'null_key'
                 WHEN item_type IS NULL OR item_type NOT IN ('Report', 'SemanticModel', 'Notebook', 'DataPipeline', 'Lakehouse', 'Dataflow') THEN 'bad_type'
                 WHEN definition IS NULL OR NOT json_valid(definition) OR json_type(definition) <> 'OBJECT' THEN 'bad_definition' END AS first_reason
  FROM repo_items),
n AS (SELECT *, row_number() OVER (PARTITION BY repository_directory, item_type, item_key, logical_id, display_name,
                                   definition, depends_on, revision, commit_id, committed_at) AS copy FROM r)
SELECT repository_directory, item_type, item_key, logical_id, display_name, definition, depends_on, revision, commit_id, committed_at,
       coalesce(first_reason, 'repeated_row') AS reason
FROM n WHERE first_reason IS NOT NULL OR copy > 1
"""


def near_duplicate_definitions(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct items of one type whose definitions are nearly
    identical (Jaccard similarity of word 3-shingles >= ``threshold``)."""
    from wharf.operators.similarity import near_duplicate_pairs
    from wharf.session import checkpoint_dir

    checkpoint_dir(spark)
    (repo,) = load(spark, base_dir, "repo_items")
    latest = (
        repo.where(F.col("item_key").isNotNull())
        .groupBy("item_key")
        .agg(F.max(F.struct("revision", "committed_at", "commit_id", "item_type", "definition")).alias("t"))
        .select("item_key", F.col("t.item_type").alias("item_type"), F.col("t.definition").alias("definition"))
        .where(F.col("item_type").isNotNull() & F.col("definition").isNotNull())
    )
    return near_duplicate_pairs(latest, "item_key", "item_type", "definition", threshold=threshold)
