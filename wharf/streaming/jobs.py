"""Structured Streaming jobs over the change feed and the deploy runs.

Each job reads its tables as file streams, keeps its progress in a
checkpoint folder below the run folder in the shared checkpoint directory,
and writes every micro-batch's output into a folder named after the batch id
(overwritten if the batch is replayed).  Together with Spark's checkpointed
offsets and state stores this gives exactly-once results: a restart after a
stop resumes from saved progress, replays at most the unfinished batch, and
never counts an event twice.  The returned DataFrame reads the accumulated
output back and folds it to the final table.

The jobs run with ``trigger(availableNow=True)``: they process everything
available and stop, which is how a scheduled incremental job runs; the same
query with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.columns import main_branch, seconds_between
from wharf.operators.changefeed import EVENT_ORDER, ITEM
from wharf.plans.common import load, run_dir, stream_dir
from wharf.sources.release import is_folder, path_exists, publish_once
from wharf.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 256) -> DataFrame:
    """Table ``name`` below ``base_dir`` as a file stream with its declared
    schema, whether it is a folder of part files or a single file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, table_path(base_dir, name)):
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_until_caught_up(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Process everything available through ``handle(batch, batch_id)`` and stop."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch handler writing each batch to ``folder/batch=<id>`` (replay-safe)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return handle


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batch folders written by ``batch_writer`` (with a ``batch`` column)."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(folder)


# --------------------------------------------------------------- jobs

def stream_latest_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current main-branch definition of every item, maintained from the feed.

    A streaming aggregation keeps, per item, the greatest event by
    (committed_at, received_at, commit_id) in Spark's state store, so a late
    older event never overwrites a newer one and a redelivered copy changes
    nothing.  Each micro-batch's updated items are merged into a keyed change
    table; a winning delete stays as a tombstone there and removes the item
    from the final table."""
    out = stream_dir(spark, "stream_latest_definitions", base_dir, version=1)
    payload = ["change_kind", "display_name", "definition"]
    events = read_stream(spark, base_dir, "item_commits").where(main_branch())
    latest = events.groupBy(*ITEM).agg(F.max(F.struct(*EVENT_ORDER, *payload)).alias("top"))
    run_until_caught_up(
        latest,
        batch_writer(f"{out}/changes", lambda b: b.select(*ITEM, "top.*")),
        f"{out}/checkpoint",
    )
    schema = latest.select(*ITEM, "top.*").schema
    changes = read_batches(spark, f"{out}/changes", schema)
    final = changes.groupBy(*ITEM).agg(F.max(F.struct(*EVENT_ORDER, *payload)).alias("top")).select(*ITEM, "top.*")
    return final.where(F.col("change_kind") != "deleted").select(
        *ITEM, "display_name", "definition", "commit_id", "committed_at"
    )


LATENESS_HOURS = 2


def stream_hourly_change_counts(spark: SparkSession, base_dir: str, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Hourly change counts per directory; events that arrive later than the
    window end plus the allowed lateness are dropped and counted apart.

    Whether an event is late follows from its own times, so batches only store
    the narrow event keys with that mark.  No watermark can drop an event before
    it is counted, and no state grows with a directory.  Copies that arrive in
    different batches collapse when the keys are counted.  The dropped events
    per window are written below ``dropped``, a folder for each state of
    progress."""
    out = stream_dir(spark, f"stream_hourly_change_counts_{lateness_hours}", base_dir, version=2)
    start = F.date_trunc("hour", "committed_at")
    late = F.col("received_at") > start + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    events = read_stream(spark, base_dir, "item_commits").select(
        "repository_directory", start.alias("window_start"), "commit_id", "item_key", late.alias("late")
    )
    run_until_caught_up(events, batch_writer(f"{out}/events", lambda b: b.distinct()), f"{out}/checkpoint", mode="append")
    stored = read_batches(spark, f"{out}/events", events.schema)
    window = ["repository_directory", "window_start"]
    per_item = stored.drop("batch").distinct().groupBy(*window, "late", "item_key").agg(F.count("*").alias("n"))
    counts = per_item.groupBy(*window, "late").agg(F.sum("n").alias("events"), F.count("*").alias("items"))
    progress = stored.agg(F.max("batch")).first()[0]
    publish_once(counts.where("late").select(*window, F.col("events").alias("dropped")), f"{out}/dropped/through_batch_{progress}")
    return counts.where("not late").select(*window, "events", "items")


def stream_run_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest run (greatest queued_at, then run_id) of every environment, kept
    as a keyed table updated while runs arrive."""
    out = stream_dir(spark, "stream_run_status_latest", base_dir, version=1)
    runs = read_stream(spark, base_dir, "deploy_runs")
    latest = runs.groupBy("environment").agg(F.max(F.struct("queued_at", "run_id", "status", "finished_at")).alias("top"))
    run_until_caught_up(latest, batch_writer(f"{out}/changes", lambda b: b.select("environment", "top.*")), f"{out}/checkpoint")
    changes = read_batches(spark, f"{out}/changes", latest.select("environment", "top.*").schema)
    final = changes.groupBy("environment").agg(F.max(F.struct("queued_at", "run_id", "status", "finished_at")).alias("top"))
    return final.select("environment", "top.run_id", "top.status", "top.queued_at", "top.finished_at")


MATCH_WINDOW_HOURS = 24


def stream_commit_run_matches(spark: SparkSession, base_dir: str, hours: int = MATCH_WINDOW_HOURS) -> DataFrame:
    """Runs queued within ``hours`` after the commit they deploy.

    Both feeds are read as streams that keep no state: each batch stores its
    commits' earliest times and its runs as narrow tables.  A commit may reach
    the feed days after the run that deployed it, so the two are matched over
    what has been stored, where a late commit still finds its run."""
    out = stream_dir(spark, "stream_commit_run_matches", base_dir, version=2)
    rows = read_stream(spark, base_dir, "item_commits").select("commit_id", F.col("committed_at").alias("t"))
    runs = read_stream(spark, base_dir, "deploy_runs").where("commit_id is not null").select("run_id", "commit_id", "environment", "queued_at")

    def earliest(commits: DataFrame) -> DataFrame:
        return commits.groupBy("commit_id").agg(F.min("t").alias("t"))

    run_until_caught_up(rows, batch_writer(f"{out}/commits", earliest), f"{out}/checkpoint-commits", mode="append")
    run_until_caught_up(runs, batch_writer(f"{out}/runs"), f"{out}/checkpoint-runs", mode="append")
    times = earliest(read_batches(spark, f"{out}/commits", rows.schema))
    stored = read_batches(spark, f"{out}/runs", runs.schema)
    within = (F.col("queued_at") >= F.col("t")) & (F.col("queued_at") <= F.col("t") + F.expr(f"INTERVAL {hours} HOURS"))
    matched = stored.join(times, "commit_id").where(within)
    return matched.select("run_id", "commit_id", "environment", seconds_between("t", "queued_at").alias("delay_seconds"))


# ------------------------------------------------------------ reference SQL

STREAM_HOURLY_CHANGE_COUNTS_SQL = """
SELECT repository_directory, date_trunc('hour', committed_at) AS window_start, count(*) AS events,
       count(DISTINCT item_key) AS items
FROM (SELECT DISTINCT * FROM item_commits)
WHERE received_at <= date_trunc('hour', committed_at) + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

STREAM_RUN_STATUS_LATEST_SQL = """
SELECT environment, run_id, status, queued_at, finished_at
FROM (SELECT *, row_number() OVER (PARTITION BY environment ORDER BY queued_at DESC, run_id DESC) AS rn FROM deploy_runs)
WHERE rn = 1
"""

STREAM_COMMIT_RUN_MATCHES_SQL = """
WITH c AS (SELECT commit_id, min(committed_at) AS t FROM item_commits GROUP BY 1)
SELECT r.run_id, r.commit_id, r.environment, (epoch_us(r.queued_at) - epoch_us(c.t)) / 1e6 AS delay_seconds
FROM deploy_runs r JOIN c ON c.commit_id = r.commit_id
WHERE r.queued_at >= c.t AND r.queued_at <= c.t + INTERVAL 24 HOUR
"""


def deploy_on_run_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each succeeded run read from the run stream deploys its environment
    onto the state earlier deploys left; returns every deployed environment's
    final state.

    Validity is judged once per start from the tables.  Every micro-batch
    deploys the valid environments it names in one plan (keyed by environment),
    reading as current state the latest release of an environment already
    deployed, else the published table, and writes the releases to
    ``releases/batch=<id>/environment=<name>``.  ``deployed/batch=<id>`` names
    the environments of a batch, also those whose release is empty.  Runs naming
    an unknown or invalid environment are counted in ``rejected/batch=<id>``.
    Progress belongs to the base folder, not to its content: a restart neither
    repeats nor loses a run, and a new repository snapshot is deployed by the
    runs that come after it.
    """
    from wharf.operators.fleet import environment_checks, fleet_from_settings, validity
    from wharf.operators.settings import resolve_settings

    cfg, repo, pub = load(spark, base_dir, "deploy_config", "repo_items", "published_items")
    tables = ["deploy_config", "repo_items", "published_items"]
    judged_at = run_dir(spark, "deploy_on_run_stream", base_dir, tables)
    out = stream_dir(spark, "deploy_on_run_stream", base_dir, version=1)
    checks = spark.read.parquet(publish_once(validity(environment_checks(cfg, repo, pub)), f"{judged_at}/checks"))
    settings_cols = resolve_settings(cfg).columns
    valid = checks.where("valid").select(*settings_cols)
    known = checks.select("environment", "valid")
    state_schema = T.StructType([T.StructField("environment", T.StringType()), *SCHEMAS["published_items"].fields])
    place_schema = T.StructType([state_schema["environment"], state_schema["workspace_id"]])

    def latest_releases(before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The rows of each environment's last release, and where it was deployed."""
        deployed = read_batches(spark, f"{out}/deployed", place_schema)
        if before is not None:
            deployed = deployed.where(F.col("batch") < before)
        last = deployed.groupBy("environment").agg(F.max(F.struct("batch", "workspace_id")).alias("d")).select("environment", "d.*")
        rows = read_batches(spark, f"{out}/releases", state_schema)
        return rows.join(last.select("environment", "batch"), ["environment", "batch"]).select(*state_schema.names), last

    def deploy_batch(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("status") == "succeeded").select("environment", "run_id")
        judged = ok.join(known, "environment", "left")
        rejected = judged.where(~F.coalesce(F.col("valid"), F.lit(False))).groupBy("environment").agg(
            F.count(F.lit(1)).alias("runs"), F.first(F.col("valid").isNull()).alias("unknown")
        )
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        hit = valid.join(ok.select("environment").distinct(), "environment")
        if hit.isEmpty():
            return
        previous, places = latest_releases(before=batch_id)
        current = pub.join(places.select("workspace_id").distinct(), "workspace_id", "left_anti").unionByName(previous.drop("environment"))
        # Rows of one environment meet before the write: else every task opens a
        # file for each environment.  Large environments are still split.
        state = fleet_from_settings(hit, repo, current).state().hint("rebalance", F.col("environment"))
        state.write.mode("overwrite").partitionBy("environment").parquet(f"{out}/releases/batch={batch_id}")
        hit.select(*place_schema.names).write.mode("overwrite").parquet(f"{out}/deployed/batch={batch_id}")

    run_until_caught_up(read_stream(spark, base_dir, "deploy_runs"), deploy_batch, f"{out}/checkpoint", mode="append")
    return latest_releases()[0]


def _deploy_on_run_stream_sql() -> str:
    from wharf.plans.deploy_jobs import DEPLOY_ALL_ENVIRONMENTS_SQL

    return (
        "SELECT * FROM (" + DEPLOY_ALL_ENVIRONMENTS_SQL + ") "
        "WHERE environment IN (SELECT environment FROM deploy_runs WHERE status = 'succeeded')"
    )


# Every valid environment with a succeeded run ends in its deployed state.
DEPLOY_ON_RUN_STREAM_SQL = _deploy_on_run_stream_sql()
