"""Jobs over deploy runs, and jobs relating runs to the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.columns import is_listed, seconds_between, utc_day
from wharf.operators.changefeed import dedupe_events, latest_per_item, main_events
from wharf.operators.sequence import ordered_sequence
from wharf.plans.common import load

RUN_ORDER = ["queued_at", "run_id"]
FINISHED = ["succeeded", "failed"]


def _duration():
    return seconds_between("started_at", "finished_at")


def run_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration statistics per environment and outcome."""
    (r,) = load(spark, base_dir, "deploy_runs")
    d = _duration()
    return r.groupBy("environment", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(d).alias("timed"),
        F.min(d).alias("min_s"),
        F.max(d).alias("max_s"),
        F.avg(d).alias("avg_s"),
    )


def _failure_counts():
    finished = F.count_if(F.col("status").isin(FINISHED))
    failed = F.count_if(F.col("status") == "failed")
    return [
        F.count(F.lit(1)).alias("runs"),
        finished.alias("finished"),
        failed.alias("failed"),
        F.when(finished > 0, failed / finished).alias("failure_rate"),
    ]


def run_failure_rate_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per environment and ISO week (weeks start on Monday, UTC)."""
    (r,) = load(spark, base_dir, "deploy_runs")
    week = F.to_date(F.date_trunc("week", "queued_at"))
    return r.groupBy("environment", week.alias("week")).agg(*_failure_counts())


def agent_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per build agent and trigger."""
    (r,) = load(spark, base_dir, "deploy_runs")
    return r.groupBy("agent", "trigger").agg(*_failure_counts())


def runs_per_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs and failures by ISO weekday (1 = Monday) and UTC hour."""
    (r,) = load(spark, base_dir, "deploy_runs")
    return r.groupBy(
        (F.weekday("queued_at") + 1).alias("weekday"), F.hour("queued_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "failed").alias("failed"))


def unknown_environment_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs naming an environment the configuration does not have."""
    cfg, r = load(spark, base_dir, "deploy_config", "deploy_runs")
    return r.join(cfg.select("environment"), "environment", "left_anti").select("run_id", "environment", "queued_at", "status")


def runs_without_known_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose commit is missing or never appears in the change feed."""
    r, c = load(spark, base_dir, "deploy_runs", "item_commits")
    known = c.select("commit_id").distinct().withColumn("known", F.lit(True))
    j = r.join(known, "commit_id", "left")
    reason = F.when(F.col("commit_id").isNull(), "null_commit").when(F.col("known").isNull(), "unknown_commit")
    return j.select("run_id", "environment", "commit_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_run_duration_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentile durations of succeeded runs per environment.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``n / accuracy``."""
    (r,) = load(spark, base_dir, "deploy_runs")
    ok = r.where((F.col("status") == "succeeded") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    q = F.percentile_approx(_duration(), [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("environment").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
    return agg.select("environment", "runs", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive failures per environment and the one still open.

    Each failure is tagged with the number of successes before it (a running
    sum in queue order), so a streak is a group of failures sharing that
    number; no task needs more than one day of one environment's runs.
    """
    (r,) = load(spark, base_dir, "deploy_runs")
    done = r.where(F.col("status").isin(FINISHED)).select(
        "environment", "run_id", "queued_at", (F.col("status") == "succeeded").cast("int").alias("ok")
    )
    seq = ordered_sequence(done, ["environment"], RUN_ORDER, F.date_trunc("day", "queued_at"), cumulate=["ok"])
    streaks = (
        seq.where(F.col("ok") == 0)
        .groupBy("environment", F.col("cum_ok").alias("after"))
        .agg(F.count(F.lit(1)).alias("length"), F.min("queued_at").alias("start"))
    )
    per_env = done.groupBy("environment").agg(F.sum("ok").alias("successes"))
    best = streaks.groupBy("environment").agg(
        F.max("length").alias("longest"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("longest_start"),
    )
    tail = streaks.join(per_env, "environment").where(F.col("after") == F.col("successes")).select(
        "environment", F.col("length").alias("open_streak")
    )
    return per_env.join(best, "environment", "left").join(tail, "environment", "left").select(
        "environment",
        F.coalesce("longest", F.lit(0)).cast("int").alias("longest"),
        "longest_start",
        F.coalesce("open_streak", F.lit(0)).cast("int").alias("open_streak"),
    )


OVERLAP_BUCKET_SECONDS = 15 * 60


def overlapping_runs(spark: SparkSession, base_dir: str, bucket_seconds: int = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """Pairs of runs of one environment whose [start, finish) intervals overlap.

    Range join by time bucket: every run is listed under each bucket it
    touches, runs meet only within (environment, bucket), and a pair is kept
    in the single bucket holding the later of the two starts, so it is
    reported once.
    """
    (r,) = load(spark, base_dir, "deploy_runs")
    timed = r.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull() & (F.col("finished_at") > F.col("started_at")))
    s = F.floor(F.unix_micros("started_at") / (bucket_seconds * 1_000_000))
    f = F.floor((F.unix_micros("finished_at") - 1) / (bucket_seconds * 1_000_000))
    spans = timed.select("environment", "run_id", "started_at", "finished_at", F.explode(F.sequence(s, f)).alias("bucket"))
    a, b = spans.alias("a"), spans.alias("b")
    pairs = a.join(
        b,
        (F.col("a.environment") == F.col("b.environment"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.run_id") < F.col("b.run_id")),
    )
    later_start = F.greatest("a.started_at", "b.started_at")
    earlier_end = F.least("a.finished_at", "b.finished_at")
    own_bucket = F.floor(F.unix_micros(later_start) / (bucket_seconds * 1_000_000)) == F.col("a.bucket")
    return pairs.where((later_start < earlier_end) & own_bucket).select(
        F.col("a.environment").alias("environment"),
        F.col("a.run_id").alias("run_a"),
        F.col("b.run_id").alias("run_b"),
        seconds_between(later_start, earlier_end).alias("overlap_seconds"),
    )


def first_deploys(cfg: DataFrame, c: DataFrame, r: DataFrame) -> DataFrame:
    """The first succeeded run queued at or after each main-branch commit, for
    each environment built from its directory; nulls where there is none.

    An as-of join without pairs: each succeeded run covers the commit times
    after the previous succeeded run of its environment and up to its own
    queue time, so every commit falls into exactly one run's interval.  The
    intervals are split by day and joined to commits on (environment, day).
    """
    commits = main_events(c).groupBy("commit_id", "repository_directory").agg(F.min("committed_at").alias("t"))
    envs = cfg.where(F.col("repository_directory").isNotNull()).select("environment", "repository_directory")
    wanted = commits.join(envs, "repository_directory")
    ok = r.where(F.col("status") == "succeeded").select("environment", "run_id", "queued_at", "finished_at")
    seq = ordered_sequence(ok, ["environment"], RUN_ORDER, F.date_trunc("day", "queued_at"), prev=["queued_at"])
    first_day = commits.agg(F.min(utc_day("t"))).first()[0]
    lo_day = F.coalesce(utc_day("prev_queued_at"), F.lit(first_day) if first_day else utc_day("queued_at"))
    intervals = seq.select(
        "environment", "run_id", "finished_at",
        F.col("prev_queued_at").alias("lo"),
        F.col("queued_at").alias("hi"),
        F.explode(F.sequence(F.least(lo_day, utc_day("queued_at")), utc_day("queued_at"))).alias("day"),
    )
    w = wanted.withColumn("day", utc_day("t")).alias("w")
    iv = intervals.alias("i")
    j = w.join(
        iv,
        (F.col("w.environment") == F.col("i.environment"))
        & (F.col("w.day") == F.col("i.day"))
        & (F.col("i.lo").isNull() | (F.col("i.lo") < F.col("w.t")))
        & (F.col("w.t") <= F.col("i.hi")),
        "left",
    )
    return j.select("w.commit_id", "w.repository_directory", "w.environment", "i.run_id", "w.t", "i.finished_at")


def commit_to_deploy_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wait from each main-branch commit to the first succeeded deploy of
    each environment built from its directory."""
    found = first_deploys(*load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs"))
    return found.select("commit_id", "repository_directory", "environment", "run_id", seconds_between("t", "finished_at").alias("latency_seconds"))


def waiting_curve(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share still waiting, per environment.

    ``waits(environment, hours, live)`` holds one row per commit: how long it
    waited, and whether it then went live or was still waiting when last seen.
    Commits still waiting count as at risk up to their hour, so slow deploys are
    not hidden by leaving them out.  Commits are counted per hour first; the
    running product then sees one row per hour, however many commits there are."""
    per_hour = waits.groupBy("environment", "hours").agg(F.count_if("live").alias("live"), F.count("*").alias("n"))
    by_hour = Window.partitionBy("environment").orderBy("hours")
    at_risk = F.sum("n").over(by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = per_hour.withColumn("at_risk", at_risk).where("live > 0")
    share = F.product(1 - F.col("live") / F.col("at_risk")).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("environment", "hours", "live", "at_risk", share.alias("waiting_share"))


def commit_wait_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of commits that still wait for their deploy after each hour, per
    environment, commits that were never deployed included."""
    cfg, commits, runs = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs")
    last_seen = runs.agg(F.max("queued_at")).first()[0]
    until = F.unix_micros(F.coalesce("finished_at", F.lit(last_seen).cast("timestamp")))
    waits = first_deploys(cfg, commits, runs).withColumn("micros", until - F.unix_micros("t")).where("micros >= 0")
    hours = F.expr("cast((micros + 3599999999) div 3600000000 as int)")
    return waiting_curve(waits.select("environment", hours.alias("hours"), F.col("finished_at").isNotNull().alias("live")))


def _last_success(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "succeeded").groupBy("environment").agg(F.max("queued_at").alias("cutoff"))


def stale_environments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Environments whose last succeeded deploy predates their directory's newest main change."""
    cfg, c, r = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs")
    ev = dedupe_events(main_events(c))
    last_commit = ev.groupBy("repository_directory").agg(F.max("committed_at").alias("last_commit_at"))
    envs = (
        cfg.where(F.col("repository_directory").isNotNull())
        .select("environment", "repository_directory")
        .join(last_commit, "repository_directory")
        .join(_last_success(r), "environment", "left")
        .where(F.col("cutoff").isNull() | (F.col("last_commit_at") > F.col("cutoff")))
    )
    per_instant = ev.groupBy("repository_directory", "committed_at").agg(F.count(F.lit(1)).alias("n"))
    pending = (
        envs.select("environment", "repository_directory", "cutoff")
        .join(per_instant, "repository_directory")
        .where(F.col("cutoff").isNull() | (F.col("committed_at") > F.col("cutoff")))
        .groupBy("environment")
        .agg(F.sum("n").alias("pending_events"))
    )
    return envs.join(pending, "environment", "left").select(
        "environment",
        "last_commit_at",
        F.col("cutoff").alias("last_success_at"),
        F.coalesce("pending_events", F.lit(0)).cast("long").alias("pending_events"),
    )


def incremental_changes_since_last_deploy(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope items changed on main since each environment's last succeeded run.

    An item's last event is its newest; if that is not after the cutoff,
    none is.  So the feed is reduced to one latest event per item first (a
    partially aggregated max), and only then joined to the environments.
    """
    cfg, c, r = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs")
    latest = latest_per_item(main_events(c), ["change_kind", "committed_at"])
    envs = (
        cfg.where(F.col("repository_directory").isNotNull() & F.col("item_types_in_scope").isNotNull())
        .select("environment", "repository_directory", "item_types_in_scope")
        .join(_last_success(r), "environment", "left")
    )
    j = latest.join(envs, "repository_directory")
    keep = is_listed("item_types_in_scope", "item_type") & (F.col("cutoff").isNull() | (F.col("committed_at") > F.col("cutoff")))
    return j.where(keep).select("environment", "item_type", "item_key", "change_kind", "committed_at")


def failure_suspect_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-branch commits between a succeeded run and the failure right after
    it, as suspects for that failure; a failure without any has one row with a
    null commit.

    Runs follow each other, so the spans of one environment do not overlap and
    a commit meets one of them at most.  Spans are split by day and joined to
    commits on (directory, day).
    """
    cfg, c, r = load(spark, base_dir, "deploy_config", "item_commits", "deploy_runs")
    envs = cfg.where(F.col("repository_directory").isNotNull()).select("environment", "repository_directory")
    done = r.where(F.col("status").isin(FINISHED)).select("environment", "run_id", "queued_at", "status").join(envs, "environment")
    seq = ordered_sequence(done, ["environment"], RUN_ORDER, F.date_trunc("day", "queued_at"), prev=["run_id", "queued_at", "status"])
    breaks = seq.where((F.col("status") == "failed") & (F.col("prev_status") == "succeeded")).select(
        "environment", "repository_directory", F.col("run_id").alias("failed_run_id"), F.col("prev_run_id").alias("last_good_run_id"),
        F.col("prev_queued_at").alias("lo"), F.col("queued_at").alias("hi"),
    )
    spans = breaks.select("failed_run_id", "repository_directory", "lo", "hi", F.explode(F.sequence(utc_day("lo"), utc_day("hi"))).alias("day"))
    commits = main_events(c).where(F.col("commit_id").isNotNull()).groupBy("repository_directory", "commit_id").agg(
        F.min("committed_at").alias("committed_at"), F.count_distinct("item_key").alias("items")
    )
    suspects = (
        spans.join(commits.withColumn("day", utc_day("committed_at")), ["repository_directory", "day"])
        .where((F.col("committed_at") > F.col("lo")) & (F.col("committed_at") <= F.col("hi")))
        .select("failed_run_id", "commit_id", "committed_at", "items")
    )
    return breaks.join(suspects, "failed_run_id", "left").select(
        "environment", "failed_run_id", "last_good_run_id", "commit_id", "committed_at", F.coalesce("items", F.lit(0)).cast("long").alias("items")
    )


# ------------------------------------------------------------ reference SQL

FAILURE_SUSPECT_COMMITS_SQL = """
WITH runs AS (
  SELECT r.environment, c.repository_directory, r.run_id, r.queued_at, r.status,
         lag(r.run_id) OVER w AS good_id, lag(r.queued_at) OVER w AS good_at, lag(r.status) OVER w AS before
  FROM deploy_runs r JOIN deploy_config c ON c.environment = r.environment AND c.repository_directory IS NOT NULL
  WHERE r.status IN ('succeeded', 'failed')
  WINDOW w AS (PARTITION BY r.environment ORDER BY r.queued_at, r.run_id)),
commits AS (
  SELECT repository_directory, commit_id, min(committed_at) AS committed_at, count(DISTINCT item_key) AS items
  FROM item_commits WHERE branch = 'main' AND commit_id IS NOT NULL GROUP BY 1, 2)
SELECT r.environment, r.run_id AS failed_run_id, r.good_id AS last_good_run_id, c.commit_id, c.committed_at, coalesce(c.items, 0) AS items
FROM runs r LEFT JOIN commits c
  ON c.repository_directory = r.repository_directory AND c.committed_at > r.good_at AND c.committed_at <= r.queued_at
WHERE r.status = 'failed' AND r.before = 'succeeded'
"""

DURATION_SQL = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"

RUN_DURATION_STATS_SQL = f"""
SELECT environment, status, count(*) AS runs, count({DURATION_SQL}) AS timed,
       min({DURATION_SQL}) AS min_s, max({DURATION_SQL}) AS max_s, avg({DURATION_SQL}) AS avg_s
FROM deploy_runs GROUP BY 1, 2
"""

FAILURE_COUNTS_SQL = """count(*) AS runs,
       count(*) FILTER (WHERE status IN ('succeeded', 'failed')) AS finished,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CASE WHEN count(*) FILTER (WHERE status IN ('succeeded', 'failed')) > 0
            THEN count(*) FILTER (WHERE status = 'failed') / count(*) FILTER (WHERE status IN ('succeeded', 'failed')) END AS failure_rate"""

RUN_FAILURE_RATE_WEEKLY_SQL = f"""
SELECT environment, date_trunc('week', queued_at AT TIME ZONE 'UTC')::DATE AS week, {FAILURE_COUNTS_SQL}
FROM deploy_runs GROUP BY 1, 2
"""

AGENT_FAILURE_RATES_SQL = f"SELECT agent, trigger, {FAILURE_COUNTS_SQL} FROM deploy_runs GROUP BY 1, 2"

RUNS_PER_WEEKDAY_HOUR_SQL = """
SELECT isodow(queued_at AT TIME ZONE 'UTC')::INT AS weekday, hour(queued_at AT TIME ZONE 'UTC')::INT AS hour,
       count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed
FROM deploy_runs GROUP BY 1, 2
"""

UNKNOWN_ENVIRONMENT_RUNS_SQL = """
SELECT run_id, environment, queued_at, status FROM deploy_runs
WHERE environment NOT IN (SELECT environment FROM deploy_config)
"""

RUNS_WITHOUT_KNOWN_COMMIT_SQL = """
SELECT run_id, environment, commit_id,
       CASE WHEN commit_id IS NULL THEN 'null_commit' ELSE 'unknown_commit' END AS reason
FROM deploy_runs r
WHERE commit_id IS NULL OR NOT EXISTS (SELECT 1 FROM item_commits c WHERE c.commit_id = r.commit_id)
"""

FAILURE_STREAKS_SQL = """
WITH d AS (SELECT environment, run_id, queued_at, status = 'succeeded' AS ok FROM deploy_runs
           WHERE status IN ('succeeded', 'failed')),
s AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY environment ORDER BY queued_at, run_id
                                                        ROWS UNBOUNDED PRECEDING) AS after FROM d),
st AS (SELECT environment, after, count(*) AS length, min(queued_at) AS start FROM s WHERE NOT ok GROUP BY 1, 2),
e AS (SELECT environment, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS successes FROM d GROUP BY 1),
b AS (SELECT environment, max(length) AS longest, arg_min(start, (-length, start)) AS longest_start FROM st GROUP BY 1)
SELECT e.environment, coalesce(b.longest, 0)::INT AS longest, b.longest_start,
       coalesce((SELECT length FROM st WHERE st.environment = e.environment AND st.after = e.successes), 0)::INT AS open_streak
FROM e LEFT JOIN b USING (environment)
"""

OVERLAPPING_RUNS_SQL = """
SELECT a.environment, a.run_id AS run_a, b.run_id AS run_b,
       (epoch_us(least(a.finished_at, b.finished_at)) - epoch_us(greatest(a.started_at, b.started_at))) / 1e6 AS overlap_seconds
FROM deploy_runs a JOIN deploy_runs b ON a.environment = b.environment AND a.run_id < b.run_id
WHERE a.started_at IS NOT NULL AND a.finished_at IS NOT NULL AND b.started_at IS NOT NULL AND b.finished_at IS NOT NULL
  AND greatest(a.started_at, b.started_at) < least(a.finished_at, b.finished_at)
"""

COMMIT_TO_DEPLOY_LATENCY_SQL = """
WITH c AS (SELECT commit_id, repository_directory, min(committed_at) AS t FROM item_commits
           WHERE branch = 'main' GROUP BY 1, 2),
ce AS (SELECT c.*, d.environment FROM c JOIN deploy_config d ON d.repository_directory = c.repository_directory),
m AS (SELECT ce.*, r.run_id, r.finished_at,
             row_number() OVER (PARTITION BY ce.commit_id, ce.repository_directory, ce.environment
                                ORDER BY r.queued_at, r.run_id) AS rn
      FROM ce LEFT JOIN deploy_runs r ON r.environment = ce.environment AND r.status = 'succeeded' AND r.queued_at >= ce.t)
SELECT commit_id, repository_directory, environment, run_id, (epoch_us(finished_at) - epoch_us(t)) / 1e6 AS latency_seconds
FROM m WHERE rn = 1
"""

COMMIT_WAIT_CURVE_SQL = """
WITH c AS (SELECT DISTINCT d.environment, i.commit_id, i.repository_directory,
                  min(i.committed_at) OVER (PARTITION BY d.environment, i.commit_id, i.repository_directory) AS t
           FROM item_commits i JOIN deploy_config d USING (repository_directory) WHERE i.branch = 'main'),
d AS (SELECT c.environment, c.t,
             (SELECT arg_min(struct_pack(f := r.finished_at), struct_pack(q := r.queued_at, i := r.run_id)) FROM deploy_runs r
              WHERE r.environment = c.environment AND r.status = 'succeeded' AND r.queued_at >= c.t).f AS finished_at
      FROM c),
w AS (SELECT environment, finished_at IS NOT NULL AS live,
             epoch_us(coalesce(finished_at, (SELECT max(queued_at) FROM deploy_runs))) - epoch_us(t) AS micros
      FROM d),
h AS (SELECT environment, live, CAST(ceil(micros / 3.6e9) AS INTEGER) AS hours FROM w WHERE micros >= 0),
l AS (SELECT environment, hours, count(*) AS live FROM h WHERE live GROUP BY 1, 2),
a AS (SELECT l.*, (SELECT count(*) FROM h WHERE h.environment = l.environment AND h.hours >= l.hours) AS at_risk FROM l)
SELECT environment, hours, live, at_risk, product(1 - live / at_risk) OVER (PARTITION BY environment ORDER BY hours) AS waiting_share
FROM a
"""

STALE_ENVIRONMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM item_commits WHERE branch = 'main'),
lc AS (SELECT repository_directory, max(committed_at) AS last_commit_at FROM e GROUP BY 1),
ls AS (SELECT environment, max(queued_at) AS last_success_at FROM deploy_runs WHERE status = 'succeeded' GROUP BY 1)
SELECT d.environment, lc.last_commit_at, ls.last_success_at,
       (SELECT count(*) FROM e WHERE e.repository_directory = d.repository_directory
          AND (ls.last_success_at IS NULL OR e.committed_at > ls.last_success_at)) AS pending_events
FROM deploy_config d JOIN lc ON lc.repository_directory = d.repository_directory
LEFT JOIN ls ON ls.environment = d.environment
WHERE ls.last_success_at IS NULL OR lc.last_commit_at > ls.last_success_at
"""

INCREMENTAL_CHANGES_SINCE_LAST_DEPLOY_SQL = """
WITH e AS (SELECT DISTINCT * FROM item_commits WHERE branch = 'main'),
ls AS (SELECT environment, max(queued_at) AS cutoff FROM deploy_runs WHERE status = 'succeeded' GROUP BY 1),
x AS (SELECT d.environment, e.item_type, e.item_key, e.change_kind, e.committed_at,
             row_number() OVER (PARTITION BY d.environment, e.item_type, e.item_key
                                ORDER BY e.committed_at DESC, e.received_at DESC, e.commit_id DESC) AS rn
      FROM deploy_config d JOIN e ON e.repository_directory = d.repository_directory
      LEFT JOIN ls ON ls.environment = d.environment
      WHERE d.item_types_in_scope IS NOT NULL AND list_contains(d.item_types_in_scope, e.item_type)
        AND (ls.cutoff IS NULL OR e.committed_at > ls.cutoff))
SELECT environment, item_type, item_key, change_kind, committed_at FROM x WHERE rn = 1
"""


# Runs queued before this instant train the failure model; later ones are scored.
FAILURE_MODEL_CUTOFF = "2026-05-01 00:00:00"


def predict_run_failure(spark: SparkSession, base_dir: str, cutoff: str = FAILURE_MODEL_CUTOFF) -> DataFrame:
    """Failure probability of later runs from a model of earlier ones."""
    from wharf.operators.failure_model import train_and_score

    (r,) = load(spark, base_dir, "deploy_runs")
    done = r.where(F.col("status").isin(FINISHED))
    at = F.to_timestamp(F.lit(cutoff))
    return train_and_score(done.where(F.col("queued_at") < at), done.where(F.col("queued_at") >= at))
