"""Jobs over the item change feed: de-duplication, current state, history,
activity profiles and heavy hitters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.columns import author_name, main_branch, seconds_between, utc_day
from wharf.operators.changefeed import (
    ITEM,
    current_items,
    dedupe_events,
    item_sequence,
    latest_per_item,
    main_events,
)
from wharf.operators.sequence import ordered_sequence
from wharf.operators.sketches import heavy_hitters
from wharf.plans.common import load
from wharf.sources.tables import SCHEMAS

COMMIT_COLUMNS = SCHEMAS["item_commits"].fieldNames()


def dedupe_commit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed without redelivered copies."""
    (c,) = load(spark, base_dir, "item_commits")
    return dedupe_events(c).select(*COMMIT_COLUMNS)


def late_commit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events received over an hour after their commit ('late') or before it ('skewed')."""
    (c,) = load(spark, base_dir, "item_commits")
    lag = seconds_between("committed_at", "received_at")
    kind = F.when(lag > 3600, "late").when(lag < 0, "skewed")
    out = c.select("commit_id", "item_key", "repository_directory", "committed_at", "received_at",
                   lag.alias("lag_seconds"), kind.alias("kind"))
    return dedupe_events(out.where(F.col("kind").isNotNull()))


def latest_definitions_from_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current main-branch definition of every item, rebuilt from the feed."""
    (c,) = load(spark, base_dir, "item_commits")
    return current_items(main_events(c))


# Instant the as-of snapshot is taken at.
SNAPSHOT_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def snapshot_as_of_time(spark: SparkSession, base_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Main-branch state of every item as known at ``at`` (committed and received by then)."""
    (c,) = load(spark, base_dir, "item_commits")
    t = F.lit(at).cast("timestamp")
    known = main_events(c).where((F.col("committed_at") <= t) & (F.col("received_at") <= t))
    return current_items(known)


def refresh_source_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repository snapshot after its main-branch change feed.

    Only an item's last event counts, and only when it is newer than every
    snapshot row of the item: a delete removes those rows, any other change
    puts one row in their place.  Binding, revision and logical id come from
    ``item_revisions``.  All other rows stay, repeats and null keys included;
    applying the feed again changes nothing.
    """
    repo, c, revisions = load(spark, base_dir, "repo_items", "item_commits", "item_revisions")
    newest = repo.groupBy(*ITEM).agg(F.max("committed_at").alias("newest"))
    last = latest_per_item(main_events(c), ["change_kind", "display_name", "definition", "commit_id", "committed_at"])
    known = F.coalesce(F.col("newest") >= F.col("committed_at"), F.lit(False))
    changes = last.join(newest, ITEM, "left").where(~known).drop("newest")
    # Redelivered events repeat their revision row.
    extra = revisions.groupBy("commit_id", "item_key").agg(F.max(F.struct("logical_id", "depends_on", "revision")).alias("r"))
    put = changes.where(~F.col("change_kind").eqNullSafe("deleted")).join(extra, ["commit_id", "item_key"], "left").select("*", "r.*")
    return repo.join(changes.select(*ITEM), ITEM, "left_anti").select(*repo.columns).union(put.select(*repo.columns))


def item_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every main-branch item version."""
    (c,) = load(spark, base_dir, "item_commits")
    seq = item_sequence(main_events(c), next_=["committed_at"])
    return seq.select(
        *ITEM,
        F.col("seq_pos").cast("int").alias("version"),
        "change_kind",
        "commit_id",
        F.col("committed_at").alias("valid_from"),
        F.col("next_committed_at").alias("valid_to"),
        (F.col("seq_last") & (F.col("change_kind") != "deleted")).alias("is_current"),
    )


def change_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, items, commits and authors per directory, UTC day and change kind."""
    (c,) = load(spark, base_dir, "item_commits")
    ev = dedupe_events(c)
    return ev.groupBy("repository_directory", utc_day("committed_at").alias("day"), "change_kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_key").alias("items"),
        F.count_distinct("commit_id").alias("commits"),
        F.count_distinct(author_name()).alias("authors"),
    )


def change_activity_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts over every grouping set of (item type, change kind, branch class)."""
    (c,) = load(spark, base_dir, "item_commits")
    ev = dedupe_events(c).withColumn("branch_class", F.when(main_branch(), "main").otherwise("feature"))
    # Counted first, so that the grouping sets multiply a few counts, not the events.
    sides = ["item_type", "change_kind", "branch_class"]
    return ev.groupBy(*sides).agg(F.count(F.lit(1)).alias("n")).cube(*sides).agg(F.sum("n").alias("events"))


def item_change_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive main-branch events of each item."""
    (c,) = load(spark, base_dir, "item_commits")
    seq = item_sequence(main_events(c), prev=["committed_at"])
    gap = seconds_between("prev_committed_at", "committed_at")
    return (
        seq.groupBy(*ITEM)
        .agg(F.count(F.lit(1)).alias("events"), F.min(gap).alias("min_gap_s"), F.max(gap).alias("max_gap_s"), F.avg(gap).alias("avg_gap_s"))
        .where(F.col("events") >= 2)
    )


def running_item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net items added to each directory's main branch, as a daily running total."""
    (c,) = load(spark, base_dir, "item_commits")
    ev = dedupe_events(main_events(c).where(F.col("change_kind").isin("added", "deleted")))
    daily = ev.groupBy("repository_directory", utc_day("committed_at").alias("day")).agg(
        F.count_if(F.col("change_kind") == "added").alias("added"),
        F.count_if(F.col("change_kind") == "deleted").alias("deleted"),
    )
    # One row per directory and day: even the busiest directory has few rows.
    w = Window.partitionBy("repository_directory").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net", F.sum(F.col("added") - F.col("deleted")).over(w))


def top_changed_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most changed items (rank = 1 + items with more events), ties kept.

    Counting is one aggregation; ``orderBy().limit(k)`` over the counts is a
    distributed top-k (each task keeps k rows) that yields the k-th largest
    count, a single number used as the cut.  Ranks are computed over the
    distinct counts of the few kept items.
    """
    (c,) = load(spark, base_dir, "item_commits")
    counts = dedupe_events(c).groupBy(*ITEM).agg(F.count(F.lit(1)).alias("events"))
    top = counts.select("events").orderBy(F.desc("events")).limit(k).agg(F.min("events")).first()[0]
    kept = counts.where(F.col("events") >= F.lit(top if top is not None else 0))
    by_count = kept.groupBy("events").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_count.select("events", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(ranks, "events").select(*ITEM, "events", "rank")


SESSION_GAP_SECONDS = 30 * 60


def author_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Work sessions per author: a gap of more than ``gap_seconds`` starts a new one."""
    (c,) = load(spark, base_dir, "item_commits")
    commits = (
        c.where(F.col("author").isNotNull())
        .groupBy(author_name().alias("author"), "commit_id")
        .agg(F.min("committed_at").alias("t"))
    )
    order = ["t", "commit_id"]
    bucket = F.date_trunc("day", F.col("t"))
    seq = ordered_sequence(commits, ["author"], order, bucket, prev=["t"])
    starts = seq.select("author", "commit_id", "t",
                        (F.col("prev_t").isNull() | (seconds_between("prev_t", "t") > gap_seconds)).cast("int").alias("start"))
    numbered = ordered_sequence(starts, ["author"], order, bucket, cumulate=["start"])
    return numbered.groupBy("author", F.col("cum_start").cast("int").alias("session_no")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("commits")
    )


def change_volume_outliers(spark: SparkSession, base_dir: str, days: int = 28, min_events: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Days whose event count jumps above mean + 3 sd of the previous four weeks."""
    (c,) = load(spark, base_dir, "item_commits")
    daily = dedupe_events(c).groupBy("repository_directory", utc_day("committed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )
    span = daily.groupBy("repository_directory").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    series = span.select("repository_directory", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = series.join(daily, ["repository_directory", "day"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    # A directory has one row per day of a time span that does not grow with the data.
    w = Window.partitionBy("repository_directory").orderBy("day").rowsBetween(-days, -1)
    stats = filled.select(
        "repository_directory", "day", "events",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("events").over(w).alias("baseline_mean"),
        F.stddev_pop("events").over(w).alias("baseline_sd"),
    )
    return stats.where(
        (F.col("n") == days) & (F.col("events") >= min_events) & (F.col("events") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select("repository_directory", "day", F.col("events").cast("long"), "baseline_mean", "baseline_sd")


def approx_distinct_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per directory."""
    (c,) = load(spark, base_dir, "item_commits")
    return (
        c.where(F.col("author").isNotNull())
        .groupBy("repository_directory")
        .agg(F.approx_count_distinct(author_name(), rsd).alias("authors"))
    )


def approx_top_changed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items holding at least ~0.15% of all events, from a mergeable summary."""
    (c,) = load(spark, base_dir, "item_commits")
    return heavy_hitters(dedupe_events(c), ITEM, min_share=0.0015, max_error=0.00025)


# ------------------------------------------------------------ reference SQL

EVENTS_CTE = "events AS (SELECT DISTINCT * FROM item_commits)"
LATEST_MAIN_SQL = """
WITH {events}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repository_directory, item_type, item_key
                               ORDER BY committed_at DESC, received_at DESC, commit_id DESC) AS rn
  FROM events WHERE branch = 'main' {extra})
SELECT repository_directory, item_type, item_key, display_name, definition, commit_id, committed_at
FROM ranked WHERE rn = 1 AND change_kind <> 'deleted'
"""

DEDUPE_COMMIT_EVENTS_SQL = "SELECT DISTINCT * FROM item_commits"

LATE_COMMIT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT commit_id, item_key, repository_directory, committed_at, received_at,
                  (epoch_us(received_at) - epoch_us(committed_at)) / 1e6 AS lag_seconds FROM item_commits)
SELECT *, CASE WHEN lag_seconds > 3600 THEN 'late' ELSE 'skewed' END AS kind
FROM e WHERE lag_seconds > 3600 OR lag_seconds < 0
"""

LATEST_DEFINITIONS_FROM_COMMITS_SQL = LATEST_MAIN_SQL.format(events=EVENTS_CTE, extra="")
SNAPSHOT_AS_OF_TIME_SQL = LATEST_MAIN_SQL.format(
    events=EVENTS_CTE,
    extra="AND committed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'",
)

REFRESH_SOURCE_SNAPSHOT_SQL = """
WITH last AS (
  SELECT * FROM item_commits WHERE branch = 'main'
  QUALIFY row_number() OVER (PARTITION BY repository_directory, item_type, item_key
                             ORDER BY committed_at DESC, received_at DESC, commit_id DESC) = 1),
changes AS (
  SELECT * FROM last l WHERE NOT EXISTS (
    SELECT 1 FROM repo_items r WHERE r.repository_directory = l.repository_directory AND r.item_type = l.item_type
      AND r.item_key = l.item_key AND r.committed_at >= l.committed_at))
SELECT * FROM repo_items r WHERE NOT EXISTS (
  SELECT 1 FROM changes l WHERE r.repository_directory = l.repository_directory AND r.item_type = l.item_type AND r.item_key = l.item_key)
UNION ALL
SELECT l.repository_directory, l.item_type, l.item_key, v.logical_id, l.display_name, l.definition, v.depends_on, v.revision,
       l.commit_id, l.committed_at
FROM changes l LEFT JOIN (SELECT DISTINCT * FROM item_revisions) v ON v.commit_id = l.commit_id AND v.item_key = l.item_key
WHERE l.change_kind IS DISTINCT FROM 'deleted'
"""

ITEM_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM item_commits WHERE branch = 'main'),
w AS (
  SELECT repository_directory, item_type, item_key, change_kind, commit_id, committed_at,
         row_number() OVER win AS version, lead(committed_at) OVER win AS valid_to,
         count(*) OVER (PARTITION BY repository_directory, item_type, item_key) AS n
  FROM e WINDOW win AS (PARTITION BY repository_directory, item_type, item_key
                        ORDER BY committed_at, received_at, commit_id))
SELECT repository_directory, item_type, item_key, version::INT AS version, change_kind, commit_id,
       committed_at AS valid_from, valid_to, version = n AND change_kind <> 'deleted' AS is_current
FROM w
"""

CHANGE_ACTIVITY_DAILY_SQL = """
SELECT repository_directory, (committed_at AT TIME ZONE 'UTC')::DATE AS day, change_kind,
       count(*) AS events, count(DISTINCT item_key) AS items, count(DISTINCT commit_id) AS commits,
       count(DISTINCT lower(trim(author))) AS authors
FROM (SELECT DISTINCT * FROM item_commits) GROUP BY 1, 2, 3
"""

CHANGE_ACTIVITY_CUBE_SQL = """
SELECT item_type, change_kind, branch_class, count(*) AS events
FROM (SELECT DISTINCT *, CASE WHEN branch = 'main' THEN 'main' ELSE 'feature' END AS branch_class FROM item_commits)
GROUP BY CUBE (item_type, change_kind, branch_class)
"""

ITEM_CHANGE_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM item_commits WHERE branch = 'main'),
g AS (
  SELECT repository_directory, item_type, item_key,
         (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (
            PARTITION BY repository_directory, item_type, item_key
            ORDER BY committed_at, received_at, commit_id))) / 1e6 AS gap
  FROM e)
SELECT repository_directory, item_type, item_key, count(*) AS events,
       min(gap) AS min_gap_s, max(gap) AS max_gap_s, avg(gap) AS avg_gap_s
FROM g GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

RUNNING_ITEM_COUNT_SQL = """
WITH d AS (
  SELECT repository_directory, (committed_at AT TIME ZONE 'UTC')::DATE AS day,
         count(*) FILTER (WHERE change_kind = 'added') AS added,
         count(*) FILTER (WHERE change_kind = 'deleted') AS deleted
  FROM (SELECT DISTINCT * FROM item_commits) WHERE branch = 'main' AND change_kind IN ('added', 'deleted')
  GROUP BY 1, 2)
SELECT *, sum(added - deleted) OVER (PARTITION BY repository_directory ORDER BY day)::BIGINT AS cumulative_net FROM d
"""

TOP_CHANGED_ITEMS_SQL = """
WITH c AS (SELECT repository_directory, item_type, item_key, count(*) AS events
           FROM (SELECT DISTINCT * FROM item_commits) GROUP BY 1, 2, 3),
r AS (SELECT *, (rank() OVER (ORDER BY events DESC))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

AUTHOR_SESSIONS_SQL = """
WITH c AS (SELECT lower(trim(author)) AS author, commit_id, min(committed_at) AS t
           FROM item_commits WHERE author IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY author ORDER BY t, commit_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY author ORDER BY t, commit_id ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT author, session_no::INT AS session_no, min(t) AS session_start, max(t) AS session_end, count(*) AS commits
FROM n GROUP BY 1, 2
"""

CHANGE_VOLUME_OUTLIERS_SQL = """
WITH d AS (SELECT repository_directory, (committed_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events
           FROM (SELECT DISTINCT * FROM item_commits) GROUP BY 1, 2),
s AS (SELECT repository_directory, unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
      FROM d GROUP BY 1),
f AS (SELECT s.repository_directory, s.day, coalesce(d.events, 0) AS events
      FROM s LEFT JOIN d USING (repository_directory, day)),
w AS (SELECT *, count(*) OVER win AS n, avg(events) OVER win AS baseline_mean, stddev_pop(events) OVER win AS baseline_sd
      FROM f WINDOW win AS (PARTITION BY repository_directory ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT repository_directory, day, events::BIGINT AS events, baseline_mean, baseline_sd
FROM w WHERE n = 28 AND events >= 5 AND events > baseline_mean + 3 * baseline_sd
"""
