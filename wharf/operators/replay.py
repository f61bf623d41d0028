"""Replay a sequence of deploys in closed form.

Replaying an environment's runs one Spark job at a time would cost one job
per run.  Instead the fold is computed from two facts per item:

* which runs' sources contain it.  A run's source is the main-branch state
  at its commit time ``t``; an item's main-branch history is a list of
  versions valid over ``[valid_from, valid_to)``.  The runs whose ``t``
  falls into a version form one contiguous block in ``t`` order, found by
  looking up ``rank(x) = #runs with t < x`` for both ends of the version;
* the latest run in queue order among those: a range maximum over the
  block, answered by a sparse table (maximum queue index over every block of
  ``2**j`` positions, built with ``log2(runs)`` doubling joins).

From "present in k of n sources" and "last run containing it" every switch
combination follows: publish + unpublish leaves the last run's source,
publish alone keeps every item any source had (payload from the last run
that had it), unpublish alone keeps current items present in every source,
neither keeps the current state.

Rank lookups are interval joins bucketed by day, like the as-of matching of
commits to runs, and the run sequences use the hot-key-safe
``ordered_sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import utc_day
from wharf.operators.changefeed import item_sequence, main_events
from wharf.operators.sequence import ordered_sequence
from wharf.session import stage

ENV = "environment"


def run_positions(runs: DataFrame) -> DataFrame:
    """``runs``: environment, run_id, queued_at, t.  Adds ``q`` (queue order,
    1-based), ``p`` (order by t, then q) and ``prev_t`` (t of position p - 1)."""
    by_queue = ordered_sequence(runs, [ENV], ["queued_at", "run_id"], F.date_trunc("day", "queued_at"))
    by_queue = by_queue.select(ENV, "run_id", "t", F.col("seq_pos").alias("q"))
    by_time = ordered_sequence(by_queue, [ENV], ["t", "q"], F.date_trunc("day", "t"), prev=["t"])
    return by_time.select(ENV, "run_id", "t", "q", F.col("seq_pos").alias("p"), "prev_t")


def rank_intervals(positions: DataFrame, first_day) -> DataFrame:
    """Position p answers rank(x) = p - 1 for x in (prev_t, t], split by day."""
    lo_day = F.coalesce(utc_day("prev_t"), F.lit(first_day))
    return positions.select(
        ENV, "prev_t", "t", (F.col("p") - 1).alias("rank"),
        F.explode(F.sequence(F.least(lo_day, utc_day("t")), utc_day("t"))).alias("day"),
    )


def lookup_rank(df: DataFrame, x: str, intervals: DataFrame, totals: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = number of the environment's runs with t < ``x``
    (all of them when ``x`` is null, i.e. open-ended)."""
    iv = intervals.select(
        F.col(ENV).alias("_e"), F.col("prev_t").alias("_lo"), F.col("t").alias("_hi"), F.col("rank").alias("_r"), F.col("day").alias("_d")
    )
    keyed = df.withColumn("_x_day", utc_day(x))
    j = keyed.join(
        iv,
        (keyed[ENV] == iv["_e"]) & (keyed["_x_day"] == iv["_d"])
        & (iv["_lo"].isNull() | (iv["_lo"] < keyed[x])) & (keyed[x] <= iv["_hi"]),
        "left",
    )
    j = j.join(totals, ENV)
    return j.withColumn(out, F.coalesce(F.col("_r"), F.col("n"))).drop("_e", "_lo", "_hi", "_r", "_d", "_x_day", "n")


def sparse_table(positions: DataFrame, max_n: int) -> DataFrame:
    """environment, j, p, m = max queue index over positions [p, p + 2**j - 1]."""
    level, _ = stage(positions.select(ENV, F.lit(0).alias("j"), "p", F.col("q").alias("m")), "sparse")
    levels = [level]
    width = 1
    while 2 * width <= max_n:
        right = level.select(F.col(ENV).alias("_e"), (F.col("p") - width).alias("_p"), F.col("m").alias("_m"))
        level, _ = stage(
            level.join(right, (level[ENV] == right["_e"]) & (level["p"] == right["_p"])).select(
                ENV, (F.col("j") + 1).alias("j"), "p", F.greatest("m", "_m").alias("m")
            ),
            "sparse",
        )
        levels.append(level)
        width *= 2
    table = levels[0]
    for other in levels[1:]:
        table = table.unionByName(other)
    return table


def _floor_log2(c: Column) -> Column:
    return (F.length(F.bin(c)) - 1).cast("int")


def block_max(df: DataFrame, lo: str, hi: str, table: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = max queue index over positions [lo, hi] (null when empty)."""
    j = _floor_log2(F.col(hi) - F.col(lo) + 1)
    keyed = df.withColumn("_j", F.when(F.col(hi) >= F.col(lo), j))
    keyed = keyed.withColumn("_p2", F.col(hi) - F.expr("shiftleft(1, _j)") + 1)
    t1 = table.select(F.col(ENV).alias("_e1"), F.col("j").alias("_j1"), F.col("p").alias("_q1"), F.col("m").alias("_m1"))
    t2 = table.select(F.col(ENV).alias("_e2"), F.col("j").alias("_j2"), F.col("p").alias("_q2"), F.col("m").alias("_m2"))
    a = keyed.join(t1, (keyed[ENV] == t1["_e1"]) & (keyed["_j"] == t1["_j1"]) & (keyed[lo] == t1["_q1"]), "left")
    b = a.join(t2, (a[ENV] == t2["_e2"]) & (a["_j"] == t2["_j2"]) & (a["_p2"] == t2["_q2"]), "left")
    return b.withColumn(out, F.greatest("_m1", "_m2")).drop("_j", "_p2", "_e1", "_j1", "_q1", "_m1", "_e2", "_j2", "_q2", "_m2")


LOC = "repository_directory"


def membership_flips(commits: DataFrame) -> DataFrame:
    """The main-branch events by which an item joins its directory (``now``
    true) or leaves it; along an item's history the two alternate."""
    seq = item_sequence(main_events(commits), prev=["change_kind"])
    now = F.col("change_kind") != "deleted"
    before = F.coalesce(F.col("prev_change_kind") != "deleted", F.lit(False))
    return seq.where(now != before).select(LOC, "item_type", "item_key", F.col("committed_at").alias("at"), "seq_pos", now.alias("now"))


def source_sizes(flips: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (directory, t) with ``items``, how many items the directory
    held at that time: running sums over +1 and -1 per flip."""
    delta = F.sum(F.when(F.col("now"), 1).otherwise(-1))
    steps = flips.groupBy(LOC, "at").agg(delta.alias("delta")).select(LOC, "at", F.lit(0).alias("asked"), "delta")
    asked = points.select(LOC, F.col("t").alias("at"), F.lit(1).alias("asked"), F.lit(0).cast("long").alias("delta")).distinct()
    seq = ordered_sequence(steps.unionByName(asked), [LOC], ["at", "asked"], F.date_trunc("day", "at"), cumulate=["delta"])
    return seq.where("asked = 1").select(LOC, F.col("at").alias("t"), F.col("cum_delta").alias("items"))


def membership_changes(runs: DataFrame, flips: DataFrame, first_day) -> DataFrame:
    """Items that a run's source has and the source of the run before has not
    (``now`` true), or the other way round.

    ``runs``: environment, q, t and prev_t, the time of the run before (null for
    the first, whose whole source counts as new); ``flips`` carry the environment
    they are in scope of.  An item's membership differs between two times when an
    odd number of flips lies between them.  Only flips between the times of
    successive runs are read, joined by day."""
    back = F.coalesce(F.col("t") < F.col("prev_t"), F.lit(False))
    low = F.when(F.col("prev_t").isNotNull(), F.least("t", "prev_t"))
    spans = runs.select(F.col(ENV).alias("_e"), "q", low.alias("low"), F.greatest("t", "prev_t").alias("high"), back.alias("back"))
    days = F.sequence(F.coalesce(utc_day("low"), F.least(F.lit(first_day), utc_day("high"))), utc_day("high"))
    spans = spans.withColumn("day", F.explode(days))
    inside = (F.col("low").isNull() | (F.col("at") > F.col("low"))) & (F.col("at") <= F.col("high"))
    met = flips.join(spans, (flips[ENV] == spans["_e"]) & (utc_day(flips["at"]) == spans["day"]) & inside)
    found = met.groupBy(ENV, "q", "back", "item_type", "item_key").agg(F.count("*").alias("n"), F.max_by("now", "seq_pos").alias("last"))
    return found.where("n % 2 = 1").select(ENV, "q", "item_type", "item_key", (F.col("last") != F.col("back")).alias("now"))


def release_counts(runs: DataFrame, changes: DataFrame, current: DataFrame, settings: DataFrame) -> DataFrame:
    """Action counts of every run, from the changes between successive sources.

    ``current`` holds the in-scope identities of each workspace before the first
    run, ``settings`` the switches ``publish`` and ``unpublish``.  What a run finds
    in the workspace follows from the switches: with both on, the source of the
    run before; with publishing only, everything that was there or in any source
    before; with unpublishing only, what was there and in every source so far."""
    ids = [ENV, "item_type", "item_key"]
    known = current.select(*ids).distinct().withColumn("held", F.lit(True))
    marked = changes.join(known, ids, "left").withColumn("held", F.coalesce("held", F.lit(False)))
    firsts = marked.groupBy(*ids, "held").agg(F.min(F.when(F.col("now"), F.col("q"))).alias("first_in"), F.min(F.when(~F.col("now"), F.col("q"))).alias("first_out"))
    fresh = firsts.where("not held").select(ENV, F.col("first_in").alias("q"), F.lit("fresh").alias("what"))
    lost = firsts.where("held and first_in = 1 and first_out is not null").select(ENV, F.col("first_out").alias("q"), F.lit("lost"))
    what = F.when(F.col("now"), F.when(F.col("held"), "up_held").otherwise("up_new")).otherwise(F.when(F.col("held"), "down_held").otherwise("down_new"))
    events = marked.select(ENV, "q", what.alias("what")).union(fresh).union(lost)
    names = ["fresh", "lost", "up_held", "up_new", "down_held", "down_new"]
    per_run = events.groupBy(ENV, "q").agg(*[F.count_if(F.col("what") == n).alias(n) for n in names])
    every = runs.join(per_run, [ENV, "q"], "left").fillna(0, names)
    every = every.withColumn("step", F.expr("up_held + up_new - down_held - down_new")).withColumn("held_step", F.expr("up_held - down_held"))
    summed = ordered_sequence(every, [ENV], ["q"], F.floor(F.col("q") / 10_000), cumulate=["step", "held_step", "fresh"])
    sizes = known.groupBy(ENV).agg(F.count("*").alias("c"))
    j = summed.join(settings.select(ENV, "publish", "unpublish"), ENV).join(sizes, ENV, "left").fillna(0, ["c"])
    first, size = F.col("q") == 1, F.col("cum_step")
    new = F.when(~F.col("unpublish"), F.col("fresh")).when(first, F.col("up_new")).otherwise(F.expr("up_held + up_new"))
    gone = F.when(first, F.col("c") - F.col("up_held")).when(F.col("publish"), F.expr("down_held + down_new")).otherwise(F.col("lost"))
    stays = F.when(F.col("publish"), F.col("c") + F.col("cum_fresh") - size).otherwise(F.col("c") - F.col("cum_held_step"))
    zero = F.lit(0)
    counts = {
        "created": F.when(F.col("publish"), new).otherwise(zero),
        "replaced": F.when(F.col("publish"), size - new).otherwise(zero),
        "skipped": F.when(F.col("publish"), zero).otherwise(size),
        "removed": F.when(F.col("unpublish"), gone).otherwise(zero),
        "retained": F.when(F.col("unpublish"), zero).otherwise(stays),
    }
    return j.select(ENV, F.col("q").cast("int").alias("release_no"), "run_id", "commit_id", "finished_at", *[c.cast("long").alias(n) for n, c in counts.items()])
