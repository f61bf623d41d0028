"""Which items do changes affect that are not deployed yet?

An item is affected when it, or an item that it depends on directly or through
others, changed after its environment's last deploy.  Environments of one
directory differ only in that time, so the dependency paths are prepared once for
all of them: for every item and power of two, where that many steps lead and the
latest change on the way (binary lifting).  An environment then finds the first
change after its own time in as many joins as the longest path has binary digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import main_branch
from wharf.operators.graph import LOC
from wharf.session import stage


@dataclass
class Paths:
    """``levels[j]`` holds per item (LOC, item_key) the key ``ahead`` after
    ``2**j`` steps and ``newest``, the latest change on the keys before it."""

    levels: list[DataFrame]


def change_times(commits: DataFrame) -> DataFrame:
    """Latest main-branch change of every key of a directory."""
    return commits.where(main_branch()).groupBy(LOC, "item_key").agg(F.max("committed_at").alias("newest"))


def snapshot_items(repo_items: DataFrame) -> DataFrame:
    """One row per item key and directory: the highest revision, then the latest
    and greatest commit; nulls are lowest."""
    order = F.struct("revision", "committed_at", "commit_id", "item_type", "depends_on")
    top = repo_items.where("item_key is not null").groupBy(LOC, "item_key").agg(F.max(order).alias("t"))
    return top.select(LOC, "item_key", "t.item_type", "t.depends_on")


def dependency_paths(items: DataFrame, changed: DataFrame) -> Paths:
    """Binary lifting over ``depends_on``.  Keys that are no item, as those of
    deleted ones, end a path.  Doubling stops when no path finds a later change,
    which also ends it on cycles."""
    ends = items.where("depends_on is not null").select(LOC, F.col("depends_on").alias("item_key")).distinct()
    ends = ends.join(items.select(LOC, "item_key"), [LOC, "item_key"], "left_anti").withColumn("ahead", F.lit(None).cast("long"))
    nodes = items.select(LOC, "item_key", F.col("depends_on").alias("ahead")).unionByName(ends)
    level, _ = stage(nodes.join(changed, [LOC, "item_key"], "left").select(LOC, "item_key", "ahead", "newest"), "impact")
    levels = [level]
    while True:
        there = level.select(LOC, F.col("item_key").alias("ahead"), F.col("ahead").alias("further"), F.col("newest").alias("later"))
        joined = level.join(there, [LOC, "ahead"], "left")
        newest = F.greatest("newest", "later")
        level, _ = stage(joined.select(LOC, "item_key", F.col("further").alias("ahead"), newest.alias("newest"), (~newest.eqNullSafe(F.col("newest"))).alias("found")), "impact")
        if level.where("found").isEmpty():
            return Paths(levels)
        level = level.drop("found")
        levels.append(level)


def _after(newest: str, cutoff: str) -> Column:
    """Whether a change came after an environment's last deploy, or at all when
    there was none."""
    return F.coalesce(F.col(newest) > F.col(cutoff), F.col(newest).isNotNull() & F.col(cutoff).isNull())


def first_changes(scoped: DataFrame, paths: Paths) -> DataFrame:
    """The affected rows of ``scoped`` (environment, LOC, item_type, item_key,
    cutoff) with ``changed_key``, the first changed key on the item's path, and
    ``hops``, the steps to it."""
    whole = paths.levels[-1].select(LOC, "item_key", "newest")
    at = scoped.join(whole, [LOC, "item_key"]).where(_after("newest", "cutoff")).drop("newest")
    at = at.withColumn("at", F.col("item_key")).withColumn("hops", F.lit(0))
    for j in range(len(paths.levels) - 2, -1, -1):
        level = paths.levels[j].select(LOC, F.col("item_key").alias("at"), "ahead", "newest")
        # Without a late change among the next 2**j keys, go past them.
        stay = _after("newest", "cutoff")
        at = at.join(level, [LOC, "at"]).select(
            "environment", LOC, "item_type", "item_key", "cutoff",
            F.when(stay, F.col("at")).otherwise(F.col("ahead")).alias("at"),
            F.when(stay, F.col("hops")).otherwise(F.col("hops") + 2**j).alias("hops"),
        )
    return at.select("environment", "item_type", "item_key", F.col("at").alias("changed_key"), F.col("hops").cast("int").alias("hops"))
