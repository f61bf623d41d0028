"""Dependency graphs of snapshot items, by pointer doubling.

Within a repository directory every item points to at most one other item
(the one whose key equals its ``depends_on``): a functional graph.  Walking
pointers one hop per Spark job would take as many jobs as the longest chain,
so the operators here double instead: after round ``k`` each node knows the
node ``2**k`` hops ahead, so chains of length ``n`` resolve in ``log2(n)``
rounds, each one self-join of the node table.  Every round's table is
written to the shared folder and read back (lineage stays short, a lost
executor re-reads one round, and the size estimates stay those of the files).

Facts used:

* a node *resolves* when its walk reaches a node with no pointer; its
  distance is the publish level;
* nodes that never resolve lead into a cycle; once ``2**k`` is at least the
  longest tail, the set of nodes ``2**k`` hops ahead of unresolved nodes is
  exactly the set of cycle nodes;
* on a cycle, the minimum key over a window of ``2**k`` hops is the cycle's
  minimum once ``2**k`` reaches the cycle length;
* nodes off cycles have finite upstream trees; the number of (node, distance)
  pairs upstream within ``2**k`` hops doubles its window each round
  (``N[k+1](x) = N[k](x) + sum of N[k](z) over z with 2**k-hop target x``).

Each loop stops when a round changes nothing, which (because every chain
holds every intermediate distance) means it has converged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import stage, unstage

LOC = "repository_directory"


class _Rounds:
    """Materialises successive rounds of a loop, keeping only the latest."""

    def __init__(self, label: str):
        self.label = label
        self.path = None

    def __call__(self, df: DataFrame) -> DataFrame:
        staged, path = stage(df, self.label)
        if self.path is not None:
            unstage(df.sparkSession, self.path)
        self.path = path
        return staged


def graph_nodes(repo_items: DataFrame) -> DataFrame:
    """One node per (directory, item_key): the highest revision row (then
    later commit, then greater commit id), and its pointer ``parent`` (null
    when ``depends_on`` names no item of the directory)."""
    top = (
        repo_items.where(F.col("item_key").isNotNull())
        .groupBy(LOC, "item_key")
        .agg(F.max(F.struct("revision", "committed_at", "commit_id", "item_type", "depends_on")).alias("t"))
        .select(LOC, "item_key", F.col("t.item_type").alias("item_type"), F.col("t.depends_on").alias("depends_on"))
    )
    keys = top.select(F.col(LOC).alias("_d"), F.col("item_key").alias("_k"))
    j = top.join(keys, (top[LOC] == keys["_d"]) & (top["depends_on"] == keys["_k"]), "left")
    return j.select(LOC, "item_key", "item_type", F.col("_k").alias("parent"))


def _lookup(state: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Attach, for each row, the columns of the node its ``target`` names."""
    other = state.select(F.col(LOC).alias("_d"), F.col("item_key").alias("_k"), *[F.col(c).alias(f"t_{c}") for c in cols])
    j = state.join(other, (state[LOC] == other["_d"]) & (state[target] == other["_k"]), "left")
    return j.drop("_d", "_k")


@dataclass
class Reach:
    """Per node: ``level`` (null when the walk never ends), and ``ahead``,
    the node far enough ahead that for unresolved nodes it lies on the cycle."""

    nodes: DataFrame  # LOC, item_key, item_type, parent, level, resolved, ahead
    rounds: int


def resolve_levels(nodes: DataFrame) -> Reach:
    _checkpoint = _Rounds("levels")
    state = nodes.select(
        LOC, "item_key", "item_type", "parent",
        F.col("parent").isNull().alias("resolved"),
        F.when(F.col("parent").isNull(), F.lit(0)).cast("long").alias("dist"),
        F.col("parent").alias("ahead"),
    )
    state = _checkpoint(state)
    last = None
    step = 1
    rounds = 0
    # Both counters are monotone and bounded by the node count, so the loop
    # ends; it stops at the first round that changes neither.
    while True:
        j = _lookup(state, "ahead", ["resolved", "dist", "ahead"])
        took = ~F.col("resolved") & F.coalesce(F.col("t_resolved"), F.lit(False))
        state = _checkpoint(
            j.select(
                LOC, "item_key", "item_type", "parent",
                (F.col("resolved") | took).alias("resolved"),
                F.when(took, F.lit(step) + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
                F.col("t_ahead").alias("ahead"),
            )
        )
        rounds += 1
        step *= 2
        m = state.agg(
            F.count_if("resolved").alias("r"),
            F.count_distinct(F.when(~F.col("resolved"), F.struct(LOC, "ahead"))).alias("img"),
        ).first()
        now = (m["r"], m["img"])
        if now == last:
            break
        last = now
    out = state.select(
        LOC, "item_key", "item_type", "parent", "resolved",
        F.when(F.col("resolved"), F.col("dist")).cast("int").alias("level"),
        F.when(~F.col("resolved"), F.col("ahead")).alias("ahead"),
    )
    return Reach(nodes=out, rounds=rounds)


def cycles(reach: Reach) -> DataFrame:
    """Nodes on a cycle: LOC, item_key, cycle_length, cycle_id (smallest key)."""
    _checkpoint = _Rounds("cycles")
    unresolved = reach.nodes.where(~F.col("resolved"))
    on_cycle = unresolved.select(F.col(LOC), F.col("ahead").alias("item_key")).distinct()
    ring = on_cycle.join(reach.nodes.select(LOC, "item_key", "parent"), [LOC, "item_key"])
    bound = ring.groupBy(LOC).count().agg(F.max("count")).first()[0] or 0
    state = _checkpoint(ring.select(LOC, "item_key", F.col("parent").alias("ahead"), F.least("item_key", "parent").alias("low")))
    span = 1
    while span < bound:
        j = _lookup(state, "ahead", ["ahead", "low"])
        state = _checkpoint(j.select(LOC, "item_key", F.col("t_ahead").alias("ahead"), F.least("low", "t_low").alias("low")))
        span *= 2
    sizes = state.groupBy(LOC, "low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return state.join(sizes, [LOC, "low"]).select(LOC, "item_key", "cycle_length", F.col("low").alias("cycle_id"))


def upstream_counts(reach: Reach, cycle_nodes: DataFrame) -> DataFrame:
    """Per node: ``direct`` (other nodes pointing to it) and ``transitive``
    (other nodes whose walk reaches it)."""
    _checkpoint = _Rounds("upstream")
    nodes = reach.nodes
    direct = (
        nodes.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("item_key")))
        .groupBy(LOC, F.col("parent").alias("item_key"))
        .agg(F.count(F.lit(1)).alias("direct"))
    )
    ring = cycle_nodes.select(LOC, "item_key", "cycle_id").withColumn("on_cycle", F.lit(True))
    # Off the cycles: cut the pointers into cycle nodes, count upstream pairs.
    tagged = nodes.join(ring.select(LOC, "item_key", "on_cycle"), [LOC, "item_key"], "left")
    off = tagged.where(F.col("on_cycle").isNull())
    cyc_keys = ring.select(F.col(LOC).alias("_d"), F.col("item_key").alias("_k"))
    off = off.join(cyc_keys, (off[LOC] == cyc_keys["_d"]) & (off["parent"] == cyc_keys["_k"]), "left")
    off = off.select(LOC, "item_key", F.when(F.col("_k").isNull(), F.col("parent")).alias("ahead"))
    children = off.where(F.col("ahead").isNotNull()).groupBy(LOC, F.col("ahead").alias("item_key")).agg(F.count(F.lit(1)).alias("c"))
    state = _checkpoint(off.join(children, [LOC, "item_key"], "left").select(LOC, "item_key", "ahead", F.coalesce("c", F.lit(0)).alias("n")))
    last = None
    # The total only grows and is bounded by the number of upstream pairs.
    while True:
        add = state.where(F.col("ahead").isNotNull()).groupBy(LOC, F.col("ahead").alias("item_key")).agg(F.sum("n").alias("add"))
        j = _lookup(state, "ahead", ["ahead"]).join(add, [LOC, "item_key"], "left")
        state = _checkpoint(j.select(LOC, "item_key", F.col("t_ahead").alias("ahead"), (F.col("n") + F.coalesce("add", F.lit(0))).alias("n")))
        total = state.agg(F.sum("n")).first()[0]
        if total == last:
            break
        last = total
    off_counts = state.select(LOC, "item_key", F.col("n").alias("transitive"))
    # On a cycle: every other node of its component reaches it.
    comp = (
        nodes.where(~F.col("resolved"))
        .join(ring.select(LOC, F.col("item_key").alias("ahead"), "cycle_id"), [LOC, "ahead"])
        .groupBy(LOC, "cycle_id")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    on_counts = ring.join(comp, [LOC, "cycle_id"]).select(LOC, "item_key", (F.col("size") - 1).alias("transitive"))
    counts = off_counts.unionByName(on_counts)
    return (
        counts.join(direct, [LOC, "item_key"], "left")
        .select(LOC, "item_key", F.coalesce("direct", F.lit(0)).cast("long").alias("direct"), F.col("transitive").cast("long"))
        .where(F.col("transitive") > 0)
    )
