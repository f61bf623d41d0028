"""Find the links among documents that share buckets, without comparing all
members of a bucket with each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.components import connected_components, forest
from wharf.session import stage, unstage

#: Rounds in which all members of a bucket meet one of them.
HUB_ROUNDS = 2
#: Buckets of up to so many members are compared pair by pair after these rounds.
SMALL = 8


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose ``sets(id, shingles)`` share at least
    ``percent`` of their union."""
    shared = F.size(F.array_intersect("left", "right"))
    total = F.size("left") + F.size("right") - shared
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return both.where(shared * 100 >= total * percent).select("a", "b")


def rarest_words(words: DataFrame, document: list[str]) -> DataFrame:
    """Of ``words(word, least, ...)`` the rows through which any two linked
    documents still meet.

    A linked document shares at least ``least`` words with each partner.  So one
    whose words are held by others fewer times has no partner, and of ``n`` such
    words the rarest ``n - least + 1`` always hold one that is shared; words of a
    passage quoted everywhere are the last to be used.  Words are no longer
    counted as held by others where all holders have one ``component``.
    ``common`` is the number of words that others hold, too, and ``rest`` how many
    of them follow in this order, the row's own included.
    """
    common = words.groupBy("word").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = words.drop("component").join(common.where("low < high").select("word", "holders"), "word")
    one = Window.partitionBy(*document)
    ranked = shared.withColumn("n", F.count("*").over(one)).withColumn("place", F.row_number().over(one.orderBy("holders", "word")))
    return ranked.where("place <= n - least + 1").withColumn("rest", F.expr("n - place + 1")).withColumnRenamed("n", "common").drop("place", "holders")


def bucket_links(spark: SparkSession, members: DataFrame, may_link: Callable[[str, str], Column], sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all members ``(word, doc_id, s, central)`` of
    one group.

    ``may_link`` compares the sketches ``s`` of two members; pairs are confirmed
    on ``sets(id, shingles)``.  In each round all members of a bucket meet one of
    them, first the most ``central`` one, which has the largest share of its words
    in common with others, as the text has that the others are copied from, then
    one picked by a hash.  So groups of copies fall together without being
    expanded into pairs; buckets whose members are in one component are done.
    After the last round the members of small buckets meet each other, which makes
    at most ``(SMALL - 1) / 2`` pairs per member.  Only documents that are in larger
    buckets, too, can have a partner left that they met in no small one; these meet
    over the rarest of their shingles.  Two sets share no more shingles than follow
    their first common one, so they only meet where those are enough for the sizes
    of both: texts that are similar, but below the threshold, seldom do.
    """
    members, path = stage(members.withColumn("component", F.col("doc_id")), "buckets")
    found = spark.createDataFrame([], "a long, b long")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs, pairs_path = stage(pairs.distinct(), "buckets")
        links, _ = stage(similar_pairs(pairs, sets, percent), "buckets")
        unstage(spark, pairs_path)
        return found.union(links)

    def others(rows: DataFrame) -> DataFrame:
        return rows.select("word", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in ("word", "x")], F.col("x").alias("y"))

    for turn in range(HUB_ROUNDS):
        if members.isEmpty():
            return found
        rank = F.struct("central" if turn == 0 else F.lit(0), F.xxhash64("doc_id", F.lit(turn)))
        hub = F.max_by(F.struct("doc_id", "component", "s"), rank)
        hubs = members.groupBy("word").agg(hub.alias("h")).select("word", F.col("h.doc_id").alias("b"), F.col("h.component").alias("cb"), F.col("h.s").alias("y"))
        met = members.withColumnRenamed("s", "x").join(hubs, "word").where((F.col("component") != F.col("cb")) & may_link("x", "y"))
        found = confirm(met.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")))
        component = connected_components(forest(found)).select(F.col("node").alias("doc_id"), F.col("component").alias("joined"))
        placed = members.drop("held").join(component, "doc_id", "left").withColumn("component", F.coalesce("joined", "doc_id")).drop("joined")
        mixed = placed.groupBy("word").agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
        members, next_path = stage(placed.join(mixed.where("low < high").select("word", "held"), "word"), "buckets")
        unstage(spark, path)
        path = next_path
    apart_still = (F.col("doc_id") < F.col("other_doc_id")) & (F.col("component") != F.col("other_component"))
    few = members.where(F.col("held") <= SMALL).select("word", "doc_id", "component", F.col("s").alias("x"))
    near = few.join(others(few), "word").where(apart_still & may_link("x", "y"))
    apart = members.where(F.col("held") > SMALL).groupBy("doc_id").agg(F.min("component").alias("component"), F.min("s").alias("s"))
    size = F.size("shingles")
    words = sets.join(apart.drop("s"), sets["id"] == apart["doc_id"]).select(
        "doc_id", "component", size.alias("size"), F.ceil(size * percent / 100).cast("int").alias("least"), F.explode("shingles").alias("word")
    )
    rare = rarest_words(words, ["doc_id"]).select("doc_id", "word", "size", "rest")
    left, rare_path = stage(rare.join(apart, "doc_id").withColumnRenamed("s", "x"), "buckets")
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    met = left.join(others(left), "word").where(apart_still & enough & may_link("x", "y"))
    found = confirm(near.select("doc_id", "other_doc_id").union(met.select("doc_id", "other_doc_id")).toDF("a", "b"))
    unstage(spark, rare_path)
    unstage(spark, path)
    return found


def equal_sets(own: DataFrame) -> DataFrame:
    """Documents with equal shingle sets form one node: ``(content, node)``, the
    node named by its smallest doc_id."""
    return own.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"))


def joined_groups(own: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of the rows of ``own``,
    given the links among their ``equal_sets``.  Rows of one doc_id with
    different texts belong together."""
    repeated = own.join(nodes, "content").where("doc_id != node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    several = own.where("n_shingles > 0").groupBy("doc_id").agg(F.min("content").alias("c1"), F.max("content").alias("c2")).where("c1 != c2")
    joined = links.union(repeated.join(several.select(F.col("doc_id").alias("b")), "b", "left_semi").select("a", "b"))
    groups = connected_components(forest(joined)).withColumnRenamed("component", "group")
    placed = own.join(nodes, "content", "left").join(groups, "node", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("group", "node", "doc_id").alias("component_id"))
