"""Find items that changed their key: a deploy would create them anew although
the workspace still holds them under the old one.

Old and new items of one type are compared by the words of their definitions.
Two sets share at least half of their union only if they meet on one of their
rarest words, about half of each set, so an equality join on those finds all
pairs without comparing every old item with every new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.columns import is_listed
from wharf.session import stage, unstage

GROUP = ["environment", "item_type"]
#: Least share of common words.
LEAST = 0.5
WORD = r"[\p{L}\p{Nd}]+"


def _scoped(items: DataFrame, envs: DataFrame, location: str) -> DataFrame:
    """The keyed in-scope rows of every environment's directory or workspace."""
    places = envs.select("environment", location, "item_types_in_scope")
    return items.where("item_key is not null").join(places, location).where(is_listed("item_types_in_scope", "item_type"))


def _only_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Items of ``left`` that ``right`` lacks, with their newest row's logical id
    and the distinct words of its definition."""
    ids = [*GROUP, "item_key"]
    gone = left.select(*ids).distinct().join(right.select(*ids).distinct(), ids, "left_anti")
    top = F.max(F.struct("revision", "committed_at", "commit_id", "definition", "logical_id")).alias("t")
    newest = left.join(gone, ids, "left_semi").groupBy(*ids).agg(top)
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("t.definition", F.lit(""))), F.lit(WORD), 0))
    return newest.select(*ids, "t.logical_id", words.alias("words"))


def similar_items(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs ``(old_key, new_key, similarity)`` per environment and type: 1 for
    equal logical ids, else the share of common words, if at least ``LEAST``."""
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    words = both.select(*GROUP, "item_key", "is_new", F.size("words").alias("size"), F.explode("words").alias("word"))
    spread = words.groupBy(*GROUP, "word").agg(F.count("*").alias("holders"), F.min("is_new").alias("low"), F.max("is_new").alias("high"))
    shared = words.join(spread.where("low != high").select(*GROUP, "word", "holders"), [*GROUP, "word"])
    one = Window.partitionBy(*GROUP, "item_key", "is_new")
    ranked = shared.withColumn("n", F.count("*").over(one)).withColumn("place", F.row_number().over(one.orderBy("holders", "word")))
    rare = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("size") * LEAST) + 1)
    left = rare.where("not is_new").select(*GROUP, "word", F.col("item_key").alias("old_key"), F.col("size").alias("old_size"))
    right = rare.where("is_new").select(*GROUP, "word", F.col("item_key").alias("new_key"), "size")
    fits = F.least("old_size", "size") >= F.greatest("old_size", "size") * LEAST
    alike = left.join(right, [*GROUP, "word"]).where(fits).select(*GROUP, "old_key", "new_key")
    olds = old.select(*GROUP, F.col("item_key").alias("old_key"), F.col("logical_id").alias("old_id"), F.col("words").alias("old_words"))
    news = new.select(*GROUP, F.col("item_key").alias("new_key"), "logical_id", "words")
    same = olds.where("old_id is not null").join(news.withColumnRenamed("logical_id", "old_id"), [*GROUP, "old_id"]).select(*GROUP, "old_key", "new_key")
    pairs = alike.union(same).distinct().join(olds, [*GROUP, "old_key"]).join(news, [*GROUP, "new_key"])
    common = F.size(F.array_intersect("old_words", "words"))
    total = F.size("old_words") + F.size("words") - common
    share = F.when(F.col("old_id") == F.col("logical_id"), 1.0).when(total > 0, common / total).otherwise(0.0)
    return pairs.select(*GROUP, "old_key", "new_key", share.alias("similarity")).where(F.col("similarity") >= LEAST)


def match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Match pairs one to one, the most similar first, ties by smaller new_key,
    then smaller old_key.

    A pair that is the best one of both its items is matched whatever happens to
    the others, so each round takes all of those at once and drops the pairs
    that they rule out."""
    spark = pairs.sparkSession
    left, path = stage(pairs, "renames")
    found = spark.createDataFrame([], left.schema)
    order = F.struct((-F.col("similarity")).alias("s"), "new_key", "old_key")
    while not left.isEmpty():
        olds = left.groupBy(*GROUP, "old_key").agg(F.min(order).alias("b")).select(*GROUP, "old_key", F.col("b.new_key").alias("new_key"))
        news = left.groupBy(*GROUP, "new_key").agg(F.min(order).alias("b")).select(*GROUP, F.col("b.old_key").alias("old_key"), "new_key")
        matched, _ = stage(left.join(olds, [*GROUP, "old_key", "new_key"]).join(news, [*GROUP, "old_key", "new_key"]).select(*left.columns), "renames")
        found = found.unionByName(matched)
        rest = left.join(matched.select(*GROUP, "old_key"), [*GROUP, "old_key"], "left_anti").join(matched.select(*GROUP, "new_key"), [*GROUP, "new_key"], "left_anti")
        left, next_path = stage(rest.select(*found.columns), "renames")
        unstage(spark, path)
        path = next_path
    return found


def renamed(cfg: DataFrame, repo_items: DataFrame, published_items: DataFrame) -> DataFrame:
    """Matches of items only in the workspace with items only in the directory,
    for every environment with a workspace, a directory and a scope."""
    envs = cfg.where("workspace_id is not null and repository_directory is not null and item_types_in_scope is not null")
    source, current = _scoped(repo_items, envs, "repository_directory"), _scoped(published_items, envs, "workspace_id")
    old, _ = stage(_only_in(current, source), "renames")
    new, _ = stage(_only_in(source, current), "renames")
    return match_one_to_one(similar_items(old, new)).select(*GROUP, "old_key", "new_key", "similarity")
