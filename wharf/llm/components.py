"""Connected components of an edge table by repeated DataFrame joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import stage, unstage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, the component
    being its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then does the same among the smaller neighbours; the edges end as stars
    around each component's smallest node after a number of rounds that grows
    with the logarithm of the path lengths.  Minima are combined before each
    shuffle, so a node with very many edges is no burden, and each round is
    written to the shared folder, so a lost executor repeats one round only.
    Null ends, loops and repeated edges change nothing; no edges give no rows.
    """
    spark = edges.sparkSession
    clean = edges.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    clean = clean.where("child > parent").distinct()
    links, path = stage(clean, "components")
    while True:
        roles = links.select(F.col("child").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children")).union(
            links.select("parent", F.lit(0), F.lit(1))
        )
        unfinished = roles.groupBy("node").agg(F.sum("parents").alias("p"), F.max("children").alias("c")).where("p > 1 or (p = 1 and c = 1)")
        if unfinished.isEmpty():
            break
        both = links.union(links.select("parent", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("child"), F.col("root").alias("parent")).distinct()
        lowest = larger.groupBy("child").agg(F.min("parent").alias("root"))
        smaller = larger.join(lowest, "child").select(F.col("parent").alias("child"), F.col("root").alias("parent")).where("child > parent")
        closer = smaller.union(lowest.select("child", F.col("root"))).distinct()
        links, next_path = stage(closer, "components")
        unstage(spark, path)
        path = next_path
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(links.select("parent", "parent").distinct())


def forest(links: DataFrame) -> DataFrame:
    """The links ``(a, b)`` after union-find inside each batch: every node is
    linked with the least one that it reaches there, and cycles are gone."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            parent: dict[int, int] = {}

            def root(node: int) -> int:
                while (above := parent.setdefault(node, node)) != node:
                    parent[node] = node = parent[above]
                return node

            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
            pairs = [(root(n), n) for n in list(parent) if root(n) != n]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in range(2)], names=["a", "b"])

    return links.mapInArrow(batches, "a long, b long")
