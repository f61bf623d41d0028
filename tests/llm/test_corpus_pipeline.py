"""The whole pipeline against a literal version of its dedup stages."""

import itertools
import os
import re

from pyspark.sql import functions as F

import corpus_pipeline


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def without_copies(texts):
    """The largest id of equal texts, then the smallest of each similar group."""
    last = {lowered(texts[i]): i for i in sorted(texts)}
    sets = {i: shingles(texts[i]) for i in sorted(last.values())}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i for i in group if group[i] == i}


def test_one_document_of_each_group_is_packed(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    copies = docs.where("doc_id % 5 = 0").withColumn("doc_id", F.col("doc_id") + 10_000_000)
    edited = docs.where("doc_id % 5 = 1").withColumn("doc_id", F.col("doc_id") + 20_000_000).withColumn("text", F.concat("text", F.lit(" added")))
    docs.union(copies).union(edited).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    pieces = [tuple(r) for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece").collect()]
    packed = {doc_id for doc_id, _ in pieces}
    every = spark.read.parquet(f"{tmp_path}/documents.parquet")
    accepted = corpus_pipeline.reject_poor_quality(spark, every, str(tmp_path)).select("doc_id", "text").collect()
    assert len(pieces) == len(set(pieces)) and len(packed) < len(accepted)
    assert packed == without_copies({r.doc_id: r.text for r in accepted})
