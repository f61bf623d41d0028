"""Links among documents that share buckets, and which of them need their shingles."""

import pytest
from pyspark.sql import functions as F

from wharf.llm import buckets
from wharf.llm.near_duplicates import likely_among


@pytest.mark.parametrize("size", [buckets.SMALL, 5 * buckets.SMALL])
def test_only_large_buckets_meet_over_shingles(spark, monkeypatch, size):
    exploded, rarest = [], buckets.rarest_words
    monkeypatch.setattr(buckets, "rarest_words", lambda words, document: exploded.append(words.count()) or rarest(words, document))
    # The last four documents are two linked pairs, the others are like no one.
    of = {i: i - i % 2 if i >= size - 4 else i for i in range(size)}
    sets = spark.createDataFrame([(i, [100 * of[i] + k for k in range(10)]) for i in of], "id long, shingles array<long>")
    members = spark.createDataFrame([(7, i, 0, -float(i)) for i in of], "word long, doc_id long, s long, central double")
    links = buckets.bucket_links(spark, members, lambda a, b: F.lit(True), sets, 75)
    assert {tuple(r) for r in links.collect()} == {(size - 4, size - 3), (size - 2, size - 1)}
    assert exploded == [0 if size <= buckets.SMALL else 10 * size]


def test_few_texts_pass_that_are_not_asked_for(spark):
    texts = spark.range(-10_000, 10_000).withColumn("text", F.lit("a"))
    ids = spark.range(-500, 500)
    passed = likely_among(texts, ids)
    assert passed.columns == ["id", "text"]
    assert passed.join(ids, "id").count() == 1_000
    assert passed.count() < 2_000
    assert likely_among(texts, ids.where("id > 500")).count() == 0
