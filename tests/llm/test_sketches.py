"""Sketches of many shingle sets at once, and clusters of texts without a group."""

import numpy as np
from pyspark.sql import functions as F

from wharf.llm import near_duplicates, packing
from wharf.llm.common import tokenizer_file
from wharf.llm.shingles import random_words


def test_sets_sketched_together_are_as_sketched_alone():
    sets = [np.sort(random_words(size, size)) for size in (0, 1, 32, 40, 100, 160, 0, 300, 700, 5_000)]
    alone = [[column.to_pylist() for column in near_duplicates.sketch([s])[1:]] for s in sets]
    number, *together = near_duplicates.sketch(sets)
    assert number.to_pylist() == [i for i, columns in enumerate(alone) for _ in columns[0]]
    assert [c.to_pylist() for c in together] == [sum(columns, []) for columns in zip(*alone)]


def test_linked_sets_share_the_least_number_of_words():
    for size in (8, 32, 40, 100, 160, 200, 320, 700, 3_000):
        whole = random_words(size, size)
        sets = [np.sort(whole), np.sort(whole[: -(-size * near_duplicates.PERCENT // 100)])]
        number, band, _, least, words, *_ = [c.to_pylist() for c in near_duplicates.sketch(sets)]
        rows = [{b: (n, set(w)) for i, b, n, w in zip(number, band, least, words) if i == of} for of in (0, 1)]
        common = rows[0].keys() & rows[1].keys()
        assert any(len(rows[0][b][1] & rows[1][b][1]) >= max(rows[0][b][0], rows[1][b][0]) for b in common)


def test_only_texts_without_a_group_are_digested(spark, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = [(1, " ", "a"), (2, " ", "b"), (None, "one two", "c"), (None, "One two", "d"), (5, "three four", "e"), (6, "three four", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    bins = packing.pack_documents(docs, path, groups=near_duplicates.near_duplicate_groups(docs)).toPandas()
    for copies in (bins[bins.doc_id <= 2], bins[bins.doc_id.isna()], bins[bins.doc_id >= 5]):
        assert len(copies) == copies.bin.nunique() == 2

    monkeypatch.setattr(packing, "ascii_lower", lambda text: F.raise_error(F.lit("digested")).cast("string"))
    grouped = docs.where("doc_id >= 5")
    assert packing.pack_documents(grouped, path, groups=near_duplicates.near_duplicate_groups(grouped)).count() == 2
