"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes each result as Parquet to the shared folder and reads it again as the
next stage's ``docs``, so a lost executor or a stopped run repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.llm.common import table, tokenizer_file
from wharf.llm.exact_dedup import drop_copies
from wharf.llm.near_duplicates import keep_one_of_each
from wharf.llm.packing import pack_documents
from wharf.llm.quality import keep_good
from wharf.session import stage


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs, _ = stage(function(spark, docs, sf_dir), "corpus_pipeline")
    return docs
