"""Exact de-duplication by content hash, with the texts themselves compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.common import ascii_lower, table

#: What ``copy_groups`` returns, as SQL over the table ``documents``.
COPY_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
), ranked AS (
    SELECT doc_id, content,
           max(doc_id) OVER (PARTITION BY content) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM ranked
"""


def copy_groups(docs: DataFrame, hashed=F.md5) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  Returns ``doc_id``, ``keep_id`` (the largest doc_id of
    the group, whose row stays), ``group_size``, ``kept`` and ``text_sha256``,
    one row per input row.  Rows that repeat a doc_id and its text count in
    ``group_size`` and are all marked kept when the doc_id is; a null doc_id is
    kept only where its group has no other.  Other columns are left out.

    Groups form by the 128-bit digest ``hashed`` and, within a digest, by the
    texts' bytes, so a collision cannot join two texts.  Copies are counted
    before the shuffle, so a group of any size reaches it as one row per task.
    The groups then return to their documents without the texts, by both
    digests.
    """
    content = ascii_lower(F.coalesce(docs["text"], F.lit("")))
    texts = docs.select(docs["doc_id"].alias("doc_id"), content.alias("content"))
    groups = (
        texts.groupBy(hashed("content").alias("digest"), "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", _sha256("content").alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select("doc_id", hashed("content").alias("digest"), _sha256("content").alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def drop_copies(docs: DataFrame, hashed=F.md5) -> DataFrame:
    """The documents without their exact copies: of equal texts the row with
    the largest doc_id stays, with all its columns (null ids come last, and of
    rows that repeat an id one stays).  Groups form as in ``copy_groups``; the
    row that stays travels with its group, so no join follows."""
    content = ascii_lower(F.coalesce(docs["text"], F.lit("")))
    row = F.struct(*[docs[c] for c in docs.columns])
    groups = docs.select(hashed(content).alias("digest"), content.alias("content"), docs["doc_id"].alias("id"), row.alias("row"))
    return groups.groupBy("digest", "content").agg(F.max_by("row", F.struct("id")).alias("row")).select("row.*")


def document_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return copy_groups(table(spark, sf_dir, "documents"))
