"""Ordered sequences within a key, safe for hot keys.

A window partitioned by the key alone sends every row of a key to one task;
when one item (or author, or environment) holds a large share of all rows
that task becomes the whole job.  Here the rows of a key are split into time
buckets that are monotone in the sort order (e.g. the day of the first sort
column):

1. an aggregate per ``(key, bucket)`` over the raw rows (narrow columns,
   partially aggregated before its shuffle) summarises each bucket: its size,
   its first and last row, its sums;
2. a window per key over those summaries (a few hundred rows even for the
   hottest key) turns them into offsets and cross-bucket neighbours;
3. the summaries are joined to the rows on ``(key, bucket)``, and a window
   over ``(key, bucket)`` -- running on the partitioning of that join, so
   without another shuffle -- numbers the rows, finds their neighbours and
   running sums, and adds the bucket's offsets.

The result equals a plain ``Window.partitionBy(key).orderBy(order)``, the
rows are shuffled once, and no task ever holds more than one bucket of one
key.  Copies of a row (same key and same ``distinct_by`` value) can be
dropped on the way: they sort next to each other, so the window skips them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    prev: Sequence[str] = (),
    next_: Sequence[str] = (),
    cumulate: Sequence[str] = (),
    distinct_by: str | None = None,
) -> DataFrame:
    """Add ``seq_pos`` (1-based position within the key), ``prev_<c>`` and
    ``next_<c>`` (the neighbouring rows' values, null at the ends),
    ``cum_<c>`` (inclusive running sums) and ``seq_last`` (true on the last
    row of the key).

    ``order`` must totally order the distinct rows of a key, ``bucket`` must
    be non-decreasing along that order (for example the day of
    ``order[0]``), and key columns must not be null.  With ``distinct_by``
    (a column of ``order`` that identifies a row within its key), copies of
    a row are counted and returned once.
    """
    if distinct_by is not None and cumulate:
        raise ValueError("running sums over rows with copies are not supported")
    cols = df.columns
    b = df.withColumn("_bucket", bucket)
    last_fields = [*order, *[c for c in prev if c not in order]]
    first_fields = [*order, *[c for c in next_ if c not in order]]
    size = F.count_distinct(distinct_by) if distinct_by else F.count(F.lit(1))
    stats = b.groupBy(*keys, "_bucket").agg(
        size.alias("_n"),
        F.max(F.struct(*last_fields)).alias("_last"),
        F.min(F.struct(*first_fields)).alias("_first"),
        *[F.sum(c).alias(f"_bsum_{c}") for c in cumulate],
    )
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    stitched = stats.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_kb"),
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.lag("_last").over(wk).alias("_plast"),
        F.lead("_first").over(wk).alias("_nfirst"),
        *[F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)).alias(f"_coff_{c}") for c in cumulate],
    )
    cond = [b[k] == stitched[f"_k_{i}"] for i, k in enumerate(keys)]
    cond.append(b["_bucket"] == stitched["_kb"])
    rows = b.join(stitched, cond)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if distinct_by is not None:
        copy = F.coalesce(F.lag(distinct_by).over(w) == F.col(distinct_by), F.lit(False))
        rows = rows.withColumn("_copy", copy).where(~F.col("_copy"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.row_number().over(w)
    first_in_bucket = pos == 1
    last_in_bucket = pos == F.col("_n")
    return rows.select(
        *cols,
        (F.col("_off") + pos).alias("seq_pos"),
        *[F.when(first_in_bucket, F.col(f"_plast.{c}")).otherwise(F.lag(c).over(w)).alias(f"prev_{c}") for c in prev],
        *[F.when(last_in_bucket, F.col(f"_nfirst.{c}")).otherwise(F.lead(c).over(w)).alias(f"next_{c}") for c in next_],
        *[(F.col(f"_coff_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in cumulate],
        (last_in_bucket & F.col("_nfirst").isNull()).alias("seq_last"),
    )
