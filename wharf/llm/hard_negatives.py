"""Mine hard negatives for contrastive training by exact integer products.

An anchor's positives are the rows of its label that score highest with it; its
hard negatives are rows of other labels that score almost as high.  Vectors are
turned into integers first, so that scores and ties are exact.

Scores come from Kronecker-packed products: the components of several rows,
shifted so that none is negative, lie in separate bit fields of one wide number.
Multiplying an anchor's component with it serves all those rows at once, and the
fields of the sum are their products.  The wide numbers have 53 bits, which a
floating-point matrix product treats exactly.

Anchors meet all rows in cells of bounded size: both sides are dealt into groups
by a hash, and each cell holds one group of either.  A cell keeps the best few
rows of each anchor, and these are ranked across cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import stage

#: A component x becomes floor(SCALE * x), at most LARGEST in size.
SCALE, LARGEST = 256, 1 << 19
#: Rows and anchors in a cell; memory of a task, not a limit on input.
GROUP_ROWS = 16_384
_ROWS, _ANCHORS = 8_192, 128
_NONE = np.iinfo(np.int64).min


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows (integers, one per line)."""
    low_anchor, low_row = anchors.min(initial=0), rows.min(initial=0)
    a, r = anchors - low_anchor, rows - low_row
    bits = max(1, int(a.max(initial=0) * r.max(initial=0) * max(a.shape[1], 1)).bit_length())
    fields = max(1, 53 // bits)
    filled = np.zeros((-(-len(r) // fields) * fields, r.shape[1]), np.int64)
    filled[: len(r)] = r
    packed = sum(filled[k::fields] << (bits * k) for k in range(fields))
    wide = (a.astype(np.float64) @ packed.astype(np.float64).T).astype(np.int64)
    out = np.empty((len(a), len(filled)), np.int64)
    for k in range(fields):
        out[:, k::fields] = (wide >> (bits * k)) & ((1 << bits) - 1)
    return out[:, : len(r)] + low_row * a.sum(1)[:, None] + low_anchor * rows.sum(1)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as lines of a matrix, shorter ones filled with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _best(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``most`` largest keys in each line, ``_NONE`` left
    out."""
    if keys.shape[1] > most:
        columns = np.argpartition(keys, keys.shape[1] - most, axis=1)[:, -most:]
    else:
        columns = np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    found = np.take_along_axis(keys, columns, 1) != _NONE
    return np.nonzero(found)[0], columns[found]


def _cells(anchors: DataFrame, rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare(anchors, rows)`` to every pair of an anchor group and a
    row group; rows come in slices, by vec_id."""
    anchor_groups, row_groups = (-(-max(1, df.count()) // GROUP_ROWS) for df in (anchors, rows))

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
        return df.withColumn(own, group).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        width, found = _width(left, right), []
        right = right.sort_by("vec_id")
        for begin in range(0, len(right), _ROWS):
            part = right.slice(begin, _ROWS)
            ids, labels, v = part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["v"], width)
            for first in range(0, len(left), _ANCHORS):
                some = left.slice(first, _ANCHORS)
                found += compare(some, _matrix(some["v"], width), ids, labels, v)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    names = [p.split()[0] for p in schema.split(", ")]
    left = dealt(anchors, "anchor_group", anchor_groups, "row_group", row_groups).groupBy("anchor_group", "row_group")
    right = dealt(rows, "row_group", row_groups, "anchor_group", anchor_groups).groupBy("anchor_group", "row_group")
    return left.cogroup(right).applyInArrow(cell, schema)


def _ranked(found: DataFrame, per: list[str], row_id: str, score: str, most: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer vector ``v`` of the rows that take
    part: those with a vec_id, a label and a vector of finite numbers."""
    x = vectors["embedding"]
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.greatest(F.least(F.floor(c.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    known = vectors["vec_id"].isNotNull() & vectors["label"].isNotNull() & x.isNotNull() & finite
    return vectors.where(known).select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), scaled.alias("v"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` for
    which ``is_anchor`` (an expression over ``vec_id`` and ``label``) holds.

    For each anchor and each of its first ``positives`` other rows of one label,
    returns the first ``negatives`` rows of other labels that score between
    ``low`` and ``high`` percent of the positive: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Higher scores come first, ties by smaller vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null
    or not finite, take no part.  Shorter vectors count as filled with zeros,
    components beyond 2,048 as 2,048 (vectors of up to 4,000 components then
    stay within a long).  Rows with one vec_id are one item: of repeated rows
    each is compared, but none with itself.  Anchors without positives or
    negatives, and empty tables, give no rows.
    """
    rows, _ = stage(fixed_point(vectors), "hard_negatives")
    anchors = rows.where(is_anchor)

    def friends(some: pa.Table, a: np.ndarray, ids: np.ndarray, labels: np.ndarray, v: np.ndarray) -> list:
        found, own_ids, own_labels = [], some["vec_id"].to_numpy(), some["label"].to_numpy()
        for label in np.intersect1d(own_labels, labels):
            mine, theirs = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
            score = exact_scores(a[mine], v[theirs])
            key = score * len(theirs) + np.arange(len(theirs))[::-1]
            key[own_ids[mine][:, None] == ids[theirs]] = _NONE
            line, column = _best(key, positives)
            found.append((own_ids[mine][line], ids[theirs][column], score[line, column]))
        return found

    near = _cells(anchors, rows, friends, "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_id", "positive_score", positives)
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positive"))
    matched, _ = stage(anchors.join(chosen, "vec_id"), "hard_negatives")

    def rivals(some: pa.Table, a: np.ndarray, ids: np.ndarray, labels: np.ndarray, v: np.ndarray) -> list:
        found, own_ids = [], some["vec_id"].to_numpy()
        score = exact_scores(a, v)
        key = score * len(ids) + np.arange(len(ids))[::-1]
        key[some["label"].to_numpy()[:, None] == labels] = _NONE
        lists = some["positive"].combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        first, flat = np.cumsum(size) - size, lists.flatten()
        positive_ids, positive_scores = (flat.field(i).to_numpy() for i in range(2))
        for turn in range(size.max(initial=0)):
            mine = np.flatnonzero(size > turn)
            which = first[mine] + turn
            least, greatest = -(-low * positive_scores[which] // 100), high * positive_scores[which] // 100
            inside = (key[mine] >= (least * len(ids))[:, None]) & (key[mine] < ((greatest + 1) * len(ids))[:, None])
            line, column = _best(np.where(inside, key[mine], _NONE), negatives)
            found.append((own_ids[mine][line], positive_ids[which][line], ids[column], positive_scores[which][line], score[mine[line], column]))
        return found

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _ranked(_cells(matched, rows, rivals, schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
