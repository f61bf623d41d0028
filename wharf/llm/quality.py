"""A quality classifier trained by co-training on two views of a document.

One view sees the text's characters and words, the other only what is known
about the page: source, language and length.  In each round either view labels
the unlabelled documents it is sure about for the other one, over the whole
corpus.  A last small
model, fitted on labelled documents that neither view has seen, turns both
scores into one calibrated probability.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.byte_bpe import by_size
from wharf.llm.common import table
from wharf.llm.shingles import text_buffers, word_hashes
from wharf.session import stage, unstage

#: Most labelled documents that training reads.
SAMPLE_ROWS = 5_000
#: Documents below this probability of good quality are rejected.
THRESHOLD = 0.5
#: Certainty from which a view's own label is passed on to the other view.
CONFIDENT = 0.97
ROUNDS = 3
#: Newton steps in a round, each a pass over the unlabelled documents.
STEPS = 2

_WORD_BUCKETS = 64
_PAGE_WIDTH = 96


def text_features(texts: pa.Array) -> np.ndarray:
    """Character shares, word length, word variety and hashed word shares of
    every whole text; null and empty texts have zeros."""
    data, offsets = text_buffers(texts)
    n, sizes = len(texts), np.diff(offsets)
    text_no = np.repeat(np.arange(n), sizes)
    characters = np.bincount(text_no * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128)
    words, _, word_text = word_hashes(data, offsets)
    counts = np.bincount(word_text, minlength=n)
    buckets = np.bincount(word_text * _WORD_BUCKETS + (words % np.uint64(_WORD_BUCKETS)).astype(np.int64), minlength=n * _WORD_BUCKETS)
    order = np.lexsort((words, word_text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (word_text[order][1:] != word_text[order][:-1])
    distinct = np.bincount(word_text[order][new], minlength=n)
    per_byte, per_word = 1 / np.maximum(sizes, 1), 1 / np.maximum(counts, 1)
    shape = np.stack([np.log1p(sizes * per_word), distinct * per_word], 1)
    return np.hstack([np.sqrt(characters * per_byte[:, None]), np.sqrt(buckets.reshape(n, -1) * per_word[:, None]), shape]).astype(np.float32)


def page_features(sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Hashed source and language, and the length in steps of powers of two;
    nulls have a value of their own."""
    out = np.zeros((len(sources), _PAGE_WIDTH), np.float32)
    for column, first, width in ((sources, 0, 64), (langs, 64, 8)):
        coded = column.dictionary_encode()
        place = np.array([first + zlib.crc32(v.encode()) % width for v in coded.dictionary.to_pylist()] + [first + width - 1])
        out[np.arange(len(out)), place[coded.indices.fill_null(len(place) - 1).to_numpy(zero_copy_only=False)]] = 1
    size = np.log2(1 + np.maximum(sizes.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
    out[np.arange(len(out)), 72 + np.minimum(size, 23).astype(int)] = 1
    return out


def newton_terms(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the logistic loss, summed over the rows."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return x.T @ (p - y), (x * (p * (1 - p) + 1e-9)[:, None]).T @ x


def newton_step(slope: np.ndarray, curve: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    return np.linalg.solve(curve + np.diag(penalty), slope + penalty * weights)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last (Newton)."""
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        step = newton_step(*newton_terms(x, y, weights), weights, ridge)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


@dataclasses.dataclass
class QualityModel:
    """Weights of the two views and of their calibrated combination."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def probability(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = np.stack([logit(text, self.text), logit(page, self.page)], 1)
        return 1 / (1 + np.exp(-logit(views, self.combined)))


#: Number of documents, slope and curvature for one view.
Lesson = tuple[float, np.ndarray, np.ndarray]


def lessons(views: list[np.ndarray], teachers: list[np.ndarray], models: list[np.ndarray]) -> list[Lesson]:
    """What each view learns from the unlabelled rows that the other view's
    teacher is sure about."""
    out = []
    for own, view in enumerate(views):
        sure = 1 / (1 + np.exp(-logit(views[1 - own], teachers[1 - own])))
        rows = (sure >= CONFIDENT) | (sure <= 1 - CONFIDENT)
        out.append((float(rows.sum()), *newton_terms(view[rows], sure[rows] >= CONFIDENT, models[own])))
    return out


def co_train(views: list[np.ndarray], label: np.ndarray, learn: Callable[[list, list], list[Lesson]], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on labelled rows (1 or 0) and on what ``learn(teachers,
    models)`` sums up over the unlabelled ones.

    Unlabelled rows together weigh no more than the labelled ones.  Every fifth
    labelled row calibrates the combination and trains neither view.  Without
    labels of both kinds every document is given the only known label, or 1."""
    if len(set(label.tolist())) < 2:
        constant = 30.0 if not len(label) or label[0] else -30.0
        return QualityModel(*[np.zeros(v.shape[1] + 1) for v in views], np.array([0, 0, constant]))
    every = np.arange(len(label))
    held, seen = every[::5], np.setdiff1d(every, every[::5])
    if len(set(label[held].tolist())) < 2 or len(set(label[seen].tolist())) < 2:
        held = seen = every
    models = [fit_logistic(v[seen], label[seen]) for v in views]
    for _ in range(rounds):
        teachers = list(models)
        for _ in range(STEPS):
            taught = learn(teachers, models)
            for own, (n, slope, curve) in enumerate(taught):
                weight = min(1, len(seen) / max(n, 1))
                known_slope, known_curve = newton_terms(views[own][seen], label[seen], models[own])
                models[own] = models[own] - newton_step(known_slope + weight * slope, known_curve + weight * curve, models[own], 1.0)
    both = np.stack([logit(v[held], m) for v, m in zip(views, models)], 1)
    return QualityModel(*models, fit_logistic(both, label[held], ridge=0.1))


def _views(x: pa.ChunkedArray | pa.Array, n: int) -> list[np.ndarray]:
    flat = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(n, -1)
    return [rows[:, :-_PAGE_WIDTH], rows[:, -_PAGE_WIDTH:]]


def corpus_lessons(pool: DataFrame, teachers: list[np.ndarray], models: list[np.ndarray]) -> list[Lesson]:
    """``lessons`` over all rows of ``pool(x)``; the sums are added up on the
    executors, so the driver gets one row per number."""

    def summed(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in incoming:
            if batch.num_rows:
                found = lessons(_views(batch.column(0), batch.num_rows), teachers, models)
                total = total + np.concatenate([np.ravel(part) for lesson in found for part in lesson])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    rows = pool.mapInArrow(summed, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sizes = [len(m) for m in models]
    total = np.zeros(sum(1 + k + k * k for k in sizes))
    total[rows["place"].to_numpy()] = rows["value"].to_numpy()
    out = []
    for k in sizes:
        out.append((total[0], total[1 : 1 + k], total[1 + k : 1 + k + k * k].reshape(k, k)))
        total = total[1 + k + k * k :]
    return out


def _known_columns(docs: DataFrame) -> list:
    return [docs["text"], docs["source"], docs["lang"], docs["n_chars"]]


def _slices(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded text size, as features need many times the
    memory of the text."""
    return by_size(pa.RecordBatch.from_arrays([source, text, lang, n_chars], names=["source", "text", "lang", "n_chars"]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Co-train on at most ``sample_rows`` labelled documents, picked by a hash
    of their id, and on all other documents without their labels.  Labels
    without a value are ignored; where a document has several, the lowest
    counts."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    picked = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select(F.col("doc_id").alias("picked_id"), F.col("quality").alias("picked_quality"))

    @F.arrow_udf("array<float>")
    def features(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        parts = [np.hstack([text_features(p["text"]), page_features(p["source"], p["lang"], p["n_chars"])]) for p in _slices(text, source, lang, n_chars)]
        rows = np.concatenate(parts) if parts else np.empty((0, 1), np.float32)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    # At most sample_rows ids, whatever the corpus holds.
    picked = F.broadcast(picked)
    same = docs["doc_id"] == F.col("picked_id")
    x = features(*_known_columns(docs)).alias("x")
    rows = docs.join(picked, same).select(x, "picked_id", "picked_quality").toArrow()
    if not rows.num_rows:
        return co_train([np.zeros((0, 1))] * 2, np.zeros(0), lambda *_: [])
    order = np.argsort(rows["picked_id"].to_numpy(), kind="stable")
    views = [v[order] for v in _views(rows["x"], rows.num_rows)]
    label = rows["picked_quality"].to_numpy().astype(np.float64)[order]
    if len(set(label.tolist())) < 2:
        return co_train(views, label, lambda *_: [])
    pool, path = stage(docs.join(picked, same, "left_anti").select(x), "quality")
    model = co_train(views, label, lambda teachers, models: corpus_lessons(pool, teachers, models))
    unstage(docs.sparkSession, path)
    return model


def quality_score(docs: DataFrame, model: QualityModel):
    """Column with the probability that a document is of good quality."""

    @F.arrow_udf("double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        if not model.text.any() and not model.page.any():
            return pa.array(np.full(len(text), 1 / (1 + np.exp(-model.combined[-1]))))
        parts = []
        for part in _slices(text, source, lang, n_chars):
            parts.append(model.probability(text_features(part["text"]), page_features(part["source"], part["lang"], part["n_chars"])))
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(*_known_columns(docs))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` (probability) and ``keep`` for every document,
    repeated rows included.  Null texts count as empty, nulls in the other
    columns as a value of their own; other columns are left out."""
    scored = docs.select(docs["doc_id"].alias("doc_id"), quality_score(docs, train(docs, labels)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= THRESHOLD)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    return docs.where(quality_score(docs, train(docs, labels)) >= THRESHOLD)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document after training on the labelled ones."""
    return score_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
