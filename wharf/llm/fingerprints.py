"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps the running polynomial hash of a text's code points
modulo a prime, from which the hash of any span follows in constant time: spans
are equal when their hashes are, and the longest common extension of two places
is found by binary search.  A fingerprint holds the hash of the whole text and
the smallest hashes of its spans of ``SPAN`` characters, so two fingerprints
show how much text two documents share.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.common import table
from wharf.llm.shingles import mix

PRIME = np.uint64((1 << 31) - 1)
BASES = (np.uint64(1_103_515_245), np.uint64(69_069_691))
SPAN = 24
KEPT = 48
#: Key ranges that the documents are dealt over, at most, and rows in one.
MOST_RANGES, RANGE_ROWS = 10_000, 2_000


class _Powers:
    """Powers of a base modulo the prime, computed as far as they were needed."""

    def __init__(self, base: np.uint64):
        self._known, self._base = np.ones(1, np.uint64), base

    def up_to(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = self._known[-1] * self._base % PRIME
            self._known = np.concatenate([self._known, self._known * step % PRIME])
        return self._known[:n]


_POWERS = [_Powers(b) for b in BASES]
_INVERSES = [_Powers(np.uint64(pow(int(b), int(PRIME) - 2, int(PRIME)))) for b in BASES]


class PrefixHashes:
    """Prefix arrays of one text; equal spans always have equal hashes, other
    spans only with a probability of about 2**-60."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self._sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * p.up_to(self.size) % PRIME)]) for p in _POWERS]

    def spans(self, length: int, which: int = 0) -> np.ndarray:
        """Hashes of all spans of one length."""
        sums = self._sums[which]
        starts = len(sums) - length
        return (sums[length:] - sums[:starts]) % PRIME * _INVERSES[which].up_to(starts) % PRIME

    def span(self, start: int, length: int) -> tuple[int, int]:
        """Hash of ``text[start:start + length]``."""
        return tuple(
            int((s[start + length] - s[start]) % PRIME * i.up_to(start + 1)[start] % PRIME) for s, i in zip(self._sums, _INVERSES)
        )

    def common_extension(self, other: PrefixHashes, at: int = 0, other_at: int = 0) -> int:
        """Length of the longest span that starts at both places."""
        most = min(self.size - at, other.size - other_at)
        differs = lambda n: self.span(at, n + 1) != other.span(other_at, n + 1)
        return bisect.bisect_left(range(most), True, key=differs)

    def fingerprint(self) -> str:
        """Length and hash of the whole text, then the smallest distinct span
        hashes in ascending order, in hexadecimal."""
        whole = "%x.%08x%08x" % (self.size, *self.span(0, self.size))
        if not self.size:
            return whole + "."
        found = mix(self.spans(min(SPAN, self.size))) >> np.uint64(32)
        if len(found) > 8 * KEPT:
            few = np.unique(np.partition(found, 4 * KEPT)[: 4 * KEPT])
            found = few if len(few) >= KEPT else found
        return f"{whole}.{np.unique(found)[:KEPT].astype('>u4').tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """Share of text, from 0 to 1, that two fingerprints have in common."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f.rpartition(".")[2]), ">u4") for f in (one, other))
    if not len(a) or not len(b):
        return 0.0
    merged = np.union1d(a, b)[: max(min(len(a), len(b)), KEPT)]
    both = len(np.intersect1d(np.intersect1d(a, b), merged))
    overlap = both / len(merged)
    return 2 * overlap / (1 + overlap)


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, unchanged_chars long"
)


def _compared(doc_id: int | None, text: str, hashes: PrefixHashes, mark: str, following: str, next_mark: str) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    other = PrefixHashes(edited)
    edited_mark = other.fingerprint()
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark), hashes.common_extension(other)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare them.

    In the edited text the last half of the characters (rounded down) is
    replaced by as many from the start of the next document, in descending
    order of doc_id; after the last comes the first.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the
    next document) and ``unchanged_chars`` (common beginning of the text and
    its edited form), one row per input row.  Null texts count as empty; two
    empty texts are alike.  Null ids come last, equal ids are ordered by text;
    other columns are left out.

    Documents are dealt by ranges of doc_id, at most ``MOST_RANGES``; the first
    document of each range also goes to the range before it, so every text is
    shuffled once and tasks read their range as a stream.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    count = rows.count()
    n_ranges = max(1, min(MOST_RANGES, count // RANGE_ROWS))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("place", shares, 100_000)).first()[0] if shares else [], np.int64))

    @F.arrow_udf("int")
    def range_of(place: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, place.to_numpy(), side="left").astype(np.int32))

    heads = rows.groupBy(range_of("place").alias("range")).agg(F.max("place").alias("head")).orderBy(F.desc("range")).collect()
    before = {h["head"]: heads[i - 1]["range"] for i, h in enumerate(heads)}
    head_places = np.array(sorted(before), np.int64)
    head_ranges = np.array([before[p] for p in sorted(before)], np.int32)

    @F.arrow_udf("array<int>")
    def ranges_of(place: pa.Array) -> pa.Array:
        places = place.to_numpy()
        own = np.searchsorted(cuts, places, side="left")
        at = np.minimum(np.searchsorted(head_places, places), len(head_places) - 1)
        return pa.array([[o, head_ranges[a]] if head_places[a] == p else [o] for o, a, p in zip(own, at, places)], pa.list_(pa.int32()))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done = None, []
        for batch in incoming:
            for number, follows, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                if waiting is None and follows:
                    continue
                hashes = PrefixHashes(text)
                mark = hashes.fingerprint()
                if waiting is not None:
                    done.append(_compared(*waiting, text, mark))
                waiting = None if follows else (doc_id, text, hashes, mark)
                if len(done) >= 1000:
                    yield _batch(done)
                    done = []
        if done:
            yield _batch(done)

    dealt = rows.select(F.posexplode(ranges_of("place")).alias("follows", "range"), "doc_id", "text", "place")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "follows", F.desc("place"), "text")
    return ordered.select("range", "follows", "doc_id", "text").mapInArrow(batches, _RESULT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    fields = [part.split() for part in _RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(table(spark, sf_dir, "documents"))
