"""Join documents whose word shingles overlap, by XOR sketches.

Each document's shingles are XORed into a sketch of ``WORDS`` machine words:
every shingle changes one word, so two sketches differ in at most as many words
as the two sets have shingles that only one of them holds.  Similar documents
therefore agree on many sketch words (pigeonhole), and an equality join on single
words finds them.  Words that occur in many documents, as those of a passage that
is quoted everywhere, are left out where the bound allows it: a document whose
shared words are fewer than a link demands has no partner, and of the others only
as many of the rarest words are joined as leave no link undiscovered.

A second sketch, one parity bit per shingle, has a Hamming distance that is a
lower bound for the same difference and rejects most pairs before the shingle
sets are compared.  Pairs that are left are verified on their full sets.

Sketches are made per size band.  Sets of up to 32 shingles use every shingle as
a word of its own; sets over 160 are first thinned by shingle hash, by half for
each band, which keeps the number of words per document constant.  Bounds of
thinned sets allow for four standard deviations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.buckets import bucket_links, equal_sets, joined_groups, rarest_words
from wharf.llm.byte_bpe import by_size
from wharf.llm.common import table
from wharf.llm.shingles import WIDTH, mix, shingle_sets
from wharf.session import stage, unstage

#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
WORDS = 96
BAND = 160
TINY = 32
PARITY = 16
#: Bands whose parity bits cover every shingle; later ones are thinned, too.
FULL_BANDS = 2

_SKETCH = "doc_id long, own boolean, n_shingles long, content binary, band int, members int, least int, words array<long>, " + ", ".join(
    f"p{i} long" for i in range(PARITY)
)


def _bands(size: int) -> list[int]:
    """Bands in which a set of this size can meet a partner: its own, and the
    next one when a partner a third larger falls into it.  Band -1 holds tiny
    sets, band b >= 0 sets of up to BAND * 2**b."""

    def band(n: float) -> int:
        return -1 if n <= TINY else max(0, int(np.ceil(np.log2(n / BAND))))

    own, larger = band(size), band(size * 100 // PERCENT)
    smaller = band(-(-size * PERCENT // 100))
    return sorted({own, larger} | ({-1} if smaller == -1 else set()))


def sketch(sets: list[np.ndarray]) -> list[pa.Array]:
    """For sets of shingle hashes, one row per set and band: the number of the
    set, its band, how many shingles its parity bits cover, how many sketch words
    any linked document shares, these words as join keys, and the parity bits.

    All rows are computed together, as most sets are small.  A set without
    shingles has one row without a band."""
    bands = [_bands(len(s)) if len(s) else [-2] for s in sets]
    number = np.repeat(np.arange(len(sets)), [len(b) for b in bands])
    band = np.array([b for several in bands for b in several], np.int64)
    rows, most = len(band), np.uint64(2**64 - 1)

    shingles = np.concatenate([sets[i] for i in number])
    row = np.repeat(np.arange(rows), [len(sets[i]) for i in number])
    used = shingles <= (most >> np.maximum(band - FULL_BANDS, 0).astype(np.uint64))[row]
    shingles, row = shingles[used], row[used]
    codes, members = mix(shingles ^ np.uint64(0x5DEECE66D)), np.bincount(row, minlength=rows)
    parity = np.zeros(rows * PARITY, np.uint64)
    np.bitwise_xor.at(parity, row * PARITY + ((codes >> np.uint64(6)) % np.uint64(PARITY)).astype(np.int64), np.uint64(1) << (codes % np.uint64(64)))

    tiny = band[row] < 0
    used = ~tiny & (shingles <= (most >> np.maximum(band, 0).astype(np.uint64))[row])
    size, words = np.bincount(row[used], minlength=rows), np.zeros(rows * WORDS, np.uint64)
    np.bitwise_xor.at(words, row[used] * WORDS + ((codes[used] >> np.uint64(32)) % np.uint64(WORDS)).astype(np.int64), codes[used])
    filled = np.flatnonzero(words)
    place, of = (filled % WORDS).astype(np.uint64), filled // WORDS
    keys = np.concatenate([codes[tiny], mix(words[filled] + (1000 * (band[of] + 1)).astype(np.uint64) + place)])
    of = np.concatenate([row[tiny], of])
    n_keys = np.bincount(of, minlength=rows)
    # A linked set differs in at most a third as many shingles as this one has.
    differ = size * (100 / PERCENT - 1)
    differ += np.where(band > 0, 4 * differ**0.5, 0)
    kept = WORDS * np.exp(-differ / WORDS) * (1 - np.exp(-np.maximum(size - differ, 0) / WORDS))
    least = np.maximum(1, n_keys - differ.astype(np.int64))
    least = np.where(band > 0, np.maximum(least, (kept - 4 * kept**0.5).astype(np.int64)), least)
    least = np.where(band < 0, -(-members * PERCENT // 100), least)

    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_keys)), pa.int32()), pa.array(keys[np.argsort(of, kind="stable")].view(np.int64)))
    bits = parity.view(np.int64).reshape(rows, PARITY)
    numbers = [pa.array(x, pa.int32()) for x in (members, least)]
    return [pa.array(number), pa.array(band.astype(np.int32), mask=band == -2), *numbers, lists, *[pa.array(bits[:, i].copy()) for i in range(PARITY)]]


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document and band; ``own`` marks one row per document."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in incoming:
            for batch in by_size(whole):
                sets = shingle_sets(batch.column(1))
                number, *columns = sketch(sets)
                own = np.diff(number.to_numpy(), prepend=-1) > 0
                content = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
                size = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(number), pa.array(own), size.take(number), content.take(number), *columns], names=names)

    names = [part.split()[0] for part in _SKETCH.split(", ")]
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(batches, _SKETCH)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and parity bits of two sketches allow a link.  Bits of sets
    that were thinned for different bands tell nothing.

    Linked sets differ in at most (100 - p) / (100 + p) of their summed sizes.
    Thinned sets differ by chance from that share; two square roots of the
    summed sizes are over five standard deviations."""
    distance = sum((F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(PARITY)), F.lit(0))
    both = F.col(f"{a}.members") + F.col(f"{b}.members")
    most = both * (100 - PERCENT) / (100 + PERCENT) + F.when(F.col(f"{a}.band") > FULL_BANDS, 2 * F.sqrt(both)).otherwise(0)
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    bands = [F.col(f"{x}.band") for x in (a, b)]
    apart = (F.greatest(*bands) > FULL_BANDS) & (bands[0] != bands[1])
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * PERCENT) & (apart | (distance <= most))


def likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids(id)``, and a few others.

    Each id marks one of 32 places per id in a bitmap (4 bytes per id, 128 MB at
    most), which goes to all tasks; so the texts are not shuffled."""
    places = min(32 * max(ids.count(), 1), 1 << 30)
    place = F.pmod(F.xxhash64("id"), F.lit(places))
    number, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = ids.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(marks), number == marks["number"]).where(F.getbit(byte, (at % 8).cast("int")) == 1).select(texts.columns)


def shingles_of(docs: DataFrame, ids: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(id, shingles)`` of the documents whose doc_id is in ``ids(id)``, and of a
    few others."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in incoming:
            for batch in by_size(whole):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), width)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])

    texts = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"])
    return likely_among(texts, ids).mapInArrow(batches, "id long, shingles array<long>")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of five words) and
    ``component_id``, the smallest doc_id that can be reached over links, one
    row per input row.  Texts without words (null, empty, blank) link with
    nothing, not even each other.  Rows with the same doc_id are one document.
    A null doc_id gets the group of equal shingle sets, else null.  Other
    columns are left out.
    """
    spark = docs.sparkSession
    made, made_path = stage(sketches(docs), "near_duplicates")
    own, _ = stage(made.where("own").select("doc_id", "n_shingles", "content"), "near_duplicates")
    nodes = equal_sets(own)
    one = made.where("band is not null").join(nodes, (made["doc_id"] == nodes["node"]) & (made["content"] == nodes["content"]), "left_semi")
    first, first_path = stage(one.drop("own", "content"), "near_duplicates")
    unstage(spark, made_path)
    every = first.select("doc_id", F.col("doc_id").alias("component"), "band", "least", F.explode("words").alias("word"))
    rare = rarest_words(every, ["doc_id", "band"]).select("word", "doc_id", "band", "common")
    fields = ["band", "members", "n_shingles", *[f"p{i}" for i in range(PARITY)]]
    bits = first.select("doc_id", "band", F.size("words").alias("total"), F.struct(*fields).alias("s")).dropDuplicates(["doc_id", "band"])
    central = (F.col("common") / F.col("total")).alias("central")
    shared, shared_path = stage(rare.join(bits, ["doc_id", "band"]).select("word", "doc_id", "s", central), "near_duplicates")
    unstage(spark, first_path)
    sets, sets_path = stage(shingles_of(docs, shared.select(F.col("doc_id").alias("id")).distinct()), "near_duplicates")
    links = bucket_links(spark, shared, _may_link, sets, PERCENT)
    unstage(spark, shared_path)
    unstage(spark, sets_path)
    return joined_groups(own, nodes, links)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the row with the
    smallest doc_id stays, with its columns."""
    groups = near_duplicate_groups(docs)
    dropped, _ = stage(groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "near_duplicates")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))
