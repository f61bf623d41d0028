"""Find near duplicates by SuperMinHash signatures.

Every shingle runs through the registers in a random order of its own and offers
the n-th register a value between n and n + 1; each register keeps the least.  As
no shingle visits a register twice, the share of equal registers estimates the
similarity of two sets with less variance than independent permutations.  Once
every register holds a value below n, later visits cannot change it, and the
signature is done: for long texts after one or two visits per shingle.

Documents that agree on all registers of a band meet in a bucket.  With 25 bands
of 5, a pair at the threshold of 0.85 meets nowhere with a probability of about
4e-7.  Links are confirmed on full shingle sets and joined by union-find, first
inside each task, then across them.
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
from wharf.llm.near_duplicates import shingles_of
from wharf.llm.shingles import mix, shingle_sets
from wharf.session import stage, unstage

#: Words in a shingle; two documents link when 100 * intersection >= PERCENT * union.
WIDTH, PERCENT = 3, 85
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Equal lowest bits among the registers that a link has at the very least: six
#: standard deviations below the mean at the threshold.
LEAST_BITS = 98

_SIGNED = "doc_id long, n_shingles long, content binary, words array<long>, low long, high long"


def signatures(shingles: np.ndarray, sizes: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One line of registers per set; the sets' hashes lie back to back.  A value
    has the visit's number in its first byte and random bits in the others;
    registers of empty sets have all bits set."""
    out = np.full((len(sizes), registers), np.uint64(2**64 - 1))
    flat, owner, order = out.reshape(-1), np.repeat(np.arange(len(sizes)), sizes), None
    for visit in range(registers):
        if not len(owner):
            break
        random = mix(shingles + np.uint64(visit << 32))
        place = visit + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers - visit) >> np.uint64(32)).astype(np.int64)
        if order is None:
            order = np.broadcast_to(np.arange(registers, dtype=np.uint8), (len(owner), registers))
            register = place
        else:
            line = np.arange(len(owner))
            register = order[line, place]
            order[line, place] = order[:, visit]
        np.minimum.at(flat, owner * registers + register, np.uint64(visit << 56) | (mix(random) >> np.uint64(8)))
        open_sets = out.max(1) >= np.uint64((visit + 1) << 56)
        left = open_sets[owner]
        if visit == 0:
            # Later visits need each shingle's order; the first one moved 0 away.
            order = order[left].copy()
            order[np.arange(len(order)), place[left]] = 0
        elif not left.all():
            order = order[left]
        shingles, owner = shingles[left], owner[left]
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per line and band."""
    bands = registers.reshape(len(registers), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys ^ bands[:, :, row])
    return keys


def signed(docs: DataFrame) -> DataFrame:
    """Set size, digest, band keys and the registers' lowest bits of each row."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in incoming:
            for batch in by_size(whole):
                sets = shingle_sets(batch.column(1), WIDTH)
                sizes = np.array([len(s) for s in sets])
                found = signatures(np.concatenate(sets), sizes)
                bits = np.packbits(np.pad((found & np.uint64(1)).astype(np.uint8), ((0, 0), (0, 128 - REGISTERS))), axis=1).view(np.int64)
                keys = band_keys(found)[sizes > 0].view(np.int64).ravel()
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                content = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                words = pa.ListArray.from_arrays(ends, pa.array(keys))
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(content, pa.binary()), words, pa.array(bits[:, 0]), pa.array(bits[:, 1])]
                yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in _SIGNED.split(", ")])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(batches, _SIGNED)


def _may_link(a: str, b: str) -> Column:
    """Whether set sizes and signature bits allow a link."""
    differ = sum((F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high")), F.lit(0))
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * PERCENT) & (differ <= REGISTERS - LEAST_BITS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles
    of three words), ``component_id``, the smallest doc_id that can be reached
    over links, and ``kept``, whether that is the document itself.  Texts
    without words (null, empty, blank) link with nothing, not even each other.
    Rows with the same doc_id are one document.  A null doc_id gets the group of
    equal shingle sets, else null, and is not kept.  Other columns are left out;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    made, made_path = stage(signed(docs), "superminhash")
    own, _ = stage(made.select("doc_id", "n_shingles", "content"), "superminhash")
    nodes = equal_sets(own)
    one = made.join(nodes, (made["doc_id"] == nodes["node"]) & (made["content"] == nodes["content"]), "left_semi").dropDuplicates(["doc_id"])
    first, first_path = stage(one.select("doc_id", "words", F.struct("n_shingles", "low", "high").alias("s")), "superminhash")
    unstage(spark, made_path)
    keys = first.select("doc_id", F.col("doc_id").alias("component"), F.lit(1).alias("least"), F.explode("words").alias("word"))
    rare = rarest_words(keys, ["doc_id"]).select("word", "doc_id", F.col("common").alias("central"))
    shared, shared_path = stage(rare.join(first.select("doc_id", "s"), "doc_id"), "superminhash")
    unstage(spark, first_path)
    sets, sets_path = stage(shingles_of(docs, shared.select(F.col("doc_id").alias("id")).distinct(), WIDTH), "superminhash")
    links = bucket_links(spark, shared, _may_link, sets, PERCENT)
    unstage(spark, shared_path)
    unstage(spark, sets_path)
    return joined_groups(own, nodes, links).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents; one of each group is kept."""
    return near_duplicates(table(spark, sf_dir, "documents"))
