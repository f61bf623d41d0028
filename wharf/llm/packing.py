"""Pack documents into training sequences of fixed length by best fit, without
putting related documents into one sequence."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.byte_bpe import token_lengths
from wharf.llm.common import ascii_lower, table, tokenizer_file
from wharf.llm.near_duplicates import near_duplicate_groups
from wharf.session import stage

#: Documents that are packed together; memory of a task, not a limit on input.
SHARD_ROWS = 2_000


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, longest items first.

    Bins are ordered by the room left and carry two bitmaps, one of the sources
    and one of the duplicate clusters inside.  The search starts at the
    tightest bin with enough room and goes on to its successors until neither
    bitmap has the item's bit; where none is left, a new bin opens.  An item
    whose bitmap is 0 conflicts with nothing on that side.
    """
    rooms: list[tuple[int, int]] = []
    inside: list[tuple[int, int]] = []
    placed = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, cluster = sources[item], clusters[item]
        for at in range(bisect_left(rooms, (lengths[item], -1)), len(rooms)):
            room, number = rooms[at]
            if not (inside[number][0] & source or inside[number][1] & cluster):
                del rooms[at]
                break
        else:
            room, number = capacity, len(inside)
            inside.append((0, 0))
        inside[number] = (inside[number][0] | source, inside[number][1] | cluster)
        insort(rooms, (room - lengths[item], number))
        placed[item] = number
    return placed


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once; 0 for the others and
    for nulls, as they cannot conflict."""
    codes, names = pd.factorize(values)
    counts = np.bincount(codes[codes >= 0], minlength=len(names))
    place = np.cumsum(counts > 1) - 1
    return [1 << int(place[c]) if c >= 0 and counts[c] > 1 else 0 for c in codes]


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bins for ``items(doc_id, n_tokens, source, cluster)``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    first token in the document), ``length``, ``bin`` and ``bin_offset``.
    Documents longer than ``capacity`` are cut into full pieces, which fill
    bins of their own, and a rest.  No bin holds two documents of one source or
    of one duplicate cluster; null sources and clusters conflict with nothing.
    A document without tokens gives one row of length 0 without a bin; repeated
    rows are packed each; no rows give no rows.

    Items are dealt by a hash over shards of about ``SHARD_ROWS`` rows that are
    packed alone, so no task grows with the corpus or with a frequent source.
    """
    items = items.select("doc_id", "n_tokens", "source", "cluster")
    shards = max(1, round(items.count() / SHARD_ROWS))

    def packed(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "n_tokens"], kind="stable").reset_index(drop=True)
        lengths = rows["n_tokens"].fillna(0).astype("int64").to_numpy()
        full, rest = lengths // capacity, lengths % capacity
        part = rows[rest > 0]
        bins = best_fit(rest[rest > 0].tolist(), _bits(part["source"]), _bits(part["cluster"]), capacity)
        number = np.repeat(np.arange(len(rows)), full)
        piece = np.arange(len(number)) - np.repeat(np.cumsum(full) - full, full)
        offset = pd.Series(rest[rest > 0]).groupby(bins).cumsum().to_numpy() - rest[rest > 0] if len(bins) else np.empty(0, int)
        first = int(keys[0]) << 32
        opened = max(bins, default=-1) + 1
        whole = pd.DataFrame({"row": number, "piece": piece, "length": capacity, "bin": first + opened + np.arange(len(number)), "bin_offset": 0})
        tail = pd.DataFrame({"row": part.index, "piece": full[rest > 0], "length": rest[rest > 0], "bin": first + np.array(bins, "int64"), "bin_offset": offset})
        empty = pd.DataFrame({"row": np.flatnonzero(lengths == 0), "piece": 0, "length": 0, "bin": None, "bin_offset": None})
        out = pd.concat([f.astype({"bin": "Int64", "bin_offset": "Int64"}) for f in (whole, tail, empty)])
        out["start"] = out["piece"] * capacity
        out["doc_id"] = rows["doc_id"].to_numpy()[out["row"].astype("int64")]
        return out[["doc_id", "piece", "start", "length", "bin", "bin_offset"]]

    schema = f"doc_id {dict(items.dtypes)['doc_id']}, piece long, start long, length long, bin long, bin_offset long"
    shard = F.pmod(F.xxhash64("doc_id", "n_tokens", "cluster"), F.lit(shards))
    return items.groupBy(shard.alias("shard")).applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, groups: DataFrame | None = None) -> DataFrame:
    """Pack whole documents by their byte-level BPE tokens; copies of one text
    (after lower-casing A to Z) form a duplicate cluster.  Only ids, lengths,
    sources and digests are kept of the texts.

    With the ``groups`` that ``near_duplicate_groups`` finds in ``docs``, similar
    texts form a cluster too.  Texts without words and rows without doc_id have no
    such group; of them, copies still form clusters, and only they are digested."""
    cluster = F.md5(ascii_lower(F.coalesce(docs["text"], F.lit(""))))
    if groups is not None:
        grouped = docs["doc_id"].isNotNull() & F.coalesce(docs["text"], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
        cluster = F.when(~grouped, cluster)
    named = docs.select(F.struct(docs["doc_id"], docs["source"], cluster.alias("cluster")).alias("item"), docs["text"])
    sized = token_lengths(named, ranks_path, id_column="item")
    items = sized.select("item.*", "n_tokens")
    if groups is not None:
        similar = groups.where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").cast("string").alias("similar"))
        items = items.join(similar, "doc_id", "left").withColumn("cluster", F.coalesce("similar", "cluster"))
    items, _ = stage(items.select("doc_id", "n_tokens", "source", "cluster"), "packing")
    return pack(items, capacity)


def document_bins(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2,048 tokens over all documents; near duplicates
    are kept apart."""
    docs = table(spark, sf_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), groups=near_duplicate_groups(docs))
