"""Near-duplicate texts: word 3-shingles, MinHash signatures, LSH banding,
and exact Jaccard similarity on the candidate pairs.

Everything runs as column expressions: tokens come from
``regexp_extract_all``, shingles from ``transform`` over the token array,
and the MinHash values from double hashing ``h1 + i*h2 (mod p)`` of two
32-bit hashes per shingle, minimised by one hash aggregate.  With ``bands`` bands
of ``rows`` values a pair of similarity ``J`` becomes a candidate with
probability ``1 - (1 - J**rows)**bands`` (about 0.991 at J = 0.8 for the
defaults, about 0.004 at J = 0.3, so that unrelated texts seldom meet).

Exact copies are collapsed first: texts with an identical shingle set form
one group, LSH runs on one representative per group, and pairs are expanded
back to the members at the end by joins (members stay rows, never arrays).  So a very common text (many copies of one
definition) never fills an LSH bucket with copies of itself; the pairs it
contributes are all genuine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import stage

# Modulus of the hash family: the Mersenne prime 2**31 - 1.
_PRIME = (1 << 31) - 1
_LOW32 = (1 << 32) - 1


TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def with_tokens(df: DataFrame, text: str) -> DataFrame:
    """Add ``tokens``: maximal runs of letters or digits of the lower-cased text."""
    return df.withColumn("tokens", F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0))


def _shingle_at(i, width: int):
    return F.array_join(F.slice(F.col("tokens"), i, width), " ")


def shingle_rows(df: DataFrame, keys: list, width: int = 3) -> DataFrame:
    """One row per (keys, shingle position) from a ``tokens`` column.

    Exploding token positions and slicing the materialised token column is
    linear and stays in generated code; building shingle arrays with a
    higher-order ``transform`` is interpreted and many times slower."""
    n = F.size("tokens") - (width - 1)
    return (
        df.where(n > 0)
        .select(*keys, "tokens", F.explode(F.sequence(F.lit(1), n)).alias("i"))
        .select(*keys, _shingle_at(F.col("i"), width).alias("s"))
    )


def shingle_sets(df: DataFrame, key: str, group: str, text: str, width: int = 3) -> DataFrame:
    """``group, key, shingles``: the sorted distinct shingle set of each text
    (texts with fewer than ``width`` tokens have none and are left out)."""
    rows = shingle_rows(with_tokens(df.select(key, group, text), text), [group, key], width)
    return rows.groupBy(group, key).agg(F.array_sort(F.collect_set("s")).alias("shingles"))


def near_duplicate_pairs(
    items: DataFrame,
    key: str,
    group: str,
    text: str,
    threshold: float = 0.8,
    bands: int = 20,
    rows: int = 7,
) -> DataFrame:
    """Pairs ``key_a < key_b`` within one ``group`` whose shingle sets have
    Jaccard similarity >= ``threshold``; returns group, key_a, key_b, similarity."""
    sets = shingle_sets(items, key, group, text)
    sets, _ = stage(sets.withColumn("digest", F.sha2(F.array_join("shingles", "\u0001"), 256)), "shingles")
    members = sets.select(group, "digest", F.col(key).alias("member"))
    # One representative (smallest key) per group of identical shingle sets;
    # the members stay rows, so a huge group of copies is never one value.
    clusters = sets.groupBy(group, "digest").agg(F.min(key).alias("rep"), F.first("shingles").alias("shingles"))
    clusters, _ = stage(clusters, "clusters")

    # Double hashing: value i of a shingle is (h1 + i * h2) mod p with two
    # 32-bit hashes, so no 64-bit product can overflow.  Signatures are the
    # per-cluster minimum of each value: one exploded shingle table and one
    # hash aggregate with a column per value.
    exploded = clusters.select(group, "rep", F.explode("shingles").alias("s")).select(
        group, "rep", F.hash("s").cast("long").alias("h1"), F.xxhash64("s").bitwiseAND(F.lit(_LOW32)).alias("h2")
    )
    n_values = bands * rows
    signed = exploded.groupBy(group, "rep").agg(
        *[F.min(F.pmod(F.col("h1") + F.lit(i) * F.col("h2"), F.lit(_PRIME))).alias(f"m{i}") for i in range(1, n_values + 1)]
    )
    signed = signed.select(group, "rep", F.array(*[f"m{i}" for i in range(1, n_values + 1)]).alias("sig"))
    banded = signed.select(
        group, "rep",
        F.posexplode(F.array(*[F.xxhash64(F.slice("sig", i * rows + 1, rows)) for i in range(bands)])).alias("band", "bucket"),
    )
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (
        a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a.band") == F.col("b.band"))
               & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.rep") < F.col("b.rep")))
        .select(F.col(f"a.{group}").alias(group), F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b"))
        .distinct()
    )
    ca = clusters.select(F.col(group).alias("_ga"), F.col("rep").alias("_ra"), F.col("digest").alias("digest_a"), F.col("shingles").alias("sa"))
    cb = clusters.select(F.col(group).alias("_gb"), F.col("rep").alias("_rb"), F.col("digest").alias("digest_b"), F.col("shingles").alias("sb"))
    scored = (
        candidates.join(ca, (F.col(group) == F.col("_ga")) & (F.col("rep_a") == F.col("_ra")))
        .join(cb, (F.col(group) == F.col("_gb")) & (F.col("rep_b") == F.col("_rb")))
        .withColumn("similarity", F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
        .where(F.col("similarity") >= threshold)
        .select(group, "digest_a", "digest_b", "similarity")
    )
    ma = members.select(F.col(group).alias("_g1"), F.col("digest").alias("_d1"), F.col("member").alias("x"))
    mb = members.select(F.col(group).alias("_g2"), F.col("digest").alias("_d2"), F.col("member").alias("y"))
    across = (
        scored.join(ma, (F.col(group) == F.col("_g1")) & (F.col("digest_a") == F.col("_d1")))
        .join(mb, (F.col(group) == F.col("_g2")) & (F.col("digest_b") == F.col("_d2")))
        .select(group, "x", "y", "similarity")
    )
    # Copies of one text are all pairs of each other (similarity 1); adaptive
    # execution splits the join of a very large group of copies.
    within = (
        ma.join(mb, (F.col("_g1") == F.col("_g2")) & (F.col("_d1") == F.col("_d2")) & (F.col("x") < F.col("y")))
        .select(F.col("_g1").alias(group), "x", "y", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        group,
        F.least("x", "y").alias("key_a"),
        F.greatest("x", "y").alias("key_b"),
        F.col("similarity").cast("double"),
    )
