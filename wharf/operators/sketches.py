"""Mergeable summaries: heavy hitters with bounded error.

``heavy_hitters`` runs the Misra-Gries algorithm inside each partition
(Arrow batches through ``mapInPandas``), keeping at most ``k`` counters per
partition, and merges the per-partition summaries with an ordinary
aggregation.  Each estimate undercounts by at most ``N / (k + 1)`` in total,
so with ``k >= 1 / max_error`` every estimate lies within ``max_error * N``
of the true count.  The same summary can be folded over micro-batches of a
stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(keys: Sequence[str], k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += len(pdf)
            grouped = pdf.groupby(list(keys), dropna=False, sort=False).size()
            for key, n in grouped.items():
                key = tuple(v.item() if hasattr(v, "item") else v for v in key) if isinstance(key, tuple) else key
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and
                # drop the ones that fall to zero (Misra-Gries decrement).
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        rows = [(*key, n, False) if isinstance(key, tuple) else (key, n, False) for key, n in counters.items()]
        rows.append((*([None] * len(keys)), total, True))
        # Object columns keep 64-bit keys exact next to the total row's nulls.
        columns = list(zip(*rows))
        yield pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in zip([*keys, "count", "is_total"], columns)})

    return summarise


def heavy_hitters(df: DataFrame, keys: Sequence[str], min_share: float, max_error: float) -> DataFrame:
    """Keys whose estimated count is at least ``min_share`` of all rows.

    Returns ``keys`` plus ``events_estimate``; estimates are within
    ``max_error * N`` of the exact counts (N = rows of ``df``).
    """
    k = int(math.ceil(1.0 / max_error))
    # Keys travel as text through pandas (a nullable 64-bit integer would
    # otherwise become a float and lose precision) and are cast back after.
    types = {c: df.schema[c].dataType for c in keys}
    schema = T.StructType(
        [*[T.StructField(c, T.StringType()) for c in keys], T.StructField("count", T.LongType()), T.StructField("is_total", T.BooleanType())]
    )
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in keys])
    summaries = as_text.mapInPandas(_misra_gries(keys, k), schema)
    merged = summaries.groupBy(*keys, "is_total").agg(F.sum("count").alias("events_estimate"))
    total = merged.where("is_total").agg(F.sum("events_estimate")).first()[0] or 0
    return merged.where(~F.col("is_total") & (F.col("events_estimate") >= F.lit(min_share * total))).select(
        *[F.col(c).cast(types[c]).alias(c) for c in keys], F.col("events_estimate").cast("long")
    )
