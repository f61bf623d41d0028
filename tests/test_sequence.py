"""The bucketed sequence helper equals a plain per-key window, including a
hot key spread over many buckets and rows at bucket boundaries."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wharf.operators.sequence import ordered_sequence


def test_matches_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(40)}"
        rows.append((key, rnd.randrange(0, 50 * 86400), i, rnd.randrange(0, 2)))
    df = spark.createDataFrame(rows, "k string, t long, id long, flag long").withColumn(
        "ts", F.timestamp_seconds("t")
    )
    got = ordered_sequence(df, ["k"], ["ts", "id"], F.date_trunc("day", "ts"), prev=["id"], next_=["id"], cumulate=["flag"])
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select(
        "k", "id",
        F.row_number().over(w).alias("seq_pos"),
        F.lag("id").over(w).alias("prev_id"),
        F.lead("id").over(w).alias("next_id"),
        F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_flag"),
        F.lead("id").over(w).isNull().alias("seq_last"),
    )
    cols = ["k", "id", "seq_pos", "prev_id", "next_id", "cum_flag", "seq_last"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
