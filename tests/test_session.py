"""Staging: the frame that is read back, and what the write leaves behind."""

import time

from pyspark.sql import functions as F

from wharf.session import FREE_SHUFFLES, stage


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_staging_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    staged, _ = stage(counts, "test")
    end = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left
    assert {(r.k, r.n) for r in staged.collect()} == {(k, 100) for k in range(100)}
    assert spark.conf.get(FREE_SHUFFLES) == setting
