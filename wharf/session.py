"""Session helpers: a local session for tests and tools, and the shared
folder that jobs write releases, tables and streaming progress into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for dates and hours, adaptive
# execution for runtime re-planning (partition coalescing, skewed joins).
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wharf") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in CORE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_core_conf(spark: SparkSession) -> None:
    """Pin the session settings the jobs depend on (time zone above all)."""
    for key, value in CORE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job outputs (releases, tables, streaming progress) go below the
    configured root itself, not below the per-application subfolder Spark
    creates for RDD checkpoints, so a rerun in a new application finds the
    outputs of the run it repeats.  On a cluster the setting must name a
    folder every executor can reach; only a local-mode session without one
    gets a fresh private folder, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="wharf-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


#: Whether Spark removes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df, label: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder below the shared checkpoint
    root and read it back; returns ``(frame, path)``.

    Like a reliable checkpoint this cuts the lineage (a lost executor
    re-reads files), but the frame read back is sized by its files: a
    checkpointed frame keeps the size estimate of the plan it came from, and
    in "join, then checkpoint, then join again" loops that estimate is
    squared every round until planning itself stalls.

    The shuffle files of the write go with it.  Otherwise they stay until the
    driver's garbage collector finds them unused, and a job of many stages
    holds those of all its stages at once.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "staged", label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path), path


def unstage(spark: SparkSession, path: str) -> None:
    """Remove a folder made by ``stage`` in this run once nothing reads it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
