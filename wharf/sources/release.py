"""Release sink: each release is a new Parquet folder that appears whole.

A release is written into a private staging folder next to its final name
and renamed into place when the write job has committed.  An object store
renames by copying file after file, so a stop can leave a part of the release
under its final name; a marker file, written last, tells a complete release
from such a part.  An existing folder is never overwritten.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


#: Written last into a release; Spark's readers skip names that begin with "_".
MARKER = "_COMPLETE"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a release folder holds all of its files."""
    return path_exists(spark, f"{path.rstrip('/')}/{MARKER}")


def publish_folder(df: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``out_dir``, its marker last; raise if the
    folder exists."""
    spark = df.sparkSession
    fs, final = _fs_and_path(spark, out_dir)
    if fs.exists(final):
        raise FileExistsError(f"release folder already exists: {out_dir}")
    staging = f"{out_dir.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    _, staged = _fs_and_path(spark, staging)
    parent = final.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(final) or not fs.rename(staged, final):
        raise FileExistsError(f"release folder appeared while writing: {out_dir}")
    _, marker = _fs_and_path(spark, f"{out_dir.rstrip('/')}/{MARKER}")
    fs.create(marker, False).close()
    return out_dir


def write_release(state: DataFrame, out_dir: str) -> str:
    """Save a workspace state as a new release folder (never overwrites)."""
    return publish_folder(state, out_dir)


def read_release(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """The rows of a release; raise if it is not complete."""
    if not is_complete(spark, out_dir):
        raise FileNotFoundError(f"no complete release in {out_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def input_fingerprint(spark: SparkSession, paths, extra: str = "") -> str:
    """A short stable id for the current content of input tables.

    Built from each path's total size, file count and modification time (a
    few metadata calls per table, no data read), so a rerun over unchanged
    inputs gets the same id and a changed input gets a new one.
    """
    import hashlib

    digest = hashlib.sha1(extra.encode("utf-8"))
    for path in sorted(paths):
        fs, jpath = _fs_and_path(spark, path)
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        digest.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return digest.hexdigest()[:20]


def publish_once(df: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> str:
    """Publish a folder unless a complete one is already there (rerun safe),
    and return where it is.

    A part that a stopped run left stays as it is, and the release goes to the
    first free name ``out_dir-2``, ``out_dir-3`` and so on.  ``df`` is lazy:
    nothing runs when the release exists already."""
    spark = df.sparkSession
    names = itertools.chain([out_dir], (f"{out_dir}-{n}" for n in itertools.count(2)))
    for path in names:
        if is_complete(spark, path):
            return path
        if not path_exists(spark, path):
            return publish_folder(df, path, partition_by)
