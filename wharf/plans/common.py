"""Helpers shared by the named jobs."""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession

from wharf.session import apply_core_conf, work_path
from wharf.sources.release import input_fingerprint
from wharf.sources.tables import read_table, table_path


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas (pins the UTC session clock)."""
    apply_core_conf(spark)
    return [read_table(spark, base_dir, n) for n in names]


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this library's source: outputs written by other code are
    never mistaken for this code's (and streaming progress never resumes a
    query that has changed).  The corpus operators are left out, as no such
    output depends on them."""
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(p for p in root.rglob("*.py") if "llm" not in p.relative_to(root).parts):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def run_dir(spark: SparkSession, job: str, base_dir: str, names, extra: str = "") -> str:
    """Deterministic output folder of one job over the current inputs and code."""
    fp = input_fingerprint(spark, [table_path(base_dir, n) for n in names], extra=f"{job}|{extra}|{code_digest()}")
    return work_path(spark, job, fp)


def stream_dir(spark: SparkSession, job: str, base_dir: str, version: int) -> str:
    """Folder of a streaming job's progress and output over one base folder.

    New files in the tables do not change it, so a later run goes on where the
    last one stopped.  Raise ``version`` when a job stores something else."""
    place = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:20]
    return work_path(spark, job, f"v{version}", place)
