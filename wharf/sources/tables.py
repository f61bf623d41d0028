"""Declared schemas of the tables and a reader that enforces them.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Reading
with the declared schema (instead of inferring it) keeps plans stable and
makes a type mismatch in the files fail the scan instead of silently
changing a column's meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ITEM_PAYLOAD = [
    T.StructField("item_type", T.StringType()),
    T.StructField("item_key", T.LongType()),
    T.StructField("logical_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("definition", T.StringType()),
    T.StructField("depends_on", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
]

# Columns of an item row, shared by the repository snapshot and the
# published state (each adds its own location column in front).
ITEM_COLUMNS = [f.name for f in _ITEM_PAYLOAD]

SCHEMAS: dict[str, T.StructType] = {
    "deploy_config": T.StructType([
        T.StructField("environment", T.StringType()),
        T.StructField("workspace_id", T.StringType()),
        T.StructField("repository_directory", T.StringType()),
        T.StructField("item_types_in_scope", T.ArrayType(T.StringType())),
        T.StructField("publish_skip", T.BooleanType()),
        T.StructField("unpublish_skip", T.BooleanType()),
    ]),
    "repo_items": T.StructType([T.StructField("repository_directory", T.StringType()), *_ITEM_PAYLOAD]),
    "published_items": T.StructType([T.StructField("workspace_id", T.StringType()), *_ITEM_PAYLOAD]),
    "item_commits": T.StructType([
        T.StructField("commit_id", T.StringType()),
        T.StructField("repository_directory", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "item_revisions": T.StructType([
        T.StructField("commit_id", T.StringType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("logical_id", T.StringType()),
        T.StructField("depends_on", T.LongType()),
        T.StructField("revision", T.IntegerType()),
    ]),
    "deploy_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("environment", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("commit_id", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
