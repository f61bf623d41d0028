"""Three-way merge of item definitions.

Somebody edits an item by hand in a workspace while the repository changes it,
too.  Both started from a common revision, so comparing each side with that one
tells whose change a difference is, and only members that both sides changed
differently need a decision.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.columns import is_listed
from wharf.functions.definitions import reject_constant, storable
from wharf.operators.changefeed import EVENT_ID, EVENT_ORDER, ITEM, main_events
from wharf.session import stage

MISSING = object()

_TEXTS = T.ArrayType(T.StringType())
#: ``merged`` is null where a conflict is left; the arrays have one entry for
#: each changed path, their last three the values of conflicting members.
MERGE = T.StructType(
    [T.StructField("merged", T.StringType())]
    + [T.StructField(name, _TEXTS) for name in ("path", "outcome", "base", "workspace", "repository")]
)


def read_object(text: str | None) -> dict | None:
    """The JSON object that ``text`` holds, with exact numbers; None for anything
    else, and for texts that Python's parser cannot read for their depth."""
    try:
        value = json.loads(text or "", parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant)
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def write_json(value) -> str | None:
    """JSON text of a value read by ``read_object``; None for a missing one."""
    if value is MISSING:
        return None
    if isinstance(value, dict):
        return "{" + ",".join(f"{write_json(k)}:{write_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else storable(json.dumps(value, ensure_ascii=False))


def same(a, b) -> bool:
    """Whether two JSON values are equal; true is not 1, as Python has it."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def merge_values(base, workspace, repository, path: str, changes: list[tuple]):
    """The merged value; appends ``(path, outcome, base, workspace, repository)``
    for each place where a side differs from ``base``.  Objects are merged member
    by member, other values as a whole; a conflict keeps the workspace's value."""
    sides = base, workspace, repository
    if all(isinstance(side, dict) for side in sides):
        merged = {}
        for name in {**workspace, **repository, **base}:
            step = storable(name).replace("~", "~0").replace("/", "~1")
            value = merge_values(*(side.get(name, MISSING) for side in sides), f"{path}/{step}", changes)
            if value is not MISSING:
                merged[name] = value
        return merged
    edited, updated = not same(workspace, base), not same(repository, base)
    if edited and updated:
        agreed = same(workspace, repository)
        changes.append((path, "same") + (None,) * 3 if agreed else (path, "conflict", *map(write_json, sides)))
    elif edited or updated:
        changes.append((path, "workspace" if edited else "repository") + (None,) * 3)
    return workspace if edited else repository


def merge_definitions(base: str | None, workspace: str | None, repository: str | None, base_binding=None, binding=None):
    """The fields of ``MERGE`` for three definition texts, all null unless each
    is a JSON object.  The bindings replace the member of that name in the
    repository's two definitions."""
    objects = [read_object(text) for text in (base, workspace, repository)]
    if None in objects:
        return (None,) * len(MERGE)
    for found, bound in ((objects[0], base_binding), (objects[2], binding)):
        found["binding"] = None if bound is None else Decimal(bound)
    changes: list[tuple] = []
    merged = merge_values(*objects, "", changes)
    columns = [list(c) for c in zip(*changes)] or [[] for _ in MERGE.names[1:]]
    return (None if "conflict" in columns[1] else write_json(merged), *columns)


@F.pandas_udf(MERGE)
def merged_definitions(base: pd.Series, workspace: pd.Series, repository: pd.Series, base_binding: pd.Series, binding: pd.Series) -> pd.DataFrame:
    rows = [merge_definitions(*texts) for texts in zip(base, workspace, repository, base_binding, binding)]
    return pd.DataFrame({name: pd.Series([r[i] for r in rows], dtype=object) for i, name in enumerate(MERGE.names)})


def workspace_merges(settings: DataFrame, published: DataFrame, commits: DataFrame, revisions: DataFrame) -> DataFrame:
    """``MERGE`` for each environment's in-scope items whose workspace row, common
    revision and newest main-branch revision all hold a JSON object.

    An identity that a workspace repeats counts with its newest row.  The versions
    to compare are chosen on narrow columns; only their definitions are then
    fetched from the change feed."""
    scope = settings.where("workspace_id is not null and repository_directory is not null")
    held = published.join(scope.select("environment", "workspace_id", "repository_directory", "item_types_in_scope"), "workspace_id")
    newest = F.max(F.struct("revision", "committed_at", "commit_id", "definition")).alias("row")
    rows = held.where(is_listed("item_types_in_scope", "item_type")).groupBy("environment", *ITEM).agg(newest)

    events = main_events(commits)
    numbered = events.select(*ITEM, *EVENT_ORDER).join(revisions.select(*EVENT_ID, "revision", "depends_on").dropDuplicates(EVENT_ID), EVENT_ID, "left")
    per_revision = numbered.groupBy(*ITEM, "revision").agg(F.max(F.struct(*EVENT_ORDER, F.col("depends_on").cast("string").alias("binding"))).alias("event"))
    last = per_revision.groupBy(*ITEM).agg(F.max("event").alias("last"))
    common = per_revision.withColumnRenamed("event", "common")
    chosen = rows.withColumn("revision", F.col("row.revision")).join(common, [*ITEM, "revision"]).join(last, ITEM)
    chosen, _ = stage(chosen, "merge-versions")

    wanted = chosen.select(*ITEM, F.explode(F.array("common.commit_id", "last.commit_id")).alias("commit_id")).distinct()
    texts = events.select(*ITEM, "commit_id", "definition").join(wanted, [*ITEM, "commit_id"], "left_semi")
    texts, _ = stage(texts.dropDuplicates([*ITEM, "commit_id"]), "merge-definitions")
    for version in ("common", "last"):
        text = texts.withColumnsRenamed({"commit_id": f"{version}_commit", "definition": f"{version}_text"})
        chosen = chosen.withColumn(f"{version}_commit", F.col(f"{version}.commit_id")).join(text, [*ITEM, f"{version}_commit"])
    merge = merged_definitions("common_text", "row.definition", "last_text", "common.binding", "last.binding")
    return chosen.select("environment", "item_type", "item_key", merge.alias("m")).where("m.path is not null").select("environment", "item_type", "item_key", "m.*")
