"""Deploy operators: publish the in-scope items of a source snapshot into a
workspace's current state, optionally unpublish what the source no longer
has, and report an action per item.

Identity of an item is ``(item_type, *keys)`` (plus any grouping columns such
as ``environment`` when many deploys run in one job).  Scope is an exact,
case-sensitive match of ``item_type`` against the listed types; a null type
is never in scope and out-of-scope rows always pass through unchanged.

The heart of it is :func:`merge_for_deploy`: a single full outer join of the
in-scope source rows with *all* current rows on the identity.  Out-of-scope
current rows can never match (their type is not listed, every source row's
type is), so the same join answers every question: which rows the new state
holds, and what happened to each in-scope item.  One shuffle per deploy, no
matter which switches are set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import is_listed

ACTIONS = ["created", "replaced", "skipped", "removed", "retained"]


def in_scope(types, type_col: str = "item_type") -> Column:
    """Scope test: ``types`` is a Python list (one environment) or an array
    column (one list per row).  Never null."""
    if isinstance(types, (list, tuple)):
        if not types:
            return F.lit(False)
        return F.coalesce(F.col(type_col).isin(list(types)), F.lit(False))
    return is_listed(types, type_col)


def select_workspace(target: DataFrame, workspace_id: str) -> DataFrame:
    """Rows currently published in one workspace, without the workspace column."""
    return target.where(F.col("workspace_id") == F.lit(workspace_id)).drop("workspace_id")


def filter_scope(df: DataFrame, types) -> DataFrame:
    """Rows whose ``item_type`` is exactly one of ``types``."""
    return df.where(in_scope(types))


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(bool(value))


def merge_for_deploy(
    source: DataFrame,
    current: DataFrame,
    keys: Sequence[str] = ("item_key",),
    types=("Report", "SemanticModel"),
    publish=True,
    unpublish=False,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join in-scope source rows with all current rows on the identity.

    ``publish`` / ``unpublish`` are booleans or boolean columns present on
    both sides (per-environment switches).  ``types`` is a list or the name
    of an array column present on both sides.  ``carry`` names columns that
    exist on both sides and are constant per ``by`` group (workspace id,
    switches, scope); they are coalesced after the join.

    Returns ``by + ids`` plus ``src`` / ``cur`` payload structs, ``in_scope``,
    ``action`` (null for out-of-scope current rows) and ``row`` (the payload
    the new state keeps, null when the row leaves the state).
    """
    ids = [*by, "item_type", *keys]
    scope_arg = F.col(types) if isinstance(types, str) else types
    pub_col = _as_col(publish)
    unpub_col = _as_col(unpublish)
    payload = [c for c in source.columns if c not in ids and c not in carry]
    carried = list(carry)

    src = source.where(in_scope(scope_arg)).select(
        *ids,
        *[F.col(c).alias(f"s__{c}") for c in carried],
        pub_col.alias("s__pub"),
        unpub_col.alias("s__unpub"),
        F.lit(True).alias("s__here"),
        F.struct(*payload).alias("src"),
    )
    cur = current.select(
        *ids,
        *[F.col(c).alias(f"c__{c}") for c in carried],
        pub_col.alias("c__pub"),
        unpub_col.alias("c__unpub"),
        in_scope(scope_arg).alias("c__in"),
        F.lit(True).alias("c__here"),
        F.struct(*payload).alias("cur"),
    )
    j = src.join(cur, ids, "full_outer")
    pub = F.coalesce(F.col("s__pub"), F.col("c__pub"))
    unpub = F.coalesce(F.col("s__unpub"), F.col("c__unpub"))
    has_src = F.col("s__here").isNotNull()
    has_cur = F.col("c__here").isNotNull()
    scoped = has_src | F.coalesce(F.col("c__in"), F.lit(False))
    action = (
        F.when(has_src & has_cur, F.when(pub, "replaced").otherwise("skipped"))
        .when(has_src, F.when(pub, "created").otherwise("skipped"))
        .when(scoped, F.when(unpub, "removed").otherwise("retained"))
    )
    keep_src = has_src & pub
    keep_cur = has_cur & ~keep_src & ~(scoped & ~has_src & unpub)
    row = F.when(keep_src, F.col("src")).when(keep_cur, F.col("cur"))
    return j.select(
        *ids,
        *[F.coalesce(F.col(f"s__{c}"), F.col(f"c__{c}")).alias(c) for c in carried],
        "src",
        "cur",
        scoped.alias("in_scope"),
        action.alias("action"),
        row.alias("row"),
    )


def state_from_merge(merged: DataFrame, columns: Sequence[str], leading: Sequence[str] = ()) -> DataFrame:
    """New state rows (``leading`` columns, then ``columns`` in order)."""
    kept = merged.where(F.col("row").isNotNull())
    present = set(merged.columns)
    return kept.select(
        *leading,
        *[F.col(c) if c in present and c not in ("src", "cur", "row") else F.col(f"row.{c}").alias(c) for c in columns],
    )


def responses_from_merge(merged: DataFrame, keys: Sequence[str] = ("item_key",), by: Sequence[str] = ()) -> DataFrame:
    """One row per in-scope identity with its action."""
    return merged.where(F.col("action").isNotNull()).select(*by, "item_type", *keys, "action")


def publish(source: DataFrame, current: DataFrame, keys=("item_key",), types=("Report", "SemanticModel"), skip: bool = False) -> DataFrame:
    """Upsert the in-scope source rows into ``current``; a skipped phase is a no-op."""
    if skip:
        return current
    merged = merge_for_deploy(source, current, keys, types, publish=True, unpublish=False)
    return state_from_merge(merged, current.columns)


def unpublish(source: DataFrame, current: DataFrame, keys=("item_key",), types=("Report", "SemanticModel"), skip: bool = True) -> DataFrame:
    """Drop in-scope current rows whose identity the source no longer has."""
    if skip:
        return current
    merged = merge_for_deploy(source, current, keys, types, publish=False, unpublish=True)
    return state_from_merge(merged, current.columns)


def collect_responses(
    source: DataFrame,
    current: DataFrame,
    keys=("item_key",),
    types=("Report", "SemanticModel"),
    publish_skip: bool = False,
    unpublish_skip: bool = True,
) -> DataFrame:
    """Action per in-scope item, judged against the state before the deploy."""
    merged = merge_for_deploy(source, current, keys, types, publish=not publish_skip, unpublish=not unpublish_skip)
    return responses_from_merge(merged, keys)


def action_counts(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts per action (one row per ``by`` group present in ``responses``)."""
    return responses.groupBy(*by).agg(
        *[F.count_if(F.col("action") == a).cast("long").alias(a) for a in ACTIONS]
    )


def summary_columns(counts: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Add status and message to action counts (nulls read as zero)."""
    filled = counts.select(*leading, *[F.coalesce(F.col(a), F.lit(0)).cast("long").alias(a) for a in ACTIONS])
    changed = F.col("created") + F.col("replaced") + F.col("removed")
    return filled.select(
        *leading,
        F.when(changed > 0, "applied").otherwise("noop").alias("status"),
        F.format_string("%d created, %d replaced, %d removed", "created", "replaced", "removed").alias("message"),
        *ACTIONS,
    )


def summarize(responses: DataFrame) -> DataFrame:
    """Exactly one row: status, message and the five action counts."""
    counts = action_counts(responses)
    # A global aggregate always yields one row, zeros for empty input.
    return summary_columns(counts)


def read_source(spark, settings, fmt: str = "parquet", schema=None) -> DataFrame:
    """Load an environment's source snapshot from its repository directory.

    A missing path raises (it is never read as an empty source)."""
    if settings.repository_directory is None:
        raise ValueError(f"environment {settings.environment!r} has no repository directory")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(settings.repository_directory)


def _require_same_columns(source: DataFrame, current: DataFrame) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in source.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in current.schema.fields]
    if got != want:
        raise ValueError(f"source columns {got} differ from target columns {want}")


def _require_unique_identities(df: DataFrame, keys, types, side: str) -> None:
    ids = ["item_type", *keys]
    scoped = df.where(in_scope(types))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    null_keys = scoped.where(any_null).limit(1).count()
    repeated = scoped.groupBy(*ids).count().where(F.col("count") > 1).limit(1).count()
    if null_keys:
        raise ValueError(f"{side} has in-scope rows with a null key")
    if repeated:
        raise ValueError(f"{side} has an in-scope identity more than once")


def deploy(spark, config, environment: str, target: DataFrame, keys=("item_key",), source: DataFrame | None = None, fmt: str = "parquet"):
    """Deploy one environment from a parsed config mapping.

    Picks the environment's settings (unknown environment or missing
    settings raise), reads its source unless one is given (with the files' own
    columns, so that a renamed or retyped one is noticed), checks that the
    source and the workspace's current rows have the same columns and that
    neither holds a null key or a repeated identity in scope, and returns
    ``(state, responses, summary)``; ``state`` keeps ``workspace_id`` so it
    can be the next deploy's target.  Nothing is written.
    """
    from wharf.operators.settings import Settings

    settings = Settings.from_config(config, environment).require_complete()
    types = list(settings.item_types_in_scope)
    current = select_workspace(target, settings.workspace_id)
    if source is None:
        source = read_source(spark, settings, fmt=fmt)
    _require_same_columns(source, current)
    _require_unique_identities(source, keys, types, "source")
    _require_unique_identities(current, keys, types, "target")
    merged = merge_for_deploy(
        source, current, keys, types, publish=not settings.publish_skip, unpublish=not settings.unpublish_skip
    )
    state = state_from_merge(merged, current.columns).select(
        F.lit(settings.workspace_id).alias("workspace_id"), *current.columns
    )
    responses = responses_from_merge(merged, keys)
    return state, responses, summarize(responses)
