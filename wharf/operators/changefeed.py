"""Operators over the item change feed (``item_commits``).

An event is one row of the feed; the feed redelivers some rows, and copies
agree on ``(commit_id, item_key)``.  Items are identified by
``(repository_directory, item_type, item_key)`` and their events are ordered
by ``committed_at``, then ``received_at``, then ``commit_id`` (code point
order, which is Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import main_branch
from wharf.operators.sequence import ordered_sequence

ITEM = ["repository_directory", "item_type", "item_key"]
EVENT_ORDER = ["committed_at", "received_at", "commit_id"]
EVENT_ID = ["commit_id", "item_key"]


def dedupe_events(commits: DataFrame) -> DataFrame:
    """One row per ``(commit_id, item_key)``: drop redelivered copies."""
    return commits.dropDuplicates(EVENT_ID)


def main_events(commits: DataFrame) -> DataFrame:
    return commits.where(main_branch())


def latest_per_item(events: DataFrame, payload: list[str]) -> DataFrame:
    """The last event of every item by the event order, with ``payload``.

    ``max(struct(order..., payload...))`` is an aggregate with a map-side
    partial step, so a hot item collapses to one row per input partition
    before the shuffle; copies of an event need no prior de-duplication.
    """
    extra = [c for c in payload if c not in EVENT_ORDER]
    top = events.groupBy(*ITEM).agg(F.max(F.struct(*EVENT_ORDER, *extra)).alias("_top"))
    return top.select(*ITEM, *[F.col(f"_top.{c}").alias(c) for c in payload])


def current_items(events: DataFrame) -> DataFrame:
    """Rebuild each item's current definition; a winning delete removes it."""
    payload = ["change_kind", "display_name", "definition", "commit_id", "committed_at"]
    latest = latest_per_item(events, payload)
    return latest.where(F.col("change_kind") != "deleted").select(
        *ITEM, "display_name", "definition", "commit_id", "committed_at"
    )


def day_bucket(c: str = "committed_at") -> Column:
    return F.date_trunc("day", F.col(c))


def item_sequence(events: DataFrame, prev=(), next_=()) -> DataFrame:
    """Events of each item in event order, copies dropped on the way
    (within an item a commit id names one event; see ``ordered_sequence``)."""
    return ordered_sequence(events, ITEM, EVENT_ORDER, day_bucket(), prev=prev, next_=next_, distinct_by="commit_id")


def with_payload(versions: DataFrame, events: DataFrame, payload: list[str]) -> DataFrame:
    """Add to ``versions`` the ``payload`` columns of the events that made them,
    found by item, time and commit.

    Long columns such as definitions need not travel through the steps that
    choose the versions; here only those of chosen versions are sorted, once, as
    all three steps share one key."""
    key = [*ITEM, "committed_at", "_made"]
    made = F.coalesce("commit_id", F.lit(""))
    asked = versions.withColumn("_made", made)
    chosen = events.withColumn("_made", made).select(*key, *payload).join(asked.select(*key), key, "left_semi").dropDuplicates(key)
    return asked.join(chosen, key).drop("_made")
