"""Merging workspace edits: hand-made triples, and the job against a literal version."""

import json
import os
from collections import Counter

import pytest

from wharf.compare import duckdb_views
from wharf.operators.edits import merge_definitions
from wharf.plans.common import run_dir
from wharf.plans.deploy_jobs import merge_workspace_edits


def merge(base, workspace, repository):
    merged, paths, outcomes, *values = merge_definitions(*(json.dumps(v) for v in (base, workspace, repository)))
    found = dict(zip(paths, outcomes))
    found.pop("/binding", None)
    return merged and json.loads(merged), found, [v for v in zip(*values) if any(v)]


def test_each_side_changes_other_members():
    base = {"a": 1, "b": {"c": [1, 2], "d": None}, "e/f~g": 0, "gone": 1, "binding": None}
    workspace = {**base, "a": 2, "b": {"c": [1, 2]}, "new": {"x": 1}}
    repository = {**base, "b": {"c": [2, 1], "d": None}, "e/f~g": False}
    del repository["gone"]
    merged, found, _ = merge(base, workspace, repository)
    assert merged == {"a": 2, "b": {"c": [2, 1]}, "e/f~g": False, "new": {"x": 1}, "binding": None}
    assert found == {"/a": "workspace", "/b/c": "repository", "/b/d": "workspace", "/e~1f~0g": "repository", "/gone": "repository", "/new": "workspace"}


def test_both_sides_change_one_member():
    merged, found, values = merge({"a": 1, "b": 1, "c": {"x": 1}}, {"a": 2, "b": 3, "c": 5}, {"a": 2.0, "b": True, "c": {"x": 2}})
    assert merged is None and found == {"/a": "same", "/b": "conflict", "/c": "conflict"}
    assert values == [("1", "3", "true"), ('{"x":1}', "5", '{"x":2}')]


def test_numbers_keep_all_digits():
    big = '{"n":%s,"f":0.10000000000000000000001,"binding":null}' % ("9" * 5000)
    assert merge_definitions(big, big, big)[:2] == (big, [])


@pytest.mark.parametrize("text", [None, "", "[]", "{", '{"a":NaN}', "{} {}", '{"a":' * 100_000])
def test_texts_that_are_no_object(text):
    assert set(merge_definitions("{}", text, "{}")) == {None}


def literal(base_dir):
    con = duckdb_views(base_dir)

    def rows(sql):
        return con.execute(sql).fetchall()

    revision = {r[:2]: r[2:] for r in rows("SELECT commit_id, item_key, revision, depends_on FROM item_revisions")}
    feed = {}
    for *item, at, received, commit, text in rows(
        "SELECT repository_directory, item_type, item_key, committed_at, received_at, commit_id, definition FROM item_commits WHERE branch = 'main'"
    ):
        number, binding = revision.get((commit, item[2]), (None, None))
        feed.setdefault(tuple(item), {})[at, received, commit] = number, binding, text
    held = {}
    for ws, *item, number, at, commit, text in rows("SELECT workspace_id, item_type, item_key, revision, committed_at, commit_id, definition FROM published_items"):
        rank = tuple((v is not None, v) for v in (number, at, commit, text))
        held.setdefault(ws, {})[tuple(item)] = max(held.get(ws, {}).get(tuple(item), rank), rank)

    def parsed(text):
        try:
            value = json.loads(text or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    def compare(at, b, w, r):
        if all(isinstance(v, tuple) and isinstance(v[0], dict) for v in (b, w, r)):
            for name in b[0].keys() | w[0].keys() | r[0].keys():
                yield from compare(f"{at}/{name}", *((v[0][name],) if name in v[0] else () for v in (b, w, r)))
        elif w != b or r != b:
            yield at, "workspace" if r == b else "repository" if w == b else "same" if w == r else "conflict"

    out = Counter()
    for env, ws, folder, scope in rows("SELECT environment, workspace_id, repository_directory, item_types_in_scope FROM deploy_config"):
        for (kind, key), row in held.get(ws, {}).items():
            events = feed.get((folder, kind, key))
            if not events or kind not in (scope or []):
                continue
            order = sorted(events)
            shared = [e for e in order if row[0][0] and events[e][0] == row[0][1]]
            if not shared:
                continue
            base, last = ((parsed(events[e][2]), events[e][1]) for e in (shared[-1], order[-1]))
            workspace = parsed(row[3][1])
            if None in (base[0], last[0], workspace):
                continue
            sides = ({**base[0], "binding": base[1]},), (workspace,), ({**last[0], "binding": last[1]},)
            out.update((env, kind, key, *change) for change in compare("", *sides))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_a_literal_merge(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = merge_workspace_edits(spark, base).collect()
    assert found and Counter(tuple(r) for r in found) == literal(base)
    out = run_dir(spark, "merge_workspace_edits", base, ["deploy_config", "published_items", "item_commits", "item_revisions"])
    conflicts = {(*r[:3], r.path) for r in spark.read.parquet(f"{out}/conflicts").collect()}
    assert conflicts == {tuple(r[:4]) for r in found if r.outcome == "conflict"}
    merged = {tuple(r[:3]) for r in spark.read.parquet(f"{out}/merged").collect()}
    assert merged and not merged & {c[:3] for c in conflicts}
