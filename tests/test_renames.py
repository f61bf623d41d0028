"""Renamed items equal a greedy matching over all pairs."""

import os
import re
from collections import Counter

import pytest

from wharf.compare import duckdb_views
from wharf.operators.renames import match_one_to_one
from wharf.plans.deploy_jobs import renamed_items


def greedy(pairs):
    """Take the best pair left, again and again."""
    used, out = set(), []
    for group, minus, new, old in sorted(pairs):
        if (group, "old", old) not in used and (group, "new", new) not in used:
            used |= {(group, "old", old), (group, "new", new)}
            out.append((*group, old, new, round(-minus, 9)))
    return Counter(out)


def literal(base):
    con = duckdb_views(base)
    fields = "item_type, item_key, revision, committed_at, commit_id, definition, logical_id"

    def newest(table, place, value, scope):
        rows = {}
        for r in con.execute(f"SELECT {fields} FROM {table} WHERE {place} = ? AND item_key IS NOT NULL", [value]).fetchall():
            if r[0] in scope:
                rank = tuple((v is not None, v) for v in r[2:])
                rows[r[:2]] = max(rows.get(r[:2], rank), rank)
        return {i: (r[4][1], set(re.findall(r"[^\W_]+", (r[3][1] or "").lower()))) for i, r in rows.items()}

    pairs = []
    for env, ws, folder, scope in con.execute("SELECT environment, workspace_id, repository_directory, item_types_in_scope FROM deploy_config").fetchall():
        if ws is None or folder is None or scope is None:
            continue
        source, current = newest("repo_items", "repository_directory", folder, scope), newest("published_items", "workspace_id", ws, scope)
        for (kind, old), (old_id, old_words) in current.items():
            for (new_kind, new), (new_id, words) in source.items():
                if kind == new_kind and (kind, old) not in source and (kind, new) not in current:
                    same = old_id is not None and old_id == new_id
                    share = 1.0 if same else len(old_words & words) / len(old_words | words) if old_words and words else 0.0
                    if share >= 0.5:
                        pairs.append(((env, kind), -share, new, old))
    return greedy(pairs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_renames_equal_a_greedy_matching(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = Counter((*r[:4], round(r.similarity, 9)) for r in renamed_items(spark, base).collect())
    assert found == literal(base)


def test_chains_of_better_partners(spark):
    """Every item prefers a partner that prefers another one, and ties."""
    rows = [("e", "t", i, i, 0.5 + i / 100) for i in range(6)] + [("e", "t", i, i + 1, 0.505 + i / 100) for i in range(6)]
    rows += [("e", "u", old, new, 0.75) for old in range(4) for new in range(3)]
    pairs = spark.createDataFrame(rows, "environment string, item_type string, old_key long, new_key long, similarity double")
    found = Counter((*r[:4], round(r.similarity, 9)) for r in match_one_to_one(pairs).select("environment", "item_type", "old_key", "new_key", "similarity").collect())
    assert found == greedy([((e, t), -s, new, old) for e, t, old, new, s in rows])
