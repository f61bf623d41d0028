"""The impact of pending changes equals a walk along each item's dependencies."""

import datetime as dt
import os
import random

import pytest

from wharf.compare import duckdb_views
from wharf.plans.graph_jobs import pending_change_impact


def walked(base):
    """Affected items, found by following ``depends_on`` one step at a time."""
    con = duckdb_views(base)

    def q(sql):
        return con.execute(sql).fetchall()

    cutoff = dict(q("SELECT environment, max(queued_at) FROM deploy_runs WHERE status = 'succeeded' GROUP BY 1"))
    changed = {(d, k): t for d, k, t in q("SELECT repository_directory, item_key, max(committed_at) FROM item_commits WHERE branch = 'main' GROUP BY 1, 2")}
    items = {}
    for d, k, kind, to in q("SELECT repository_directory, item_key, item_type, depends_on FROM repo_items WHERE item_key IS NOT NULL "
                            "ORDER BY revision NULLS FIRST, committed_at, commit_id, item_type NULLS FIRST, depends_on NULLS FIRST"):
        items.setdefault(d, {})[k] = (kind, to)
    found = set()
    for env, d, scope in q("SELECT environment, repository_directory, item_types_in_scope FROM deploy_config"):
        for key, (kind, _) in items.get(d, {}).items() if scope is not None else ():
            if kind is None or kind not in scope:
                continue
            at, seen = key, set()
            while at is not None and at not in seen:
                time = changed.get((d, at))
                if time and (env not in cutoff or time > cutoff[env]):
                    found.add((env, kind, key, at, len(seen)))
                    break
                seen.add(at)
                at = items[d].get(at, (None, None))[1]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impact_equals_a_walk(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = [tuple(r) for r in pending_change_impact(spark, base).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == walked(base)


def test_long_paths_and_cycles(spark, tmp_path):
    """Made-up graph: a chain of 40 items, a cycle with a tail, deleted keys."""
    rng = random.Random(4)
    to = {i: i + 1 for i in range(1, 41)} | {i: i + 1 for i in range(100, 107)} | {107: 103, 200: 999, 201: 200, 300: 301, 301: 300}
    day = dt.datetime(2026, 1, 1)
    con = duckdb_views(str(tmp_path))

    def write(name, columns, rows):
        con.execute(f"CREATE TABLE {name} ({columns})")
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * (columns.count(',') + 1))})", rows)
        con.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")

    write("repo_items", "repository_directory text, item_type text, item_key bigint, depends_on bigint, revision int, commit_id text, committed_at timestamp",
          [("d", rng.choice(["Report", "Other"]), k, v, 1, "c", day) for k, v in to.items()])
    write("item_commits", "repository_directory text, branch text, item_key bigint, committed_at timestamp",
          [("d", b, k, day + dt.timedelta(n)) for b, k, n in [("main", 41, 9), ("main", 30, 5), ("main", 7, 2), ("main", 105, 7), ("main", 999, 4), ("dev", 300, 9)]])
    write("deploy_config", "environment text, repository_directory text, item_types_in_scope text[]", [(f"e{n}", "d", ["Report"]) for n in range(11)] + [("none", "d", ["Report", "Other"]), ("x", None, ["Report"])])
    write("deploy_runs", "environment text, status text, queued_at timestamp", [(f"e{n}", "succeeded", day + dt.timedelta(n)) for n in range(11)] + [("none", "failed", day)])
    rows = {tuple(r) for r in pending_change_impact(spark, str(tmp_path)).collect()}
    assert rows == walked(str(tmp_path)) and max(r[4] for r in rows) > 30
