"""Dependency graph jobs equal a brute-force pointer walk."""

import os

import pytest

from wharf.compare import duckdb_views
from wharf.plans import graph_jobs


def brute_force(base):
    rows = duckdb_views(base).execute(
        "SELECT repository_directory, item_key, "
        "arg_max(depends_on, (revision, committed_at, commit_id, item_type, depends_on)) "
        "FROM repo_items WHERE item_key IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    nodes = {(d, k): p for d, k, p in rows}
    parent = {n: ((n[0], p) if (n[0], p) in nodes else None) for n, p in nodes.items()}
    levels, cycles, upstream, direct = {}, {}, {}, {}
    for n in nodes:
        seen, cur, steps = {n}, n, 0
        while parent[cur] is not None and parent[cur] not in seen:
            cur = parent[cur]
            seen.add(cur)
            steps += 1
        levels[n] = steps if parent[cur] is None else None
        ring, cur = [n], parent[n]
        while cur is not None and cur != n and len(ring) <= len(nodes):
            ring.append(cur)
            cur = parent[cur]
        if cur == n:
            cycles[n] = (len(ring), min(k for _, k in ring))
        p = parent[n]
        if p is not None and p != n:
            direct[p] = direct.get(p, 0) + 1
        visited, cur = set(), parent[n]
        while cur is not None and cur not in visited:
            visited.add(cur)
            if cur != n:
                upstream[cur] = upstream.get(cur, 0) + 1
            cur = parent[cur]
    return levels, cycles, {k: (direct.get(k, 0), v) for k, v in upstream.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, brute_force(base)


def test_levels(spark, case):
    base, (levels, _, _) = case
    got = {(r.repository_directory, r.item_key): r.level for r in graph_jobs.dependency_levels(spark, base).collect()}
    assert got == levels


def test_cycles(spark, case):
    base, (_, cycles, _) = case
    got = {(r.repository_directory, r.item_key): (r.cycle_length, r.cycle_id) for r in graph_jobs.dependency_cycles(spark, base).collect()}
    assert got == cycles


def test_transitive_dependents(spark, case):
    base, (_, _, counts) = case
    got = {(r.repository_directory, r.item_key): (r.direct, r.transitive) for r in graph_jobs.transitive_dependents(spark, base).collect()}
    assert got == counts


def test_publish_waves_follow_levels_and_actions(spark, case):
    from wharf.plans import deploy_jobs

    base, (levels, _, _) = case
    waves = graph_jobs.publish_waves(spark, base).collect()
    actions = {
        (r.environment, r.item_type, r.item_key): r.action
        for r in deploy_jobs.deploy_all_environment_actions(spark, base).collect()
        if r.action in ("created", "replaced")
    }
    assert {(r.environment, r.item_type, r.item_key) for r in waves} == set(actions)
    dirs = {r.environment: r.repository_directory for r in deploy_jobs.resolve_environment_settings_job(spark, base).collect()}
    for r in waves:
        assert r.action == actions[(r.environment, r.item_type, r.item_key)]
        assert r.wave == levels.get((dirs[r.environment], r.item_key))
        assert r.blocked == (r.wave is None)


def test_deep_chains_and_long_cycles(spark, tmp_path):
    # Made-up snapshot: a 300-item chain, a 70-item cycle with a 40-item tail
    # and a tree of 30 items hanging off it, a self-loop, and a dangling
    # pointer, in two directories.
    import datetime as dt

    from wharf.sources.tables import SCHEMAS

    edges = {}
    for i in range(1, 300):
        edges[("d1", i)] = i - 1 if i > 0 else None
    edges[("d1", 0)] = None
    ring = list(range(1000, 1070))
    for a, b in zip(ring, ring[1:] + ring[:1]):
        edges[("d2", a)] = b
    tail = list(range(2000, 2040))
    for a, b in zip(tail, tail[1:] + [1005]):
        edges[("d2", a)] = b
    for i in range(3000, 3030):
        edges[("d2", i)] = 2000 + (i % 7)
    edges[("d2", 4000)] = 4000
    edges[("d2", 4001)] = 999999
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(d, "Report", k, None, None, None, p, 1, "c", t) for (d, k), p in edges.items()]
    base = str(tmp_path / "tables")
    spark.createDataFrame(rows, SCHEMAS["repo_items"]).write.parquet(os.path.join(base, "repo_items.parquet"))
    levels, cycles, counts = brute_force(base)
    assert max(v for v in levels.values() if v is not None) == 299
    got_levels = {(r.repository_directory, r.item_key): r.level for r in graph_jobs.dependency_levels(spark, base).collect()}
    assert got_levels == levels
    got_cycles = {(r.repository_directory, r.item_key): (r.cycle_length, r.cycle_id) for r in graph_jobs.dependency_cycles(spark, base).collect()}
    assert got_cycles == cycles
    got_counts = {(r.repository_directory, r.item_key): (r.direct, r.transitive) for r in graph_jobs.transitive_dependents(spark, base).collect()}
    assert got_counts == counts
