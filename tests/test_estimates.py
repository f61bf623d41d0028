"""Approximate jobs stay within their stated error bounds (checked against
exact answers computed by DuckDB), and the failure model ranks well."""

import math
import os

import pytest

from wharf.compare import duckdb_views
from wharf.plans import changefeed_jobs, runs_jobs, snapshot_jobs


def within_rank(values, reported, p, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and min(abs(r - target) for r in ranks) <= tol * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_duration_percentiles(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb_views(base)
    got = {r.environment: r for r in runs_jobs.approx_run_duration_percentiles(spark, base).collect()}
    rows = con.execute(
        "SELECT environment, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 FROM deploy_runs "
        "WHERE status = 'succeeded' AND started_at IS NOT NULL AND finished_at IS NOT NULL"
    ).fetchall()
    groups = {}
    for env, v in rows:
        groups.setdefault(env, []).append(v)
    assert set(got) == set(groups)
    for env, values in groups.items():
        assert got[env].runs == len(values)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert within_rank(values, getattr(got[env], name), p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_definition_size_percentiles(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb_views(base)
    got = {r.item_type: r for r in snapshot_jobs.approx_definition_size_percentiles(spark, base).collect()}
    rows = con.execute("SELECT item_type, length(definition) FROM published_items WHERE definition IS NOT NULL").fetchall()
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(float(v))
    assert set(got) == set(groups)
    for t, values in groups.items():
        assert got[t].rows == len(values)
        assert within_rank(values, got[t].p50, 0.5) and within_rank(values, got[t].p95, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(duckdb_views(base).execute(
        "SELECT repository_directory, count(DISTINCT lower(trim(author))) FROM item_commits WHERE author IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.repository_directory: r.authors for r in changefeed_jobs.approx_distinct_authors(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = duckdb_views(base).execute(
        "SELECT repository_directory, item_type, item_key, count(*) FROM (SELECT DISTINCT * FROM item_commits) GROUP BY ALL"
    ).fetchall()
    exact = {tuple(r[:3]): r[3] for r in rows}
    n = sum(exact.values())
    got = {(r[0], r[1], r[2]): r[3] for r in changefeed_jobs.approx_top_changed_items(spark, base).collect()}
    assert {k for k, v in exact.items() if v >= 0.002 * n} <= set(got)
    assert all(exact.get(k, 0) >= 0.001 * n for k in got)
    assert all(abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())


def test_failure_model_ranks_failures_first(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scores = {r.run_id: r.p_failed for r in runs_jobs.predict_run_failure(spark, base).collect()}
    labels = dict(duckdb_views(base).execute(
        "SELECT run_id, status = 'failed' FROM deploy_runs WHERE status IN ('succeeded', 'failed') "
        "AND queued_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'"
    ).fetchall())
    assert set(scores) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    pos = [scores[k] for k, y in labels.items() if y]
    neg = [scores[k] for k, y in labels.items() if not y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.65
