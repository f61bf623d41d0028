"""The closed-form replay and the release history equal a literal fold that
deploys run after run."""

import os
from collections import Counter

import pytest

from wharf.compare import _norm, duckdb_views
from wharf.operators.changefeed import with_payload
from wharf.plans.replay_jobs import deploy_release_history, replay_successful_runs

COLUMNS = ["logical_id", "display_name", "definition", "depends_on", "revision", "commit_id", "committed_at"]


def literal_replay(base):
    """Final rows of every replayed environment, and one row per release."""
    con = duckdb_views(base)

    def q(sql):
        return con.execute(sql).fetchall()

    shared = Counter(w for (w,) in q("SELECT workspace_id FROM deploy_config"))
    last_time = dict(q("SELECT commit_id, max(committed_at) FROM item_commits GROUP BY 1"))
    revisions = {(c, k): (lid, dep, rev) for c, k, lid, dep, rev in q("SELECT commit_id, item_key, logical_id, depends_on, revision FROM item_revisions")}
    events = {}
    for e in q("SELECT DISTINCT repository_directory, committed_at, received_at, commit_id, item_type, item_key, change_kind, display_name, definition "
               "FROM item_commits WHERE branch = 'main' ORDER BY 1, 2, 3, 4"):
        events.setdefault(e[0], []).append(e[1:])
    rows, releases = [], []
    for env, ws, folder, scope, skip_publish, skip_unpublish in q(
        "SELECT environment, workspace_id, repository_directory, item_types_in_scope, coalesce(publish_skip, false), coalesce(unpublish_skip, true) FROM deploy_config"
    ):
        if ws is None or folder is None or scope is None or shared[ws] > 1:
            continue
        current = con.execute(f"SELECT item_type, item_key, {', '.join(COLUMNS)} FROM published_items WHERE workspace_id = ?", [ws]).fetchall()
        inside = [r for r in current if r[0] in scope]
        state = {r[:2]: r[2:] for r in inside}
        if len(state) < len(inside):
            continue
        number = 0
        for run_id, commit, finished in con.execute(
            "SELECT run_id, commit_id, finished_at FROM deploy_runs WHERE environment = ? AND status = 'succeeded' ORDER BY queued_at, run_id", [env]
        ).fetchall():
            if commit not in last_time:
                continue
            source = {}
            for at, _, made, item_type, key, kind, name, definition in events.get(folder, []):
                if at <= last_time[commit]:
                    logical, dep, rev = revisions.get((made, key), (None, None, None))
                    source[item_type, key] = None if kind == "deleted" else (logical, name, definition, dep, rev, made, at)
            source = {i: r for i, r in source.items() if r}
            if not source:
                continue
            source = {i: r for i, r in source.items() if i[0] in scope}
            number += 1
            only_source, both, only_state = len(source.keys() - state), len(source.keys() & state), len(state.keys() - source)
            published = (0, 0, only_source + both) if skip_publish else (only_source, both, 0)
            releases.append((env, number, run_id, commit, finished, *published, *((0, only_state) if skip_unpublish else (only_state, 0))))
            if not skip_publish:
                state |= source
            if not skip_unpublish:
                state = {i: r for i, r in state.items() if i in source}
        if number:
            rows += [(env, ws, *i, *r) for i, r in state.items()] + [(env, ws, *r) for r in current if r[0] not in scope]
    return rows, releases


def normal(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_literal_fold(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows, releases = literal_replay(base)
    assert releases and normal(deploy_release_history(spark, base).collect()) == normal(releases)
    assert normal(replay_successful_runs(spark, base).collect()) == normal(rows)


def test_history_of_every_switch_combination(spark, data_root, tmp_path):
    """Runs that go back in time, under all four switch combinations."""
    base = os.path.join(data_root, "sf0.001")
    con = duckdb_views(base)
    for name in ("item_commits", "item_revisions", "published_items"):
        con.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")
    for i, (publish, unpublish) in enumerate([("false", "false"), ("true", "false"), ("true", "true"), ("false", "true")]):
        con.execute(f"{'CREATE TABLE made AS' if not i else 'INSERT INTO made'} SELECT * REPLACE ({publish} AS publish_skip, {unpublish} AS unpublish_skip) "
                    f"FROM deploy_config WHERE hash(environment) % 4 = {i}")
    con.execute(f"COPY made TO '{tmp_path}/deploy_config.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * REPLACE (to_timestamp(hash(run_id) % 1000000)::TIMESTAMP AS queued_at, 'succeeded' AS status) FROM deploy_runs) TO '{tmp_path}/deploy_runs.parquet' (FORMAT parquet)")
    rows, releases = literal_replay(str(tmp_path))
    assert normal(deploy_release_history(spark, str(tmp_path)).collect()) == normal(releases)
    assert normal(replay_successful_runs(spark, str(tmp_path)).collect()) == normal(rows)


def test_chosen_versions_get_their_definitions(spark):
    """Redelivered copies add no rows; another event of the item, or of the
    commit, lends no definition; a version without a commit keeps its own."""
    names = "repository_directory string, item_type string, item_key long, committed_at string, commit_id string"
    events = [("d", "Report", 1, "t1", "a", "one"), ("d", "Report", 1, "t1", "a", "one"), ("d", "Report", 1, "t2", "b", "two"),
              ("d", "Report", 2, "t1", "a", "other"), ("d", "Report", 3, "t1", None, "bare")]
    chosen = [("prod", *events[0][:5]), ("test", *events[0][:5]), ("prod", *events[4][:5])]
    found = with_payload(spark.createDataFrame(chosen, f"environment string, {names}"), spark.createDataFrame(events, f"{names}, definition string"), ["definition"])
    rows = [(r.environment, r.item_key, r.commit_id, r.definition) for r in found.collect()]
    assert sorted(rows, key=str) == [("prod", 1, "a", "one"), ("prod", 3, None, "bare"), ("test", 1, "a", "one")]
