"""The waiting curve against one computed by hand."""

from wharf.plans.runs_jobs import waiting_curve


def test_commits_still_waiting_count_until_last_seen(spark):
    # Ten commits: at 1 hour two go live, at 2 one is last seen waiting, at 3 one
    # goes live and one is last seen, at 8 the last five go live.
    waits = [(1, True)] * 2 + [(2, False), (3, True), (3, False)] + [(8, True)] * 5
    rows = [("a", *w) for w in waits] + [("b", 0, True), ("b", 5, False), ("c", 4, False)]
    found = waiting_curve(spark.createDataFrame(rows, "environment string, hours int, live boolean")).collect()
    expected = {("a", 1, 2, 10, 0.8), ("a", 3, 1, 7, 0.8 * 6 / 7), ("a", 8, 5, 5, 0.0), ("b", 0, 1, 2, 0.5)}
    assert {(*r[:4], round(r[4], 12)) for r in found} == {(*e[:4], round(e[4], 12)) for e in expected}


def test_no_commits(spark):
    assert waiting_curve(spark.createDataFrame([], "environment string, hours int, live boolean")).count() == 0
