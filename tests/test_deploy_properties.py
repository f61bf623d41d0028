"""Deploy semantics on generated inputs, against a small Python model."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wharf.operators import deploy as D

TYPES = ["Report", "SemanticModel"]
ALL_TYPES = ["Report", "SemanticModel", "Other", "report", None]
SCHEMA = "item_type string, item_key long, payload string"


def model(source, current, publish, unpublish):
    """Reference semantics: identity (type, key); scope = exact listed type."""
    src = {(t, k): p for t, k, p in source if t in TYPES}
    state = []
    for t, k, p in current:
        ident = (t, k)
        if t in TYPES and ident in src and publish:
            continue
        if t in TYPES and ident not in src and unpublish:
            continue
        state.append((t, k, p))
    if publish:
        state.extend((t, k, p) for (t, k), p in src.items())
    return sorted(state, key=repr)


def rows():
    return st.lists(
        st.tuples(st.sampled_from(ALL_TYPES), st.integers(0, 8), st.sampled_from(["a", "b", None])),
        max_size=12,
    ).map(lambda rs: unique_in_scope(rs))


def unique_in_scope(rs):
    seen, out = set(), []
    for t, k, p in rs:
        if t in TYPES:
            if (t, k) in seen:
                continue
            seen.add((t, k))
        out.append((t, k, p))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=rows(), current=rows(), publish=st.booleans(), unpublish=st.booleans())
def test_merge_matches_model(spark, source, current, publish, unpublish):
    s = spark.createDataFrame(source, SCHEMA)
    c = spark.createDataFrame(current, SCHEMA)
    merged = D.merge_for_deploy(s, c, ["item_key"], TYPES, publish=publish, unpublish=unpublish)
    got = sorted(map(tuple, D.state_from_merge(merged, c.columns).collect()), key=repr)
    assert got == model(source, current, publish, unpublish)
    again = D.merge_for_deploy(s, spark.createDataFrame(got, SCHEMA), ["item_key"], TYPES, publish=publish, unpublish=unpublish)
    assert sorted(map(tuple, D.state_from_merge(again, c.columns).collect()), key=repr) == got
    actions = [r.action for r in D.responses_from_merge(merged).collect()]
    created = actions.count("created")
    removed = actions.count("removed")
    assert len(got) == len(current) + created - removed
