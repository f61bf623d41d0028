"""Deploy operators on a hand-sized case, under all four switch modes, plus
edge cases and the algebraic properties a deploy must have."""

import pytest
from pyspark.sql import functions as F

from wharf.operators import deploy as D
from wharf.operators.settings import DeployError, Settings

TYPES = ["Report", "SemanticModel"]
SOURCE = [
    ("Report", 1, 10.0, 2),  # new
    ("Report", 2, None, 2),  # null must overwrite 20
    ("SemanticModel", 2, 30.0, 2),  # same key, other type
    ("Other", 4, 40.0, 2),  # out of scope
    ("report", 5, 50.0, 2),  # wrong case: out of scope
    (None, 6, 60.0, 2),  # null type: out of scope
]
TARGET = [
    ("ws-prod", "Report", 2, 20.0, 1),
    ("ws-prod", "Report", 3, 30.0, 1),  # gone from the source
    ("ws-prod", "Other", 4, 4.0, 1),  # must not change
    ("ws-prod", None, 7, 70.0, 1),  # must survive unpublish
    ("ws-dev", "Report", 1, 1.0, 1),  # other workspace
]
SRC_SCHEMA = "item_type string, item_key long, amount double, revision int"
TGT_SCHEMA = "workspace_id string, " + SRC_SCHEMA

MODES = {
    "upsert": (False, True),
    "mirror": (False, False),
    "prune": (True, False),
    "hold": (True, True),
}
EXPECTED = {
    "upsert": (["Report/1@2", "Report/2@2", "SemanticModel/2@2", "Report/3@1", "Other/4@1", "None/7@1"], (2, 1, 0, 0, 1), "applied"),
    "mirror": (["Report/1@2", "Report/2@2", "SemanticModel/2@2", "Other/4@1", "None/7@1"], (2, 1, 0, 1, 0), "applied"),
    "prune": (["Report/2@1", "Other/4@1", "None/7@1"], (0, 0, 3, 1, 0), "applied"),
    "hold": (["Report/2@1", "Report/3@1", "Other/4@1", "None/7@1"], (0, 0, 3, 0, 1), "noop"),
}


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame(SOURCE, SRC_SCHEMA)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame(TARGET, TGT_SCHEMA)


def labels(df):
    return sorted(f"{r.item_type}/{r.item_key}@{r.revision}" for r in df.collect())


def outside_rows(df):
    return sorted(map(tuple, df.where(~D.in_scope(TYPES)).collect()), key=repr)


def run_mode(source, current, mode, types=TYPES):
    ps, us = MODES[mode]
    merged = D.merge_for_deploy(source, current, ["item_key"], types, publish=not ps, unpublish=not us)
    state = D.state_from_merge(merged, current.columns)
    summary = D.summarize(D.responses_from_merge(merged)).collect()[0]
    return state, summary


@pytest.mark.parametrize("mode", list(MODES))
def test_modes_match_expected(source, target, mode):
    current = D.select_workspace(target, "ws-prod")
    state, summary = run_mode(source, current, mode)
    rows, counts, status = EXPECTED[mode]
    assert labels(state) == sorted(rows)
    assert (summary.created, summary.replaced, summary.skipped, summary.removed, summary.retained) == counts
    assert summary.status == status
    assert summary.message == f"{counts[0]} created, {counts[1]} replaced, {counts[3]} removed"


def test_null_payload_overwrites(source, target):
    current = D.select_workspace(target, "ws-prod")
    state = D.publish(source, current, ["item_key"], TYPES)
    row = state.where("item_type = 'Report' AND item_key = 2").collect()
    assert len(row) == 1 and row[0].amount is None and row[0].revision == 2


def test_phases_compose_and_commute(source, target):
    current = D.select_workspace(target, "ws-prod")
    a = D.unpublish(source, D.publish(source, current, ["item_key"], TYPES), ["item_key"], TYPES, skip=False)
    b = D.publish(source, D.unpublish(source, current, ["item_key"], TYPES, skip=False), ["item_key"], TYPES)
    mirror, _ = run_mode(source, current, "mirror")
    assert labels(a) == labels(b) == labels(mirror)


@pytest.mark.parametrize("mode", list(MODES))
def test_deploying_twice_equals_once(source, target, mode):
    current = D.select_workspace(target, "ws-prod")
    once, _ = run_mode(source, current, mode)
    twice, _ = run_mode(source, once, mode)
    assert labels(once) == labels(twice)


@pytest.mark.parametrize("mode", list(MODES))
def test_out_of_scope_rows_never_change(source, target, mode):
    current = D.select_workspace(target, "ws-prod")
    state, _ = run_mode(source, current, mode)
    assert outside_rows(state) == outside_rows(current)


@pytest.mark.parametrize("mode", list(MODES))
def test_row_count_law(source, target, mode):
    current = D.select_workspace(target, "ws-prod")
    state, s = run_mode(source, current, mode)
    assert state.count() == current.count() + s.created - s.removed


def test_empty_scope_is_noop(source, target):
    current = D.select_workspace(target, "ws-prod")
    state, summary = run_mode(source, current, "mirror", types=[])
    assert labels(state) == labels(current)
    assert summary.status == "noop" and summary.created == summary.removed == 0


def test_empty_source_mirror_keeps_only_out_of_scope(spark, target):
    empty = spark.createDataFrame([], SRC_SCHEMA)
    state, _ = run_mode(empty, D.select_workspace(target, "ws-prod"), "mirror")
    assert labels(state) == ["None/7@1", "Other/4@1"]


def test_empty_target_upsert_creates_in_scope(spark, source):
    empty = spark.createDataFrame([], SRC_SCHEMA)
    merged = D.merge_for_deploy(source, empty, ["item_key"], TYPES, publish=True, unpublish=False)
    actions = sorted((r.item_type, r.item_key, r.action) for r in D.responses_from_merge(merged).collect())
    assert actions == [("Report", 1, "created"), ("Report", 2, "created"), ("SemanticModel", 2, "created")]


def test_empty_responses_summarize_to_noop(spark):
    empty = spark.createDataFrame([], "item_type string, item_key long, action string")
    row = D.summarize(empty).collect()
    assert len(row) == 1 and row[0].status == "noop" and row[0].message == "0 created, 0 replaced, 0 removed"


CONFIG = {
    "core": {
        "workspace_id": {"prod": "ws-prod"},
        "repository_directory": {"prod": "unused"},
        "item_types_in_scope": {"prod": TYPES},
    },
    "publish": {"skip": {"prod": False}},
    "unpublish": {"skip": {"prod": True}},
}


def test_deploy_with_config(spark, source, target):
    state, responses, summary = D.deploy(spark, CONFIG, "prod", target, source=source)
    assert labels(state) == sorted(EXPECTED["upsert"][0])
    assert {r.workspace_id for r in state.collect()} == {"ws-prod"}
    assert summary.collect()[0].status == "applied"


def test_unknown_environment_raises(spark, source, target):
    with pytest.raises(DeployError):
        D.deploy(spark, CONFIG, "staging", target, source=source)


def test_missing_setting_raises(spark, source, target):
    broken = {**CONFIG, "core": {**CONFIG["core"], "workspace_id": {}}}
    with pytest.raises(DeployError):
        D.deploy(spark, broken, "prod", target, source=source)


def test_missing_switches_take_shipped_defaults():
    s = Settings.from_config({"core": CONFIG["core"]}, "prod")
    assert (s.publish_skip, s.unpublish_skip, s.mode) == (False, True, "upsert")


@pytest.mark.parametrize(
    "row",
    [("Report", 1, 1.0, 2), ("Report", None, 1.0, 2)],
    ids=["repeated identity", "null key"],
)
def test_bad_in_scope_source_rows_raise(spark, source, target, row):
    bad = source.unionByName(spark.createDataFrame([row], SRC_SCHEMA))
    with pytest.raises(ValueError):
        D.deploy(spark, CONFIG, "prod", target, source=bad)


def test_bad_out_of_scope_rows_are_allowed(spark, source, target):
    extra = source.unionByName(spark.createDataFrame([("Other", 4, 1.0, 2), ("Other", None, 1.0, 2)], SRC_SCHEMA))
    D.deploy(spark, CONFIG, "prod", target, source=extra)


def test_column_mismatch_raises(spark, source, target):
    with pytest.raises(ValueError):
        D.deploy(spark, CONFIG, "prod", target, source=source.withColumn("revision", F.col("revision").cast("long")))


def test_missing_source_path_raises(spark, target, tmp_path):
    config = {**CONFIG, "core": {**CONFIG["core"], "repository_directory": {"prod": str(tmp_path / "absent")}}}
    with pytest.raises(Exception):
        D.deploy(spark, config, "prod", target)


def test_source_read_from_directory(spark, source, target, tmp_path):
    folder = str(tmp_path / "snapshot")
    source.write.parquet(folder)
    config = {**CONFIG, "core": {**CONFIG["core"], "repository_directory": {"prod": folder}}}
    state, _, _ = D.deploy(spark, config, "prod", target)
    assert labels(state) == sorted(EXPECTED["upsert"][0])


@pytest.mark.parametrize("change", ["renamed", "missing", "retyped"])
def test_deploy_notices_changed_columns_of_a_source_path(spark, source, target, tmp_path, change):
    altered = {
        "renamed": source.withColumnRenamed("amount", "amounts"),
        "missing": source.drop("amount"),
        "retyped": source.withColumn("amount", F.col("amount").cast("string")),
    }[change]
    altered.write.parquet(str(tmp_path / "source"))
    config = {
        "core": {
            "workspace_id": {"prod": "ws-prod"},
            "repository_directory": {"prod": str(tmp_path / "source")},
            "item_types_in_scope": {"prod": TYPES},
        }
    }
    with pytest.raises(ValueError, match="differ from target columns"):
        D.deploy(spark, config, "prod", target)
