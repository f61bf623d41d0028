"""Release folders: round trip, never overwritten, appear whole."""

import os

import pytest

from wharf.sources.release import MARKER, publish_once, read_release, write_release


def test_round_trip_keeps_rows_and_types(spark, tmp_path):
    df = spark.createDataFrame(
        [("ws", "Report", 1, None), ("ws", None, None, 2.5)], "workspace_id string, item_type string, item_key long, amount double"
    )
    out = str(tmp_path / "r1")
    write_release(df, out)
    back = read_release(spark, out, df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert not [p for p in os.listdir(tmp_path) if ".staging-" in p]


def test_existing_release_is_never_overwritten(spark, tmp_path):
    out = str(tmp_path / "r2")
    first = spark.createDataFrame([(1,)], "x int")
    write_release(first, out)
    before = sorted(os.listdir(out))
    with pytest.raises(FileExistsError):
        write_release(spark.createDataFrame([(2,)], "x int"), out)
    assert sorted(os.listdir(out)) == before
    assert [r.x for r in read_release(spark, out).collect()] == [1]


def test_publish_once_reuses_a_complete_release(spark, tmp_path):
    out = str(tmp_path / "r3")
    publish_once(spark.createDataFrame([(1,)], "x int"), out)
    publish_once(spark.createDataFrame([(2,)], "x int"), out)
    assert [r.x for r in read_release(spark, out).collect()] == [1]


def test_half_written_release_is_not_served(spark, tmp_path):
    out = str(tmp_path / "r4")
    publish_once(spark.createDataFrame([(1,), (2,)], "x int").repartition(2), out)
    # A stop halfway through a copying rename: the marker and a file are missing.
    os.remove(os.path.join(out, MARKER))
    os.remove(next(p.path for p in os.scandir(out) if p.name.startswith("part-")))
    with pytest.raises(FileNotFoundError):
        read_release(spark, out)
    whole = publish_once(spark.createDataFrame([(3,)], "x int"), out)
    assert whole != out
    assert publish_once(spark.createDataFrame([(4,)], "x int"), out) == whole
    assert [r.x for r in read_release(spark, whole).collect()] == [3]


def test_command_line_takes_an_environment(spark, data_root, tmp_path):
    from wharf.__main__ import main

    base, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "summary")
    main(["deploy_environment_summary", base, "--environment", "test", "--out", out])
    assert [r.environment for r in spark.read.parquet(out).collect()] == ["test"]
    with pytest.raises(SystemExit):
        main(["deploy_all_environment_summaries", base, "--environment", "test"])


def test_release_job_rerun_yields_same_release(spark, data_root):
    from wharf.compare import spark_rows
    from wharf.plans.deploy_jobs import deploy_environment_release

    base = os.path.join(data_root, "sf0.001")
    assert spark_rows(deploy_environment_release(spark, base)) == spark_rows(deploy_environment_release(spark, base))
