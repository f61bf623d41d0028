"""Streaming jobs resume from saved progress: running a job again over the
same input processes nothing new and returns the same table."""

import os

from pyspark.sql import functions as F

from wharf.compare import spark_rows
from wharf.plans.common import stream_dir
from wharf.streaming import jobs


def test_rerun_is_stable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (jobs.stream_run_status_latest, jobs.stream_hourly_change_counts, jobs.stream_latest_definitions):
        first = spark_rows(job(spark, base))
        second = spark_rows(job(spark, base))
        assert first == second and sum(first.values()) > 0


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path):
    folder = str(tmp_path / "out")
    handle = jobs.batch_writer(folder)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    handle(df, 0)
    handle(df, 0)
    handle(df.limit(1), 1)
    back = jobs.read_batches(spark, folder, df.schema)
    assert sorted((r.x, r.batch) for r in back.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_appended_files_are_processed_alone(spark, data_root, tmp_path):
    """Tables are folders here; files that arrive between two runs are read
    from saved progress, and the results equal those over the whole table."""
    base = os.path.join(data_root, "sf0.001")
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("item_commits", "deploy_runs")}
    for name, column in (("item_commits", "commit_id"), ("deploy_runs", "run_id")):
        tables[name].where(f"xxhash64({column}) % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    every = (jobs.stream_run_status_latest, jobs.stream_hourly_change_counts, jobs.stream_latest_definitions, jobs.stream_commit_run_matches)
    half = [spark_rows(job(spark, str(tmp_path))) for job in every]
    for name, column in (("item_commits", "commit_id"), ("deploy_runs", "run_id")):
        tables[name].where(f"xxhash64({column}) % 2 != 0").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    for job, before in zip(every, half):
        after = spark_rows(job(spark, str(tmp_path)))
        assert sum(before.values()) > 0 and after != before
        assert after == spark_rows(job(spark, base))
    out = stream_dir(spark, f"stream_hourly_change_counts_{jobs.LATENESS_HOURS}", str(tmp_path), 2)
    stored = spark.read.parquet(f"{out}/events")
    assert {r.batch for r in stored.select("batch").distinct().collect()} == {0, 1}
    late = tables["item_commits"].where("received_at > date_trunc('hour', committed_at) + interval 3 hours").distinct().count()
    assert spark.read.parquet(f"{out}/dropped/through_batch_1").groupBy().sum("dropped").first()[0] == late


def test_new_snapshot_is_deployed_by_later_runs_only(spark, data_root, tmp_path):
    """Between two starts the snapshot changes; old runs are not repeated, and
    deploys go on from the states that earlier ones left."""
    base = os.path.join(data_root, "sf0.001")
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("deploy_config", "repo_items", "published_items", "deploy_runs")}
    for name, df in tables.items():
        if name != "deploy_runs":
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    runs = tables["deploy_runs"].where("status = 'succeeded'").coalesce(1)
    runs.where("environment != 't000001-test'").write.parquet(f"{tmp_path}/deploy_runs.parquet")
    first = spark_rows(jobs.deploy_on_run_stream(spark, str(tmp_path)))
    assert first == spark_rows(jobs.deploy_on_run_stream(spark, base).where("environment != 't000001-test'"))

    renamed = tables["repo_items"].withColumn("display_name", F.lit("renamed"))
    renamed.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/repo_items.parquet")
    assert spark_rows(jobs.deploy_on_run_stream(spark, str(tmp_path))) == first

    runs.where("environment in ('t000001-test', 't000001-prod')").write.mode("append").parquet(f"{tmp_path}/deploy_runs.parquet")
    after = jobs.deploy_on_run_stream(spark, str(tmp_path))
    assert spark_rows(after.where("environment not in ('t000001-test', 't000001-prod')")) == {r: n for r, n in first.items() if r[0] != "t000001-prod"}
    again = {r.environment for r in after.where("display_name = 'renamed'").select("environment").distinct().collect()}
    assert again == {"t000001-test", "t000001-prod"}
    assert after.where("environment = 't000001-prod'").count() == sum(n for r, n in first.items() if r[0] == "t000001-prod")


def test_each_environment_is_written_to_one_file(spark, data_root, tmp_path):
    """However many tasks hold rows of an environment, its release is one file."""
    base = os.path.join(data_root, "sf0.001")
    for name in ("deploy_config", "repo_items", "published_items", "deploy_runs"):
        spark.read.parquet(f"{base}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    many_tasks = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(many_tasks)
    spark.conf.set(many_tasks, "1b")
    try:
        deployed = jobs.deploy_on_run_stream(spark, str(tmp_path)).select("environment").distinct().count()
    finally:
        spark.conf.set(many_tasks, before)
    out = stream_dir(spark, "deploy_on_run_stream", str(tmp_path), 1)
    assert deployed > 1 and len(spark.read.parquet(f"{out}/releases").inputFiles()) == deployed
