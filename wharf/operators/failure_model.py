"""A failure model for deploy runs, using only what is known at queue time.

Features: environment, build agent, trigger, branch class (main or not),
whether a commit is named, and the UTC hour and weekday of queueing, all
one-hot encoded; environments and agents are hashed into a fixed number of
buckets first, so the model does not widen with them.  A regularised logistic regression (Spark MLlib) learns the
failure probability.  Categories unseen in training fall into an extra
bucket instead of failing the scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets for names whose number grows with the data.
NAME_BUCKETS = 1024

CATEGORICAL = ["environment", "agent", "trigger", "branch_class", "has_commit", "hour", "weekday"]


def _name_bucket(name: str):
    return F.pmod(F.xxhash64(name), F.lit(NAME_BUCKETS)).cast("string").alias(name)


def queue_time_features(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        _name_bucket("environment"),
        _name_bucket("agent"),
        "trigger",
        F.when(F.col("branch") == "main", "main").otherwise("other").alias("branch_class"),
        F.col("commit_id").isNotNull().cast("string").alias("has_commit"),
        F.hour("queued_at").cast("string").alias("hour"),
        F.weekday("queued_at").cast("string").alias("weekday"),
        (F.col("status") == "failed").cast("double").alias("label"),
    )


def failure_pipeline(reg: float = 0.2) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit on ``train`` runs and return run_id, p_failed for ``score`` runs."""
    fitted = failure_pipeline().fit(queue_time_features(train))
    scored = fitted.transform(queue_time_features(score))
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_failed"))
