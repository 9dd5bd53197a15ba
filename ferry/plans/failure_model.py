"""Which queued transfer requests are likely to fail.

Requests whose last attempt ended are labelled (failed or missing = 1, ok or
already_done = 0) and described by what is known before running them: kind,
endpoint, store scheme, file suffix, path shape, the manifest rule they break
(if any) and their batch size. A logistic regression from Spark ML learns the
failure odds on a hash-chosen training part; the held-out part measures it
(area under the ROC curve). The model then scores every request still pending
or interrupted, so they can be scheduled or reviewed by risk.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.catalog import table
from ferry.functions.paths import path_problem
from ferry.plans.manifest import validate_requests
from ferry.plans.transfers import latest_status
from ferry.session import scratch_dir

CATEGORICAL = ["kind", "endpoint", "scheme", "suffix", "reason"]
NUMERIC = ["src_depth", "dest_depth", "double_slash", "batch_size", "src_len"]


def features(requests: DataFrame) -> DataFrame:
    v = validate_requests(requests)
    batch = v.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_size"))
    src = F.coalesce(F.col("src"), F.lit(""))
    dest = F.coalesce(F.col("dest"), F.lit(""))
    scheme = F.regexp_extract(src, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    suffix = F.lower(F.regexp_extract(src, r"\.([A-Za-z0-9]{1,10})\s*$", 1))
    return v.join(batch, "batch_id").select(
        "request_id", "batch_id", "kind", "endpoint_id",
        F.coalesce(F.col("endpoint_id").cast("string"), F.lit("none")).alias("endpoint"),
        F.when(scheme == "", F.lit("path")).otherwise(scheme).alias("scheme"),
        F.when(suffix == "", F.lit("none")).otherwise(suffix).alias("suffix"),
        F.coalesce("reason", F.lit("valid")).alias("reason"),
        F.coalesce(path_problem("src"), F.when(F.col("src") == F.col("dest"), "same path"), F.lit("valid")).alias("path_rule"),
        F.size(F.split(src, "/")).cast("double").alias("src_depth"),
        F.size(F.split(dest, "/")).cast("double").alias("dest_depth"),
        F.instr(src, "//").cast("boolean").cast("double").alias("double_slash"),
        F.col("batch_size").cast("double").alias("batch_size"),
        F.length(src).cast("double").alias("src_len"),
    )


def labelled(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    status = latest_status(requests, transfer_log).select("request_id", "status")
    return features(requests).join(status, "request_id").withColumn(
        "label",
        F.when(F.col("status").isin("failed", "missing"), 1.0).when(F.col("status").isin("ok", "already_done"), 0.0),
    )


def _pipeline(categorical: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def held_out(df: DataFrame, percent: int = 20):
    """Split by a hash of request_id, so the split does not depend on partitioning."""
    bucket = F.abs(F.xxhash64("request_id")) % 100
    return df.where(bucket >= percent), df.where(bucket < percent)


def train(requests: DataFrame, transfer_log: DataFrame):
    """Fit on the training part; return the model and its held-out area under ROC."""
    rows = labelled(requests, transfer_log)
    known = rows.where(F.col("label").isNotNull())
    fit_part, test_part = held_out(known)
    model = _pipeline().fit(fit_part)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test_part))
    return model, auc, rows


def failure_risk(requests: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Queued requests (pending or interrupted) with their predicted chance of failing."""
    model, auc, rows = train(requests, transfer_log)
    queued = rows.where(F.col("status").isin("pending", "interrupted"))
    scored = model.transform(queued).select(
        "request_id", "batch_id", "kind", "endpoint_id", "status",
        vector_to_array("probability")[1].alias("p_fail"),
    )
    return scored.withColumn("model_auc", F.lit(float(auc)))


# What a request's own row tells when it is submitted; its batch may still grow.
AT_SUBMISSION = (["kind", "endpoint", "scheme", "suffix", "path_rule"], ["src_depth", "dest_depth", "double_slash", "src_len"])


def score_later_requests(requests: DataFrame, transfer_log: DataFrame, cutoff, history: str, version: str = "1") -> DataFrame:
    """``request_id, failed, risk`` of every finished request submitted at or after ``cutoff``.

    The model learns only from requests submitted and attempts logged before, and uses only what a request's
    row tells at its submission. Without anything to learn from, every risk is one half. The area under the ROC curve and the number
    of requests scored are added to the table ``history``, which keeps earlier versions' results.
    """
    spark = requests.sparkSession
    before = labelled(requests.where(F.col("submitted_at") < F.lit(cutoff)), transfer_log.where(F.col("logged_at") < F.lit(cutoff)))
    later = requests.where(F.col("submitted_at") >= F.lit(cutoff))
    folder = scratch_dir(spark, "failure-model")
    before.where("label IS NOT NULL").write.parquet(f"{folder}/learned")
    labelled(later, transfer_log).where("label IS NOT NULL").write.parquet(f"{folder}/later")
    learned, later = spark.read.parquet(f"{folder}/learned"), spark.read.parquet(f"{folder}/later")
    if learned.isEmpty():
        scored = later.withColumn("risk", F.lit(0.5))
    else:
        scored = _pipeline(*AT_SUBMISSION).fit(learned).transform(later).withColumn("risk", vector_to_array("probability")[1])
    scored.select("request_id", (F.col("label") == 1).alias("failed"), "risk", "label").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    both = scored.select("label").distinct().count() == 2
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", numBins=0).evaluate(scored) if both else None
    spark.createDataFrame([(version, auc, scored.count())], "version string, auc double, held_out bigint").withColumn(
        "measured_at", F.current_timestamp()).write.mode("append").parquet(history)
    return scored.select("request_id", "failed", "risk")


def later_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failure risk of all requests since May under a model that knows only what came before."""
    return score_later_requests(
        table(spark, tables, "transfer_requests"), table(spark, tables, "transfer_log"),
        datetime(2026, 5, 1, tzinfo=timezone.utc), f"{scratch_dir(spark, 'failure-model')}/history")


def failure_model_job(spark: SparkSession, tables: str) -> DataFrame:
    return failure_risk(table(spark, tables, "transfer_requests"), table(spark, tables, "transfer_log"))
