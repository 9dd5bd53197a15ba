"""One job per corpus operator: reads its table, applies the operator, returns the result.

Each job takes ``(spark, tables_folder)`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (
    bpe, centroids, decontaminate, mask_lm, near_dedup, personal_data, quality_model, quality_rules, secret_scan, substring_dedup,
    top_k, url_filter,
)
from ferry.session import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined_spans(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules, per document."""
    judged = quality_rules.apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text, per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = bpe.tokenize(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by plain pattern, their fingerprint and all spans."""
    ship_package(spark)
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents, one row per document and item."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return decontaminate.contained_items(docs, items)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by plain pattern, their fingerprint and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = personal_data.learn(personal_data.count_votes(docs))
    found = docs.select("doc_id", F.coalesce(
        personal_data.personal_spans(F.col("text"), model), F.array().cast(personal_data.SPANS)).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )


def near_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates and the kept document of each, per document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed as repeats of earlier documents, and a fingerprint of the rest, per document."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document; a fifth of the ids is held out from training."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = quality_model.train_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def lm_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mask_lm.pseudo_likelihood(docs, *mask_lm.train_model(docs))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address; pages show a document, whose number ends their path and whose label counts."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("shown"), F.col("quality").alias("good"))
    shown = F.regexp_extract(F.coalesce("url", F.lit("")), r"/([0-9]{1,18})(?:\.html)?/?(?:[?#]|$)", 1)
    labelled = pages.withColumn("shown", shown.try_cast("long"))
    return url_filter.judge_pages(labelled.join(labels.dropDuplicates(["shown"]), "shown", "left"))


def centroid_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every 64-component embedding: 16 clusters, three moves of the centroids."""
    vectors = centroids.whole_vectors(_table(spark, folder, "embeddings"), size=64, scale=64)
    return centroids.with_inertia(*centroids.cluster_vectors(vectors, k=16, rounds=3))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings most like each query, the queries being those whose id is divisible by 50."""
    vectors = top_k.usable_vectors(_table(spark, folder, "embeddings"), scale=256)
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
