"""A corpus pipeline: documents in, token ids out, one written table per stage.

Run all stages with ``run(spark, tables_folder)``. Each stage takes the documents
that the stage before kept, as ``(spark, docs, tables_folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bpe, decontaminate, near_dedup, personal_data, quality_rules
from ferry.session import scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdicts are written before they filter anything: pushed into the plan, the
    filter would repeat most of the measuring.
    """
    judged = f"{scratch_dir(spark, 'quality')}/judged"
    verdicts = quality_rules.apply_quality_rules(docs).select(*docs.columns, F.col("kept").alias("__kept"))
    verdicts.write.parquet(judged)
    return spark.read.parquet(judged).where("__kept").select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontaminate.contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    model = personal_data.learn(personal_data.count_votes(docs))
    masked = personal_data.mask_documents(docs, model)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    coded = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_per_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder and return the last one's table."""
    out = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage={number}")
        docs = spark.read.parquet(f"{out}/stage={number}")
    return docs
