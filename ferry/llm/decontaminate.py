"""Benchmark items found inside documents, in built-in SQL functions only.

A document contains an item when it holds at least ``threshold`` of the item's
distinct five-word shingles. Items are short and documents may be long, so a
sketch of the whole document would hide them. Instead every item is searched by
the smallest hashes of its own shingles (its bottom-k MinHash sketch), with the
sketch sized by the item: a document may lack at most ``n - need`` of an item's n
shingles, so among the ``n - need + 1`` smallest one is always present. The search
loses no item, and only documents that share such a hash are compared in full.

Items of fewer than five words make one shingle of their own length, and documents are searched by
windows of each length that occurs, so a short item is found inside a longer text too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.quality_rules import let, words_of
from ferry.plans.common import bounded_broadcast

SHINGLE = 5
THRESHOLD = 0.75


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, letter case ignored."""
    return F.transform(words_of(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))


def windows(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; none in a shorter text."""
    return F.when(F.size(words) < length, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])))


def item_hashes(text: Column) -> Column:
    """Shingles of an item: five words each, or all its words if it has fewer."""

    def shingles(words: Column) -> Column:
        found = windows(words, SHINGLE)
        for length in range(1, SHINGLE):
            found = F.when(F.size(words) == length, windows(words, length)).otherwise(found)
        return found

    return let(word_hashes(text), shingles)


def item_shingles(items: DataFrame, item_id: str, text: str, threshold: float) -> DataFrame:
    """One row per item and distinct shingle: size, matches needed, and whether the search uses the shingle."""
    sized = items.select(F.col(item_id).alias("item_id"), F.sort_array(F.array_distinct(item_hashes(F.col(text)))).alias("hashes"))
    sized = sized.dropDuplicates().withColumn("n", F.size("hashes")).where("n > 0")
    need = F.ceil(F.col("n") * F.lit(threshold)).cast("int")
    return sized.withColumn("need", need).select(
        "item_id", "n", "need", F.posexplode("hashes").alias("rank", "hash")
    ).withColumn("searched", F.col("rank") <= F.col("n") - F.col("need"))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of document and contained item, with the share of the item's shingles found.

    Returns doc_id, item_id, n_shingles (of the item), n_found and containment.
    Null and empty texts contain nothing and are contained in nothing. Items that
    repeat an id with another text count as items of their own; rows that repeat
    a document id count as one document.
    """
    wanted = item_shingles(items, item_id, item_text, threshold)
    size = F.least(F.size(word_hashes(F.col(item_text))), F.lit(SHINGLE))
    lengths = sorted(r.size for r in items.select(size.alias("size")).distinct().where("size > 0").collect()) or [SHINGLE]
    runs = let(word_hashes(F.col(text)), lambda words: F.concat(*[windows(words, length) for length in lengths]))
    hashes = docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("hash"))
    # Shingles of any item, with the items' details packed per hash: one probe per document shingle.
    by_hash = wanted.groupBy("hash").agg(F.max("searched").alias("searched"))
    hits = hashes.join(bounded_broadcast(by_hash), "hash").groupBy("doc_id").agg(
        F.collect_set("hash").alias("found"), F.max("searched").alias("searched")
    ).where("searched")
    matches = hits.select("doc_id", F.explode("found").alias("hash")).join(bounded_broadcast(wanted), "hash")
    counted = matches.groupBy("doc_id", "item_id", "n", "need").agg(
        F.count("*").alias("n_found"), F.max("searched").alias("searched")
    )
    return counted.where(F.col("searched") & (F.col("n_found") >= F.col("need"))).select(
        "doc_id", "item_id", F.col("n").cast("long").alias("n_shingles"), "n_found",
        (F.col("n_found") / F.col("n")).alias("containment"),
    )
