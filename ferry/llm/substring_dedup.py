"""Passages repeated across documents, found level by level and removed.

A window is a run of consecutive words. A window of full length can only repeat
where its halves do, so half-length windows are searched first and only those that
occur in several documents are extended to twice their length. At the half level
one window stands for all full windows around it: the one with the smallest hash.
Equal passages choose equal windows, so the search is complete although only about
one position in fourteen is sent through the shuffle.

A full window counts as repeated when it also starts in a document with a smaller
id; the words that such windows cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.textops import U64, Words, slices, split_words
from ferry.session import scratch_dir, ship_package

WINDOW = 50


def smallest_around(hashes: np.ndarray, count: int) -> np.ndarray:
    """Minimum of every ``count`` consecutive values."""
    width = 1
    while width * 2 <= count:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = count - width
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def full_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every full window: its first word's index, its text's index and its smallest half window."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(U64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    half = size // 2
    smallest = smallest_around(words.windows_anywhere(half), size - half + 1)
    at = np.flatnonzero(text[:count] == text[size - 1 :])
    return at, text[at], smallest[at]


def half_windows(size: int):
    """Chosen half windows of every document, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, text, smallest = full_windows(split_words(part.column("text")), size)
                fresh = np.append(True, (text[1:] != text[:-1]) | (smallest[1:] != smallest[:-1]))[: len(text)]
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text[fresh]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(smallest[fresh].view(np.int64)), pa.array(ids, pa.int64())], ["half", "doc_id"])

    return run


def extended_windows(size: int):
    """Full windows of every document whose chosen half window is repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                at, text, smallest = full_windows(words, size)
                halves = part.column("halves")
                owner = np.repeat(np.arange(part.num_rows), halves.value_lengths().to_numpy())
                known = np.unique(halves.flatten().to_numpy().view(U64) ^ (owner.astype(U64) << U64(40)))
                keep = np.isin(smallest ^ (text.astype(U64) << U64(40)), known)
                at, text = at[keep], text[keep]
                ids = part.column("doc_id").to_numpy()[text]
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.windows_anywhere(size)[at].view(np.int64)), pa.array(ids, pa.int64()),
                    pa.array((at - words.first[text]).astype(np.int32)),
                ], ["window", "doc_id", "start"])

    return run


def without_repeats(size: int):
    """Texts without the words covered by repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(starts.values.to_numpy())
                    change[starts] += 1
                    change[starts + size] -= 1
                    words = [w for w, c in zip(words, np.cumsum(change[:-1]).tolist()) if not c]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (words joined by one space) of every document.

    ``size`` is the even number of words that make a passage. Null and empty
    texts have no words. Rows that repeat an id are compared with smaller ids
    only, never with each other; rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "substring-dedup")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")

    source.mapInArrow(half_windows(size), "half long, doc_id long").write.parquet(f"{folder}/halves")
    halves = spark.read.parquet(f"{folder}/halves")
    shared = halves.groupBy("half").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x != y")
    repeated = halves.join(shared.select("half"), "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))

    source.join(repeated, "doc_id").mapInArrow(
        extended_windows(size), "window long, doc_id long, start int").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = windows.join(first.where("first != last"), "window").where("doc_id > first")
    starts = later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return source.join(starts, "doc_id", "left").mapInArrow(
        without_repeats(size), "doc_id long, n_words long, n_removed long, kept_text string")
