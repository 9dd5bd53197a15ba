"""Text quality classifier: logistic regression over hashed word n-grams.

The model is trained with the follow-the-regularised-leader update, which keeps
weights of rare features at zero. Scoring is a sparse dot product: the mean weight
of a text's n-grams. Words are cut where letters and symbols meet, so that symbols
glued to words count as words of their own, and letter case matters. Word pairs that
come again within a text count for one shared feature, which shows repetition
whatever the words are.

Training reads a bounded sample of labelled rows (``max_rows``) in one task;
scoring runs over all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.textops import PIECES, U64, slices, split_words
from ferry.session import ship_package

FEATURE_BITS = 18
AGAIN = 0  # the feature of word pairs that come again
MAX_ROWS = 12_000
EPOCHS = 4
SCALE = 30.0  # feature values are shares of a text's n-grams, times this
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.01


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature index of every n-gram of every text, and the number of the text it is in."""
    words = split_words(texts, kinds=PIECES)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs, at = words.windows(2)
    order = np.lexsort((pairs, text[at])) if len(at) else at
    again = order[1:][(pairs[order][1:] == pairs[order][:-1]) & (text[at][order][1:] == text[at][order][:-1])]
    shift = U64(64 - FEATURE_BITS)
    index = np.concatenate([words.hashes >> shift, pairs >> shift, np.full(len(again), AGAIN, dtype=U64)])
    return index.astype(np.int64), np.concatenate([text, text[at], text[at][again]])


def mean_weights(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The model's score of every text as a probability; a text without words gets the bias alone."""
    index, text = text_features(texts)
    count = np.bincount(text, minlength=len(texts))
    total = np.bincount(text, weights=weights[index], minlength=len(texts))
    return 1 / (1 + np.exp(-(weights[-1] + SCALE * total / np.maximum(count, 1))))


def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights (the last one is the bias) from rows of text and label, in the order of their keys."""
    examples = []
    for batch in batches:
        for part in slices(batch, "text"):
            index, text = text_features(part.column("text"))
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(part.num_rows + 1))
            for i, (key, label) in enumerate(zip(part.column("key").to_pylist(), part.column("label").to_pylist())):
                seen, count = np.unique(index[order[bounds[i] : bounds[i + 1]]], return_counts=True)
                value = (SCALE * count / max(count.sum(), 1)).astype(np.float32)
                examples.append((key, label, np.append(seen, 1 << FEATURE_BITS).astype(np.int32), np.append(value, np.float32(1))))
    examples.sort(key=lambda e: e[0])
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(i) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for _, label, i, x in examples:
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA * w
            n[i] += gradient**2
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).tobytes()], pa.binary())], ["weights"])


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or an id aren't used. Without any labelled text all
    weights are zero and every score is one half.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("key"), F.col(label).cast("double").alias("label")).dropDuplicates(["key"])
        .orderBy(F.xxhash64("key"), "key").limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = texts.select(F.xxhash64("key").alias("key"), "text", "label").repartition(1)
    found = rows.mapInArrow(train, "weights binary").first()
    return np.frombuffer(found["weights"]) if found else np.zeros((1 << FEATURE_BITS) + 1)


def quality_score(docs: DataFrame, weights: np.ndarray, text: Column | str = "text") -> Column:
    """Probability of good quality for a text column; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            scores = [mean_weights(shared.value, p.column("text")) for p in parts]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return F.arrow_udf(run, "double")(text)
