"""Exact top-k search by inner product, with multi-resolution segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its
deviation. By the Cauchy-Schwarz inequality, two segments of length L have at least
the squared distance L * ((mean difference)^2 + (deviation difference)^2), which
bounds their inner product from above. One segment per vector gives a coarse bound,
more and shorter segments a finer one. A candidate goes on to the next resolution, and in
the end to the exact product, only while its bound reaches the k-th best score
known, so no result is lost.

Queries are searched in blocks of bounded size. Each block goes to every task once and
meets all candidates there; tasks give their best few per query, which are ranked at
the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import scratch_dir, ship_package

SEGMENTS = (1, 4, 16)  # coarse to fine
BLOCK = 16_384  # queries that a task holds at once
SLICE = 1_024  # queries, and candidates, that are compared at once
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
FOUND_SQL = "query_id long, vec_id long, score long"


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that inner products of features bound those of ``x``."""
    parts = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        length = part.shape[1]
        mean = part.mean(axis=1)
        deviation = np.sqrt(np.maximum((part * part).mean(axis=1) - mean * mean, 0))
        parts += [mean * length**0.5, deviation * length**0.5]
    return np.stack(parts, axis=1)


class QueryBlock:
    """Queries of one length, their features at every resolution, the scores to reach and the best rows found."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.features = [segment_features(x, s) for s in SEGMENTS]
        self.least = np.full(len(ids), -np.inf)
        self.found = np.empty((0, 3), dtype=np.int64)  # position of the query, negative score, candidate's id

    def unsearched(self) -> QueryBlock:
        """The same queries with nothing found yet: workers keep broadcast objects from task to task."""
        new = copy(self)
        new.least, new.found = self.least.copy(), self.found[:0]
        return new

    def learn_thresholds(self) -> None:
        """Start from the k-th best score among the block's own queries."""
        if len(self.ids) <= self.k:
            return
        for at in range(0, len(self.ids), SLICE):
            scores = self.x[at : at + SLICE] @ self.x.T
            scores[self.ids[at : at + SLICE, None] == self.ids] = -np.inf
            self.least[at : at + SLICE] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def search(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Take in the candidates that may be among the best of a query."""
        features = [segment_features(x, s) for s in SEGMENTS]
        for at in range(0, len(self.ids), SLICE):
            queries, rows = np.arange(at, min(at + SLICE, len(self.ids))), np.arange(len(ids))
            for mine, theirs in zip(self.features, features):
                bound = mine[queries] @ theirs[rows].T
                near = bound + 1e-6 * (1 + np.abs(bound)) >= self.least[queries, None]
                queries, rows = queries[near.any(axis=1)], rows[near.any(axis=0)]
            scores = self.x[queries] @ x[rows].T
            q, c = np.nonzero((scores >= self.least[queries, None]) & (self.ids[queries, None] != ids[rows]))
            hits = np.stack([queries[q], -scores[q, c].astype(np.int64), ids[rows][c]], axis=1)
            self.found = np.concatenate([self.found, hits])
            if len(self.found) > 4 * self.k * len(self.ids):
                self.keep_best()

    def keep_best(self) -> None:
        """Drop all but the best ``k`` rows of every query and raise the scores to reach."""
        query, score, vec_id = self.found.T
        rows = self.found[np.lexsort((vec_id, score, query))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], -last[:, 1])
        self.found = rows[place < self.k]


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, one pair of arrays per vector length."""
    ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
    x = batch.column("x")
    sizes = np.diff(x.offsets.to_numpy())
    flat = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.append(0, np.cumsum(sizes))[:-1]
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(size)]


def blocks_of(queries: pa.Table, k: int) -> dict[int, QueryBlock]:
    found = {}
    for ids, x in matrices(queries.combine_chunks().to_batches()[0]) if queries.num_rows else ():
        found[x.shape[1]] = QueryBlock(ids, x, k)
        found[x.shape[1]].learn_thresholds()
    return found


def usable_vectors(vectors: DataFrame, scale: int, vec_id: str = "vec_id", values: str = "embedding") -> DataFrame:
    """(vec_id, x): floor(scale * component) of every vector without null, NaN or infinite components."""
    finite = F.forall(values, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(vec_id).isNotNull() & (F.size(values) > 0) & finite)
    return usable.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(values, lambda v: F.floor(F.lit(scale) * v.cast("double"))).alias("x"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates with the highest inner product.

    Both tables hold (vec_id, x) with integer components. A query's own id is no
    candidate, ties go to the smaller id, and only vectors of equal length are
    compared. Ids must be unique. A query without candidates has no rows.
    Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "top-k")
    vectors.write.parquet(f"{folder}/vectors")
    queries.write.parquet(f"{folder}/queries")
    vectors, queries = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    blocks = max(-(-queries.count() // BLOCK), 1)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    for number in range(blocks):
        block = spark.sparkContext.broadcast(blocks_of(queries.where(part == number).toArrow(), k))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {length: group.unsearched() for length, group in block.value.items()}
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    for ids, x in matrices(batch.slice(at, SLICE)):
                        if x.shape[1] in found:
                            found[x.shape[1]].search(ids, x)
            for group in found.values():
                group.keep_best()
                query, score, vec_id = group.found.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.ids[query]), pa.array(vec_id), pa.array(-score)], schema=FOUND)

        vectors.mapInArrow(search, FOUND_SQL).write.parquet(f"{folder}/found/block={number}")
        block.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(FOUND_SQL).parquet(*[f"{folder}/found/block={number}" for number in range(blocks)])
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
