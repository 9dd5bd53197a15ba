"""Groups of near-duplicate documents: MinHash bands, odd sketches and exact confirmation.

Documents are sets of five-word shingles; two are linked when their Jaccard
similarity reaches the threshold, and a group is everything reachable by links.

1. Every document gets MinHash values in bands, and an odd sketch: one sample per
   hash range, folded into a bitmap that holds only the parity of each bit. The
   number of differing bits of two bitmaps tells how many samples differ, most
   precisely where similarities are high.
2. Documents with equal sets become one class. Only its smallest id is compared.
3. In each band bucket every document is compared with the bucket's most central
   one, on the full sets. This joins large groups without forming their pairs.
4. In buckets that still hold several groups, the documents outside the central
   one's group seek partners in other groups, block by block. The odd sketches rule out pairs
   that can't reach the threshold. The first turn compares each document with its most similar
   partners only, which joins most groups; the last turn compares all pairs between groups that are
   still apart, so that no link is lost. Partners travel as lists and each full set goes to few
   places, so rows and bytes don't grow with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.textops import U64, mix, shingle_sets, slices
from ferry.operators.components import connected_components
from ferry.plans.common import bounded_broadcast
from ferry.session import scratch_dir, ship_package

THRESHOLD_PERCENT = 75
BANDS, ROWS = 32, 4  # misses a pair at 75 % similarity once in 200,000
SAMPLE_BITS = 12  # 4,096 samples, one per range of hash values
SKETCH_BITS = 4096
SIGMAS = 4.0  # how far an estimate may lie below the threshold and still be checked
BLOCK = 512
LIMITS = (2, None)  # partners per document, bucket and block that each turn compares; the last turn has no limit
PLACE_BYTES = 32 << 20  # full sets that one task holds at once
BROADCAST_IDS = 1_000_000
_rng = np.random.Generator(np.random.PCG64(7))
FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BAND_SALTS = _rng.integers(1, 2**63, BANDS, dtype=U64)

SKETCHES = "doc_id long, n_shingles long, set_id binary, bands array<long>, n_samples int, sketch binary"
SKETCH_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())),
    ("n_samples", pa.int32()), ("sketch", pa.binary()),
])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
PARTNERS = pa.schema([("place", pa.int32()), ("doc", pa.int64()), ("partners", pa.list_(pa.int64()))])
PARTNERS_SQL = "place int, doc long, partners array<long>"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    least = np.full(len(FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at : at + (1 << 14)].astype(np.uint32)
        np.minimum(least, (FACTORS[:, None] * part).min(axis=1), out=least)
    return least


def odd_sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """Number of samples (the smallest hash of each range) and the parity bitmap of them."""
    ranges = shingles >> U64(64 - SAMPLE_BITS)
    samples = shingles[np.append(True, ranges[1:] != ranges[:-1])]
    bits = (mix(samples) >> U64(64 - int(math.log2(SKETCH_BITS)))).astype(np.int64)
    return len(samples), np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1).tobytes()


def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, sets, least, samples = [], [], [], []
            for x in shingle_sets(part.column("text")):
                sizes.append(len(x))
                if len(x):
                    sets.append(x.sum().tobytes() + mix(x * x + x).sum().tobytes())
                    least.append(min_hashes(x))
                    samples.append(odd_sketch(x))
                else:
                    sets.append(None)
                    samples.append((0, None))
            filled = np.array(sizes) > 0
            values = np.array(least, dtype=U64).reshape(-1, BANDS, ROWS)
            keys = BAND_SALTS + np.zeros((len(values), 1), dtype=U64)
            for i in range(ROWS):
                keys = mix(keys ^ values[:, :, i])
            ends = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                pa.array([s[0] for s in samples], pa.int32()), pa.array([s[1] for s in samples], pa.binary()),
            ], schema=SKETCH_SCHEMA)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [x.tobytes() for x in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets reach the threshold."""
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= THRESHOLD_PERCENT * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def may_reach_threshold(differing: np.ndarray, sizes: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Whether pairs may be linked, from their differing sketch bits and the sums of their sizes and samples."""
    t = THRESHOLD_PERCENT / 100
    free = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
    equal = (samples + SKETCH_BITS / 2 * np.log(free)) / 2
    ranges = 1 << SAMPLE_BITS
    union = sizes / (1 + t)
    filled = ranges * (1 - (1 - 1 / ranges) ** union)
    unequal = 2 * (1 - t) * filled
    # Small sets are sampled nearly whole, which leaves little to chance.
    noise = t * (1 - t) * filled * (1 - filled / np.maximum(union, filled + 1)) + (SKETCH_BITS / 4 * np.expm1(4 * unequal / SKETCH_BITS) - unequal) / 4
    return equal >= t * filled - SIGMAS * np.sqrt(noise) - 1


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from a sorted partition; only one run is held at a time.

    With ``most``, a longer run comes in several tables of about that many rows.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *change.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            for at in range(start, end, most or end - start):
                if most and sum(b.num_rows for b in held) >= most:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(at, min(most or end - at, end - at)))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def possible_partners(limit: int | None, places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task body: for every seeking document, the members of its bucket's block that the sketches don't rule out.

    Only members of other groups count, at most ``limit`` of them, the most similar first. Without a
    limit, a pair that shares several buckets is given in the first of them only. Partners are dealt over
    ``places``, each of which compares the full sets of its documents: a row holds one document
    for one place, with the partners to compare it with there, if it seeks any.

    A block's members come before the documents that seek partners among them. Very many may seek, so
    only ``BLOCK`` or so of these are held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, members = None, [], None
        for rows in groups(batches, ["key", "block", "seeking"], BLOCK):
            block = rows.column("key")[0].as_py(), rows.column("block")[0].as_py()
            if block != here:
                here, parts, members = block, [], None
            if not rows.column("seeking")[0].as_py():
                parts.append(rows)
                continue
            if not parts:
                continue
            members = members or Compared(pa.concat_tables(parts), places)
            found = partners_among(members, Compared(rows, places), here[0], limit)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), PARTNERS.types)], schema=PARTNERS)

    return run


class Compared:
    """Documents of a bucket as arrays, without its central one, which has been compared already."""

    def __init__(self, rows: pa.Table, places: int):
        self.ids, self.group, centre, self.size, self.samples = (
            rows.column(c).to_numpy() for c in ("doc", "component", "centre", "n_shingles", "n_samples"))
        self.sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), U64).reshape(len(self.ids), -1)
        self.bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(self.ids), BANDS)
        self.place = (mix(self.ids.view(U64)) % U64(places)).astype(np.int32)
        self.open = np.flatnonzero(self.ids != centre)


def partners_among(members: Compared, seekers: Compared, key: int, limit: int | None) -> list[tuple]:
    """Rows of ``possible_partners`` for some seeking documents and all members of a block."""
    found, wanted = [], np.zeros(len(members.ids), dtype=bool)
    for i, doc in enumerate(seekers.ids.tolist()):
        with_ = members.open[members.group[members.open] != seekers.group[i]]
        size = members.size[with_]
        with_ = with_[100 * np.minimum(size, seekers.size[i]) >= THRESHOLD_PERCENT * np.maximum(size, seekers.size[i])]
        differing = np.bitwise_count(members.sketch[with_] ^ seekers.sketch[i]).sum(axis=1, dtype=np.int64)
        near = may_reach_threshold(
            differing, members.size[with_] + seekers.size[i], members.samples[with_] + seekers.samples[i])
        with_, differing = with_[near], differing[near]
        if limit is None:
            bands = members.bands[with_]
            with_ = with_[seekers.bands[i][np.argmax(bands == seekers.bands[i], axis=1)] == key]
        else:
            with_ = with_[np.argsort(differing, kind="stable")[:limit]]
        wanted[with_] = True
        place = members.place[with_]
        found += [(p, doc, members.ids[with_[place == p]]) for p in np.unique(place).tolist()]
    return found + [(p, doc, None) for p, doc in zip(members.place[wanted].tolist(), members.ids[wanted].tolist())]


def linked_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task body: pairs of a place whose full sets reach the threshold. Only one place's sets are held at a time."""
    for rows in groups(batches, ["place"]):
        ids, partners = rows.column("doc").to_pylist(), rows.column("partners")
        sets = {doc: np.frombuffer(x.as_buffer(), U64) for doc, x in zip(ids, rows.column("shingles"))}
        linked = []
        for doc, others in zip(ids, partners):
            for other in set(others.as_py()):
                both = len(np.intersect1d(sets[doc], sets[other], assume_unique=True))
                if 100 * both >= THRESHOLD_PERCENT * (len(sets[doc]) + len(sets[other]) - both):
                    linked.append((min(doc, other), max(doc, other)))
        if linked:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*linked)], schema=PAIRS)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id of the group) and kept (whether it is this one).

    Texts without words, null ones too, have no shingles and no links. Rows that
    repeat an id count as one document and give one row; rows without an id have
    no place in a group and are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    sketches = stored(source.mapInArrow(sketch_documents, SKETCHES), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc"))

    # Buckets of documents that share a band, one document per class of equal sets.
    distinct = sketches.join(classes.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = distinct.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc")).distinct()
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(keys.join(sizes, "key"), "buckets")
    compared = buckets.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(
        source.join(bounded_broadcast(compared, BROADCAST_IDS), "doc_id", "left_semi")
        .mapInArrow(full_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "sets",
    )

    def links(pairs: DataFrame) -> DataFrame:
        with_sets = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        return with_sets.mapInArrow(confirmed, "a long, b long")

    # A little-edited copy shares more bands with more documents: it makes the best centre.
    central = buckets.groupBy("doc").agg(F.sum("size").alias("weight"))
    centres = buckets.join(central, "doc").groupBy("key").agg(
        F.max(F.struct("weight", -F.col("doc"), "doc"))["doc"].alias("centre"))
    spokes = buckets.join(centres, "key").where("doc != centre").select(
        F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    found = stored(links(spokes), "links")
    joined = connected_components(found)

    # Buckets with several groups left: every document outside the central one's group seeks partners in other groups.
    features = distinct.select(F.col("doc_id").alias("doc"), "n_shingles", "n_samples", "sketch", "bands")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    places = int((sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) // PLACE_BYTES) + 1
    for turn, limit in enumerate(LIMITS):
        group = joined.select(F.col("id").alias("doc"), "component")
        placed = buckets.join(group, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        main = centres.join(group.toDF("centre", "main"), "centre", "left").withColumn("main", F.coalesce("main", "centre"))
        placed = placed.join(main, "key").withColumn("seeking", F.col("component") != F.col("main"))
        mixed = placed.groupBy("key").agg(F.max("seeking").alias("mixed")).where("mixed").select("key")
        columns = ["key", "doc", "component", "centre"]
        dealt = (
            placed.where("seeking").select(*columns, "seeking", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
            .union(placed.join(mixed, "key", "left_semi").select(
                *columns, F.lit(False), F.pmod(F.xxhash64("doc"), blocks).cast("int")))
        )
        possible = stored(
            dealt.join(features, "doc").repartition("key", "block").sortWithinPartitions("key", "block", "seeking")
            .mapInArrow(possible_partners(limit, places), PARTNERS_SQL), f"partners-{turn}",
        )
        if possible.isEmpty():
            break
        compare = possible.groupBy("place", "doc").agg(F.flatten(F.collect_list("partners")).alias("partners"))
        more = stored(
            compare.join(sets.toDF("doc", "shingles"), "doc").repartition("place").sortWithinPartitions("place")
            .mapInArrow(linked_partners, "a long, b long"), f"more-links-{turn}",
        )
        if not more.isEmpty():
            found = stored(found.union(more), f"links-{turn}")
            joined = connected_components(found)

    members = sketches.select("doc_id", "n_shingles", "set_id").dropDuplicates(["doc_id"]).join(
        classes, ["set_id", "n_shingles"], "left")
    grouped = members.join(joined.select(F.col("id").alias("doc"), "component"), "doc", "left")
    component = F.coalesce("component", "doc", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
