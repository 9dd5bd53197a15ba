"""Byte-level BPE encoding and decoding that encodes repeated text once.

Texts are cut where a rolling hash of the last 32 bytes has a fixed pattern, so
the same passage gives the same chunks in every document. A chunk's tokens are
kept and reused. Tokens near a cut depend on what stands beyond it, so only the
part of a chunk between two certain token borders is reused; the text around
each join is encoded again from the last certain border before the cut to the
first one after it. There both sides agree with the encoding of the whole text,
whatever the chunks were.

A certain border lies between a visible ASCII character and a following space or
line feed: the split pattern of this tokenizer family lets white space only begin
a piece, never continue one. Text without such borders is encoded whole.

Documents are placed beside others that share a line with them before encoding,
so most repeats meet in one worker. Skewed placements are split by Spark.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.textops import BYTE_VALUES, text_buffers
from ferry.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT_MASK = np.uint32(0x3FF << 20)  # a cut every 1,024 bytes on average
KEPT_CHUNKS = 8_000  # per generation; two generations are kept
GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the plain tokens by their bytes, and of the special ones by their text."""
    letters = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    return {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


class Codec:
    """Encoder and chunk store of one tokenizer file, kept per Python worker."""

    def __init__(self, spec: bytes):
        import tiktoken

        ranks, special = token_bytes(json.loads(spec))
        if any(c.isspace() for c in "".join(special)):
            raise ValueError("special tokens with white space are not supported")
        self.encoder = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.allowed = set(special)
        self.new: dict[bytes, np.ndarray] = {}
        self.old: dict[bytes, np.ndarray] = {}
        self.encoded = 0  # chunks that were not in the store

    def plain(self, text: bytes) -> np.ndarray:
        return np.array(self.encoder.encode(text.decode(), allowed_special=self.allowed), dtype=np.int32)

    def chunk(self, text: bytes) -> np.ndarray:
        """Tokens of a chunk's certain part, from the store when it was met before."""
        ids = self.new.get(text)
        if ids is None:
            ids = self.old.get(text)
            if ids is None:
                ids = self.plain(text)
                self.encoded += 1
            if len(self.new) >= KEPT_CHUNKS:
                self.old, self.new = self.new, {}
            self.new[text] = ids
        return ids

    def encode(self, text: bytes, cuts: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Tokens of a whole text, given its cut positions and certain borders."""
        if not len(borders):
            return self.plain(text)
        edges = np.append(cuts, len(text))
        first = borders[np.minimum(np.searchsorted(borders, np.append(0, edges[:-1])), len(borders) - 1)]
        last = borders[np.maximum(np.searchsorted(borders, edges) - 1, 0)]
        out, at = [], 0
        for start, end in zip(first.tolist(), last.tolist()):
            if at <= start < end:
                out += [self.plain(text[at:start]), self.chunk(text[start:end])]
                at = end
        out.append(self.plain(text[at:]))
        return np.concatenate(out)


@functools.cache
def codec(spec: bytes) -> Codec:
    return Codec(spec)


@functools.cache
def pieces(spec: bytes) -> list[bytes]:
    """The bytes of every token id."""
    ranks, special = token_bytes(json.loads(spec))
    tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def cuts_and_borders(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk cuts by rolling hash and certain token borders of some bytes."""
    rolling = GEAR[data]
    for step in (1, 2, 4, 8, 16):  # doubles the hashed length up to 32 bytes
        shifted = rolling[:-step] << np.uint32(step)
        rolling = rolling.copy()
        rolling[step:] += shifted
    cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + 1
    visible = (data > 32) & (data < 127)
    borders = np.flatnonzero(visible[:-1] & ((data[1:] == 32) | (data[1:] == 10))) + 1
    return cuts, borders


def encode_texts(spec: bytes, texts: pa.Array) -> pa.Array:
    """Token ids of every text; a null counts as an empty text."""
    tool = codec(spec)
    data, offsets = text_buffers(texts)
    out = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        part = data[start:end]
        out.append(tool.encode(part.tobytes(), *cuts_and_borders(part)) if end > start else np.zeros(0, np.int32))
    lengths = np.cumsum([0, *map(len, out)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([np.zeros(0, np.int32), *out])))


def decode_ids(spec: bytes, ids: pa.Array) -> pa.Array:
    """Text of every id list; bytes that are not UTF-8 become U+FFFD."""
    table = pieces(spec)
    rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in ids)  # one row's ids at a time
    return pa.array((b"".join(map(table.__getitem__, row)).decode("utf-8", "replace") for row in rows), type=pa.string())


class Tokenizer:
    """Column expressions for one tokenizer file of the byte-level BPE kind.

    The file is read once here and sent to the workers, which need no access to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, "rb") as f:
            self.spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids (array<int>) of a text column; null and empty texts give an empty list."""
        spec = self.spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield encode_texts(spec.value, texts)

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of an id list, special tokens included; null gives an empty text."""
        spec = self.spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                yield decode_ids(spec.value, rows)

        return F.arrow_udf(run, "string")(ids)


    def round_trip(self, text: Column | str) -> Column:
        """struct<ids, text>: token ids and the text decoded from them, from one worker per task."""
        spec = self.spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                ids = encode_texts(spec.value, texts)
                yield pa.StructArray.from_arrays([ids, decode_ids(spec.value, ids)], ["ids", "text"])

        return F.arrow_udf(run, "struct<ids:array<int>,text:string>")(text)


def beside_similar(docs: DataFrame, text: str = "text") -> DataFrame:
    """Place documents that share their smallest line hash in the same partition, split when too large."""
    line = F.array_min(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.xxhash64(x)))
    placed = docs.withColumn("__line", line).hint("rebalance", "__line")
    return placed.drop("__line")


def tokenize(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Every document with ``token_ids`` and ``decoded_text``; columns of those names are replaced."""
    tool = Tokenizer(docs.sparkSession, tokenizer_path)
    coded = beside_similar(docs, text).withColumn("__coded", tool.round_trip(text))
    return coded.withColumns({"token_ids": F.col("__coded.ids"), "decoded_text": F.col("__coded.text")}).drop("__coded")
