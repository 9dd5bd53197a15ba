"""Secrets in documents: plain patterns, and encoded keys confirmed by their structure.

Three patterns report what looks like a secret: an assignment to a password-like
name, a cloud access key id and a long hex run. A fourth search takes long base64
and hex runs as candidates and reports them only when the decoded bytes parse as
a key: DER with lengths that nest exactly, an OpenSSH private key or SSH public
key with fitting field lengths, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.llm.textops import text_buffers

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "der_key", "ssh_key", "signed_token")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Encoded lines of a key file follow each other. Text around them may look encoded too, so a key may begin and end at
# any of the lines. Lines of dashes never belong to it.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}(?:\r?\n(?!-----)[A-Za-z0-9+/_-]+)*={0,2}")
LINE, HEX_LINE = re.compile(r"[A-Za-z0-9+/_-]+"), re.compile("[0-9a-fA-F]+")
KEY_BYTES = np.array([bool(re.match("[A-Za-z0-9+/_-]", chr(b), re.ASCII)) for b in range(256)])
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def der_field(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER value at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size > 127:
        width = size & 127
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at : at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= end else None


def is_der_key(data: bytes) -> bool:
    """One sequence that fills the data, starts with an integer or a sequence, and nests exactly."""
    whole = der_field(data, 0, len(data))
    if whole is None or whole[0] != 0x30 or whole[2] != len(data):
        return False
    tags, at = [], whole[1]
    while at < len(data):
        field = der_field(data, at, len(data))
        if field is None:
            return False
        tags.append(field[0])
        at = field[2]
    return len(tags) >= 2 and tags[0] in (0x02, 0x30) and set(tags) <= {0x02, 0x03, 0x04, 0x30, 0xA0, 0xA1}


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key file, or length-prefixed fields led by a key type that fill the data."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data) and len(fields) < 8:
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-sha2-"))


def unpacked(text: str) -> Iterator[bytes]:
    """What a run of letters and digits may decode to."""
    text = "".join(text.split())
    if len(text) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", text):
        yield bytes.fromhex(text)
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        yield base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return


class EncodedLines:
    """Lines that follow each other and may hold encoded keys, in hex or base64.

    A key's header tells its length. So only the header is decoded at each
    line where a key may begin, and the rest only if a line ends exactly there.
    """

    def __init__(self, lines: list[str]):
        self.text = "".join(lines).replace("-", "+").replace("_", "/")
        self.ends = list(accumulate(map(len, lines)))
        self.starts = [0, *self.ends[:-1]]
        self.hex_ends = self.starts[:]  # where the hex lines that begin with each line stop
        for i in reversed(range(len(lines))):
            if HEX_LINE.fullmatch(lines[i]):
                following = i + 1 < len(lines) and self.hex_ends[i + 1] > self.starts[i + 1]
                self.hex_ends[i] = self.hex_ends[i + 1] if following else self.ends[i]

    def read(self, line: int, is_hex: bool, start: int, end: int) -> bytes:
        """Bytes ``start`` to ``end`` of what is encoded from a line on."""
        at, stop = self.starts[line], self.hex_ends[line] if is_hex else self.ends[-1]
        if is_hex:
            digits = self.text[at + 2 * start : min(at + 2 * end, stop)]
            return bytes.fromhex(digits[: len(digits) // 2 * 2])
        chars = self.text[at + start // 3 * 4 : min(at + -(-end // 3) * 4, stop)]
        chars = chars[: len(chars) - (len(chars) % 4 == 1)]
        return base64.b64decode(chars + "=" * (-len(chars) % 4))[start % 3 :][: end - start]

    def lines_to(self, line: int, is_hex: bool, size: int) -> int | None:
        """How many lines hold exactly ``size`` bytes, if a line ends there."""
        end = self.starts[line] + (2 * size if is_hex else size // 3 * 4 + (0, 2, 3)[size % 3])
        if size <= 0 or end > (self.hex_ends[line] if is_hex else self.ends[-1]):
            return None
        last = bisect_left(self.ends, end)
        return last - line + 1 if self.ends[last] == end else None

    def leading_key(self, line: int) -> tuple[str, int] | None:
        """Kind of the key that begins with a line, and how many lines it takes at most."""
        for is_hex in (True, False):
            head = self.read(line, is_hex, 0, 24)
            whole = der_field(head, 0, 1 << 40) if len(head) > 6 and head[0] == 0x30 else None
            count = self.lines_to(line, is_hex, whole[2]) if whole else None
            if count and is_der_key(self.read(line, is_hex, 0, whole[2])):
                return "der_key", count
            count = self.ssh_lines(line, is_hex, head) if begins_ssh_key(head) else None
            if count:
                return "ssh_key", count
        return None

    def ssh_lines(self, line: int, is_hex: bool, head: bytes) -> int | None:
        stop = bisect_left(self.ends, self.hex_ends[line]) if is_hex else len(self.ends) - 1
        if head.startswith(b"openssh-key-v1\0"):  # takes all lines that end with a whole byte
            part, bad = (2, (1,)) if is_hex else (4, (1,))
            return next((i - line + 1 for i in range(stop, line - 1, -1)
                         if (self.ends[i] - self.starts[line]) % part not in bad), None)
        found, at = None, 0
        for fields in range(1, 9):
            size = self.read(line, is_hex, at, at + 4)
            if len(size) < 4:
                break
            at += 4 + int.from_bytes(size, "big")
            if fields > 1:
                found = self.lines_to(line, is_hex, at) or found
        return found


def begins_ssh_key(data: bytes) -> bool:
    return data.startswith(b"openssh-key-v1\0") or data[4:15].startswith((b"ssh-", b"ecdsa-sha2-"))


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Encoded keys confirmed by their structure, each as long as it parses."""
    for m in ENCODED.finditer(text):
        places = [x.span() for x in LINE.finditer(text, m.start(), m.end())]
        lines, at = EncodedLines([text[a:b] for a, b in places]), 0
        while at < len(places):
            start, end = places[at]
            kind, count = (lines.leading_key(at) if end - start >= 40 else None) or (None, 1)
            if kind:
                last = at + count == len(places)
                yield kind, start, m.end() if last else places[at + count - 1][1]
            at += count


def names_algorithm(token: str) -> bool:
    """Whether the first part of a signed token is a JSON header with an algorithm."""
    for data in unpacked(token.split(".")[0]):
        try:
            header = json.loads(data)
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            return True
    return False


def with_long_runs(texts: pa.Array) -> np.ndarray:
    """Which texts hold 24 or more key characters in a row; only they can hold encoded keys or hex runs."""
    data, offsets = text_buffers(texts)
    breaks = np.concatenate([[-1], np.flatnonzero(~KEY_BYTES[data]), [len(data)]])
    long = breaks[:-1][np.diff(breaks) > 24] + 1
    ends = breaks[1:][np.diff(breaks) > 24]
    # A run may reach over a text's end into the next; every text it touches is searched.
    first, last = np.searchsorted(offsets, long, side="right") - 1, np.searchsorted(offsets, ends, side="left")
    marks = np.zeros(len(texts) + 2, dtype=np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, last, -1)
    return np.cumsum(marks)[: len(texts)] > 0


def find_spans(text: str, long_runs: bool = True) -> list[tuple[str, int, int]]:
    """All spans of a text, by start, then kind in the order of ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if long_runs:
        found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
        found += encoded_keys(text)
    if "eyJ" in text:
        found += [("signed_token", m.start(), m.end()) for m in SIGNED.finditer(text) if names_algorithm(m.group())]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column | str) -> Column:
    """Spans (kind, start, end) of a text column in code points, end exclusive.

    Sorted by start, then kind. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (find_spans(t, r) if t else [] for t, r in zip(texts.to_pylist(), with_long_runs(texts)))
            yield pa.array([[dict(zip(("kind", "start", "end"), x)) for x in f] for f in found], type=SPANS_ARROW)

    return F.arrow_udf(run, SPANS)(text)
