"""Scans of odd and very long texts, short benchmark items, and every pipeline stage on odd tables; all texts are made up."""

from __future__ import annotations

import base64
import random
import re
import time

import pytest

import corpus_pipeline
from ferry.llm import decontaminate, secret_scan


def test_plain_secret_patterns_match_a_simple_search():
    """Against patterns without length limits, whose short matches are dropped afterwards."""
    rng = random.Random(4)
    pieces = ["password", "Api_Key", "TOKEN", "secret", '"', "'", ":", "=", " ", "  ", "AKIA", "ABCDEF12", "deadbeef", "0123456789",
              "abc", "é", "\n", "-", ".", "/", "xyz99", "AKIAAKIA"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [s for s in secret_scan.find_spans(text) if s[0] in secret_scan.BASE_KINDS]
        assert found == sorted(want, key=lambda s: (s[1], secret_scan.BASE_KINDS.index(s[0])))


def test_time_to_scan_grows_with_the_text_only():
    # Invented lines that look like the start of a key, ten megabytes of them, and one real key structure at the end.
    number = b"\x02\x01\x00"
    key = b"\x30" + bytes([len(number) * 12]) + number * 12
    text = "MIIEvQIBADANBgkqhkiG9w0BAQEFAASCBKcwggSjAgEAAoIBAQ\n" * 200_000 + base64.b64encode(key).decode()
    began = time.time()
    spans = secret_scan.find_spans(text)
    assert time.time() - began < 60
    assert spans == [("der_key", 200_000 * 51, len(text))]


def test_short_items_are_found_inside_longer_texts(spark):
    texts = {1: "they met the grey heron at dawn", 2: "The GREY heron", 3: "the grey old heron", 4: None, 5: "heron", 6: "grey heron the",
             7: "a quiet road runs past the old mill"}
    items = {1: "the grey heron", 2: "Heron", 3: "a quiet road runs past", 4: "", 5: "runs past the old"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(
        docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(d, i) for d, t in texts.items() for i, item in items.items()
                     if item and f" {item.lower()} " in f" {(t or '').lower()} "}


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, hash long"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, workdir, name, stage):
    rng = random.Random(6)
    words = ["The", "river", "of", "stone", "and", "wind", "over", "quiet", "hills", "met", "him", "in", "spring"]
    good = " ".join(rng.choice(words) for _ in range(80)) + "."
    texts = [None, "", " \n", "word", good, good, good + " More at a.b@example.org, please.", good.replace("river", "lake", 1)]
    rows = [(i, t, None if i == 4 else "en", "web", None, False, i) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, "an item that no text holds at all"), (2, None)], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    last = stage is corpus_pipeline.STAGES[-1][1]
    for some in (rows, []):
        docs = spark.createDataFrame(some, COLUMNS)
        out = stage(spark, docs, workdir)
        assert last or out.columns == docs.columns
        kept = {r.doc_id for r in out.collect()}
        assert kept <= {r[0] for r in some} and (not some or 4 in kept)
        if name in ("benchmark leaks", "personal data", "tokens"):
            assert len(kept) == len(some)
