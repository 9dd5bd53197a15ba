"""Corpus operators against brute-force versions on small texts that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ferry.llm import (
    bpe, decontaminate, near_dedup, personal_data, quality_model, quality_rules, secret_scan, substring_dedup,
    url_filter,
)
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["The", "river", "of", "stone", "and", "a", "wind", "über", "él"]) + str(rng.randrange(60))
                    * (rng.random() < 0.5) for _ in range(n))


def made_up_texts() -> dict[int, str | None]:
    """Null, empty, blank, tiny and long texts, copies, near copies and shared passages, all invented."""
    passage, base = prose(1, 70), prose(2, 120)
    texts = [None, "", " \t\n ", "one", "one", "two words here", base, base, base.replace("river", "lake", 2),
             base.upper(), prose(3, 30) + " " + passage + "\n" + prose(4, 20), passage + " end", prose(5, 6000),
             "a b c d e " * 12, "x\x0by\u00a0z\x1c q", "\n".join(["same line", "same line", "", "same line x"])]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_quality_measures_match_a_plain_count(docs):
    found = by_id(quality_rules.apply_quality_rules(docs))
    for i, text in made_up_texts().items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        got = found[i]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert got["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got["base_failed"] and got["kept"])


def test_symbols_and_shouting_fail_the_class_histogram(spark):
    good = " ".join(["the old mill stands by the river and turns in winter"] + [f"with word{i}x of the day" for i in range(60)])
    rows = [(1, good), (2, good.upper()), (3, good.replace(" ", "*** "))]
    found = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["class_distance"] < found[2]["class_distance"]
    assert [found[i]["class_distance"] <= 0.17 for i in (1, 2, 3)] == [True, False, False]


def test_tokens_match_the_tokenizer_and_decode_to_the_text(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for i, row in by_id(bpe.tokenize(docs, path)).items():
        text = made_up_texts()[i] or ""
        assert row["token_ids"] == plain.encode(text, add_special_tokens=False).ids
        assert row["decoded_text"] == text


def test_joins_are_exact_wherever_chunks_are_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        tool = bpe.codec(f.read())
    rng = np.random.default_rng(5)
    for text in ("It's  100%\n\n true<|endoftext|> , isn't it? " * 9, "中文 a b" * 20, "   lead and trail   ", "x" * 300):
        data = text.encode()
        _, borders = bpe.cuts_and_borders(np.frombuffer(data, np.uint8))
        for _ in range(20):
            cuts = np.unique(rng.integers(1, len(data), 6))
            assert tool.encode(data, cuts, borders).tolist() == tool.plain(data).tolist()


def test_repeated_text_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        tool = bpe.Codec(f.read())
    data = prose(8, 4000).encode()
    parts = bpe.cuts_and_borders(np.frombuffer(data, np.uint8))
    tool.encode(data, *parts)
    first = tool.encoded
    tool.encode(data, *parts)
    assert first > 5 and tool.encoded == first


def test_secrets_are_reported_only_when_their_structure_holds():
    import base64

    # All keys and tokens here are made up for the test.
    def b64(x: bytes) -> str:
        return base64.b64encode(x).decode()

    key = bytes([0x30, 0x2E, 0x02, 0x01, 0x00, 0x04, 0x29]) + bytes(range(41))
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    kinds = {k for k, _, _ in secret_scan.find_spans(f"a {b64(key)} b {header}.e30.x")}
    assert kinds == {"der_key", "signed_token"}
    assert secret_scan.find_spans(f"key {key.hex()}")[0][0] == "hex"
    assert "der_key" in {k for k, _, _ in secret_scan.find_spans(f"key {key.hex()}")}
    broken = bytes([0x30, 0x2F]) + key[2:]
    assert secret_scan.find_spans(f"a {b64(broken)} b eyJhIjoxfQ.e30.x") == []
    assert secret_scan.find_spans('"token": "abc12" Token = abc123') == [("assign", 17, 31)]


@pytest.mark.parametrize("size", [48, 138, 139, 121])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_keys_in_whole_key_files_are_found(size, end):
    import base64

    # The keys are made up for the test: right lengths around counted bytes.
    head = b"\x30" + (bytes([size - 2]) if size < 130 else bytes([0x81, size - 3])) + b"\x02\x01\x00"
    rest = size - len(head)
    key = head + (bytes([0x04, rest - 2]) + bytes(range(rest - 2)) if rest < 130 else bytes([0x04, 0x81, rest - 3]) + bytes(range(rest - 3)))
    body = base64.b64encode(key).decode()
    lines = end.join(body[i : i + 64] for i in range(0, len(body), 64))
    around = [(f"-----BEGIN PRIVATE KEY-----{end}", f"{end}-----END PRIVATE KEY-----{end}"), ("", f"{end}Keep it safe"),
              ("Z" * 44 + end, ""), ("", f"{end}{lines}")]
    for before, after in around:
        text = before + lines + after
        found = [text[a:b] for kind, a, b in secret_scan.find_spans(text) if kind == "der_key"]
        assert found == [lines] * (2 if lines in after else 1), (before, after)


def test_long_runs_are_seen_across_text_borders():
    texts = ["a" * 30, "b c", None, "", "x" * 12, "y" * 12, "q " + "f" * 24]
    assert secret_scan.with_long_runs(pa.array(texts)).tolist()[0]
    assert secret_scan.with_long_runs(pa.array(texts)).tolist()[6]


def test_near_duplicates_match_all_pairs(docs):
    texts = made_up_texts()
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_dedup.near_duplicates(docs.union(docs.where("doc_id = 7"))))
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_sketches_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(3)
    kept = 0
    for _ in range(200):
        whole = np.unique(rng.integers(0, 2**64, 800, dtype=np.uint64))
        a, b = np.sort(whole[rng.permutation(len(whole))[:700]]), whole[:700]
        both = len(np.intersect1d(a, b))
        if both / (len(a) + len(b) - both) < 0.75:
            continue
        (na, x), (nb, y) = near_dedup.odd_sketch(a), near_dedup.odd_sketch(b)
        differing = np.bitwise_count(np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)).sum(dtype=np.int64)
        assert near_dedup.may_reach_threshold(np.array([differing]), np.array([1400]), np.array([na + nb]))[0]
        kept += 1
    assert kept > 100


def test_base_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = ["mail a.b@x.example.com_d@e.f.g now", "ips 1.2.3.4.5 and 300.1.1.1 and 010.0.0.255",
             "cards 4539 1488 0343 6467 and 4539 1488 0343 6468", "+1 (212) 555-0100 or +12 34", None, "", "1 " * 3000, "a" * 5000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["s"] for r in df.select("doc_id", personal_data.personal_spans(F.col("text"), {}).alias("s")).collect()}
    spans = {i: [(x["kind"], texts[i][x["start"] : x["end"]]) for x in s or []] for i, s in found.items()}
    assert spans[0] == [("email", "a.b@x.example.com"), ("email", "_d@e.f.g")]
    assert spans[1] == [("ip", "1.2.3.4"), ("ip", "010.0.0.255")]
    assert spans[2] == [("card", "4539 1488 0343 6467")]
    assert spans[3] == [("phone", "+1 (212) 555-0100")]
    assert [spans[i] for i in (4, 5, 6, 7)] == [[], [], [], []]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_documents(df, {}).collect()}
    assert masked[3] == "[PHONE] or +12 34" and masked[4] is None and masked[6] == texts[6]


def test_labelers_learn_which_votes_to_trust():
    counts = {"phone_local,1,1,1": 50, "phone_local,1,0,1": 80, "phone_local,-1,-1,-1": 60, "phone_local,-1,0,-1": 40}
    model = personal_data.learn(counts)
    assert model["phone_local,1,1,1"] > 0.9 > 0.1 > model["phone_local,-1,-1,-1"]
    assert personal_data.learn({}) == {}


def test_repeated_passages_match_a_plain_search(docs):
    texts = made_up_texts()
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    found = by_id(substring_dedup.remove_repeats(docs))
    for i in sorted(words):
        covered = set()
        for k in range(len(words[i]) - 49):
            if first.setdefault(tuple(words[i][k : k + 50]), i) < i:
                covered.update(range(k, k + 50))
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words[i]) if k not in covered), i
        assert found[i]["n_removed"] == len(covered)


def test_contained_items_match_exact_containment(spark, docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[11].split()[5:40])), (2, prose(99, 40)), (3, None), (4, ""), (5, "one"), (6, texts[6] + " " + prose(98, 30))]
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    wanted = {(d, i) for i, item in items for d, t in texts.items()
              if shingles(item) and len(shingles(item.lower()) & shingles((t or "").lower())) >= 0.75 * len(shingles(item.lower()))}
    assert found == wanted and (10, 1) in found


def test_classifier_separates_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "### "), i % 2) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    weights = quality_model.train_quality_model(df.select("doc_id", "text"), df.where("doc_id < 150").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["s"] for r in df.select("doc_id", quality_model.quality_score(df, weights).alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in rows if i >= 150)
    assert 0 <= scores[900] == scores[901] <= 1


def test_documents_that_seek_partners_come_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"key": [1] * 5000 + [2] * 3, "n": list(range(5003))})
    parts = list(near_dedup.groups(iter([batch, batch.slice(5000)]), ["key"], 1000))
    assert max(p.num_rows for p in parts) <= 1000 and all(len(set(p["key"].to_pylist())) == 1 for p in parts)
    assert [n for p in parts for n in p["n"].to_pylist()] == [*range(5003), *range(5000, 5003)]


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://b.net/fr/", "https://x.example.com/de/1", "ftp://w.org/fr/9#a", None,
            "no address", "http://b.net", "x://h.test//a"]
    bad = [f"http://h.test/spam/{i}" for i in range(20)]
    good = [f"http://h.test/news/{i}" for i in range(20)]
    rows = [(i, u, 0 if u in bad else 1 if u in good else None) for i, u in enumerate([*urls, *bad, *good])]
    found = by_id(url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, good int")), "page_id")
    assert [found[i]["rule"] for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.net", "/en/1") and found[5]["host"] == found[4]["path"] == ""
    assert found[10]["template"] == "/spam/*" and found[10]["verdict"] == "block" and found[30]["verdict"] == "allow"


def test_branches_deep_in_a_path_are_judged_apart(spark):
    urls = [f"http://h.test/a/b/c/d/e/{kind}/{i}" for kind in ("spam", "news") for i in range(20)]
    lone = "http://h.test/" + "/".join(f"s{i}" for i in range(300))
    rows = [(i, u, int("news" in u)) for i, u in enumerate(urls)] + [(40, lone, None)]
    found = by_id(url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, good int")), "page_id")
    assert found[0]["template"] == "/a/b/c/d/e/spam/*" and found[20]["template"] == "/a/b/c/d/e/news/*"
    assert [found[i]["verdict"] for i in range(40)] == ["block"] * 20 + ["allow"] * 20
    assert found[40]["template"] == found[40]["path"]


def test_digest_jobs_agree_with_each_other(spark, small):
    from ferry.llm import jobs

    tokens = by_id(jobs.bpe_round_trip_job(spark, small))
    text = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert all(r["decoded_sha256"] == hashlib.sha256(text[i].encode()).hexdigest() for i, r in tokens.items())
