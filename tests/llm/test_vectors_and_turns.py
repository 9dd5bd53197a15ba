"""Clustering, top-k search and conversation repair against brute-force versions; all rows are made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from ferry.llm import centroids, top_k, turn_repair

VECTORS = "vec_id long, embedding array<float>, x string, cluster int"


def made_up_vectors(n: int = 300, size: int = 8) -> list[tuple]:
    rng = random.Random(3)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = [[float(np.float32(m + rng.gauss(0, 0.2))) for m in rng.choice(middles)] for _ in range(n)]
    rows[10] = rows[11] = rows[12]  # ties
    rows += [None, [], rows[0][:5], [math.nan] * size, [math.inf] + rows[1][1:], [None] + rows[2][1:]]
    return [(i, row, "clash", 7) for i, row in enumerate(rows)]


def test_clusters_match_plain_loops(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = {r.vec_id: r for r in centroids.with_inertia(
        *centroids.cluster_vectors(centroids.whole_vectors(table, size=8, scale=64), k=4, rounds=3)).collect()}

    kept = {i: [math.floor(64 * v) for v in x] for i, x, *_ in rows
            if x and len(x) == 8 and all(v is not None and math.isfinite(v) for v in x)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middles = [kept[i] for i in order[:4]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, m)), c) for c, m in enumerate(middles))

    for _ in range(3):
        places = {i: nearest(x)[1] for i, x in kept.items()}
        for c in range(4):
            members = [kept[i] for i in kept if places[i] == c]
            if members:
                middles[c] = [sum(column) // len(members) for column in zip(*members)]
    want = {i: nearest(x) for i, x in kept.items()}
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == want
    for i, r in got.items():
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], VECTORS)
    found = centroids.with_inertia(*centroids.cluster_vectors(centroids.whole_vectors(empty, size=8, scale=64)))
    assert found.collect() == [] and "centroid_sha256" in found.columns


@pytest.mark.parametrize("block", [top_k.BLOCK, 7])
def test_top_k_matches_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    vectors = top_k.usable_vectors(table, scale=256)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(vectors, vectors.where("vec_id % 10 = 0")).collect()}
    x = {i: [math.floor(256 * v) for v in e] for i, e, *_ in rows if e and all(v is not None and math.isfinite(v) for v in e)}
    want = {}
    for q in x:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in x if i != q and len(x[i]) == len(x[q]))
            want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert got == want


def test_top_k_with_few_or_no_candidates(spark):
    pair = top_k.usable_vectors(spark.createDataFrame([(0, [1.0, 0.5], "", 0), (1, [0.5, 1.0], "", 0)], VECTORS), scale=256)
    assert [tuple(r) for r in top_k.top_k(pair, pair).orderBy("query_id").collect()] == [(0, 1, 1, 65536), (1, 1, 0, 65536)]
    assert top_k.top_k(pair.where("vec_id < 0"), pair.where("vec_id < 0")).collect() == []


def test_bounds_never_fall_below_the_product():
    rng = np.random.default_rng(5)
    a, b = rng.normal(0, 300, (50, 19)), rng.normal(20, 100, (60, 19))
    exact = a @ b.T
    bounds = [top_k.segment_features(a, s) @ top_k.segment_features(b, s).T for s in top_k.SEGMENTS]
    assert all((bound >= exact - 1e-6 * np.abs(bound)).all() for bound in bounds)
    assert bounds[0].mean() > bounds[-1].mean()


def cheapest_by_trying(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Smallest (cost, audit) over every way to edit the rows with up to three insertions."""
    best = None
    for inserts in range(4):
        for edits in set(itertools.permutations("I" * inserts + "x" * len(rows))):
            slots = [("Iu", "Ia") if e == "I" else ("K", "D", "Ru", "Ra") for e in edits]
            for choice in itertools.product(*slots):
                left, roles, cost, fine = iter(rows), "", 0, True
                for edit in choice:
                    initial, gone, cut = ("", False, False) if edit[0] == "I" else next(left)
                    fine &= not (gone and edit != "D")
                    cost += {"K": 0, "D": 4, "R": 3, "I": 3}[edit[0]] + 3 * (cut and edit != "D")
                    roles += "" if edit == "D" else initial if edit == "K" else edit[1]
                if fine and re.fullmatch("(s?(ua)+)?", roles):
                    value = (cost, "".join(edit[0] for edit in choice))
                    best = value if best is None else min(best, value)
    return best


def test_lightest_derivation_is_the_cheapest_repair():
    rng = random.Random(11)
    for _ in range(60):
        rows = [(rng.choice("suat"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(5))]
        (cost, audit, _), = turn_repair.lightest(rows, {turn_repair.START: (0, "")}, turn_repair.ENDS).values()
        assert (cost, audit) == cheapest_by_trying(rows)


def test_blocks_of_a_long_conversation_give_the_same_repair(monkeypatch):
    rng = random.Random(12)
    for _ in range(40):
        talk = [(i, rng.choice(["system", "user", "assistant", "user"]), f"Row {i}.", rng.choice([None, None, "truncated"]),
                 rng.random() < 0.1) for i in range(rng.randrange(1, 60))]
        results = []
        for block in (1000, 1, 7):
            monkeypatch.setattr(turn_repair, "BLOCK", block)
            whole = turn_repair.Conversation(5)
            for row in talk:
                whole.add(*row)
            results.append(whole.result())
        assert results[0] == results[1] == results[2]


def test_repair_reports_faults_edits_and_text(spark):
    # Made-up chat turns with known faults.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 5, "assistant", "Two"), (2, 9, "user", "One."),
        (3, None, "user", None), (3, 1, None, "Odd."), (3, 2, "assistant", "x" * 100_000 + "! "),
        (None, 1, "user", "Nobody's."),
    ]
    table = spark.createDataFrame([(*t, "clash", 1) for t in turns], "conv_id long, turn long, role string, text string, audit string, cost int")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table.repartition(3)).collect()}
    assert set(got) == {1, 2, 3}

    def check(conv_id, counts, cost, audit, text):
        r = got[conv_id]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (*counts, cost, audit)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()

    check(1, (0, 0, 0, 0, 0), 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hi.")
    check(2, (4, 0, 2, 1, 1), 11, "KDKD", "user:One.\nassistant:Two")
    check(3, (0, 1, 0, 0, 2), 7, "DRK", "user:Odd.\nassistant:" + "x" * 100_000 + "! ")
    assert turn_repair.repair_conversations(table.limit(0)).collect() == []
