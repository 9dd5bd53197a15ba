"""Transfer reports on small made-up rows."""

from __future__ import annotations

import random

import pytest

from ferry.plans.transfers import nearest_listing


@pytest.mark.parametrize("later", [False, True])
def test_nearest_listing_matches_a_comparison_of_all_pairs(spark, later):
    rng = random.Random(3)
    moment = lambda: None if rng.random() < 0.05 else rng.randrange(200)
    path = lambda: rng.choice(["/hot", "/hot", "/hot", "/b", None])
    ends = [(i, path(), moment()) for i in range(400)]
    seen = [(path(), moment(), rng.randrange(50), rng.choice([None, 1, 2, 3])) for _ in range(400)]
    want = {}
    for i, p, end in ends:
        fits = [(at, listing, size or 0, size) for q, at, listing, size in seen
                if p is not None and p == q and None not in (at, end) and (at >= end if later else at <= end)]
        if fits:
            best = (min if later else max)(fits, key=lambda x: x[:3])
            want[i] = (best[0], best[3])
    done = spark.createDataFrame(ends, "request_id bigint, path string, finished_at int")
    listed = spark.createDataFrame(seen, "path string, listed_at int, listing_id int, size int")
    got = nearest_listing(done, listed, ["path"], later).collect()
    assert {r.request_id: (r.listed_at, r.size) for r in got} == want and len(got) == len(want)
