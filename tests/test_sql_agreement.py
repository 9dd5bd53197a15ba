"""Every report agrees with its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ferry.plans import (
     inventory, inventory_sql,
    transfers, transfers_sql,
)


def test_distinct_paths_estimate_within_three_percent(spark, data_dir):
    from oracle import duck

    tables = f"{data_dir}/sf0.01"
    est = {r.endpoint_id: (r.paths_est, r.rows) for r in inventory.distinct_paths_job(spark, tables).collect()}
    exact = duck(tables).sql(inventory_sql.DISTINCT_PATHS_EXACT_SQL).fetchall()
    assert len(exact) == len(est)
    for endpoint_id, paths, rows in exact:
        got, got_rows = est[endpoint_id]
        assert got_rows == rows
        assert abs(got - paths) <= 0.03 * paths


def test_size_quantiles_within_one_percent_of_rank(spark, data_dir):
    from oracle import duck

    tables = f"{data_dir}/sf0.01"
    got = {r.kind: r for r in inventory.size_quantiles_job(spark, tables).collect()}
    sizes = duck(tables).sql(
        f"WITH {inventory_sql.LATEST_STATE_CTE} SELECT e.kind, l.size FROM latest l JOIN endpoints e "
        "USING (endpoint_id) WHERE NOT l.is_dir AND l.size IS NOT NULL"
    ).fetchall()
    by_kind: dict = {}
    for kind, size in sizes:
        by_kind.setdefault(kind, []).append(size)
    for kind, values in by_kind.items():
        values.sort()
        n = len(values)
        row = got[kind]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            import math

            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_duration_quantiles_within_one_percent_of_rank(spark, data_dir):
    import math

    from oracle import duck

    tables = f"{data_dir}/sf0.01"
    got = {(r.kind, r.endpoint_id): r for r in transfers.duration_quantiles_job(spark, tables).collect()}
    rows = duck(tables).sql(
        f"WITH a AS {transfers_sql.ATTEMPTS} SELECT r.kind, r.endpoint_id, "
        "(epoch_us(a.finished_at) - epoch_us(a.started_at)) / 1e6 AS d FROM a "
        f"LEFT JOIN {transfers_sql.REQS} r USING (request_id) WHERE a.norm = 'ok' AND a.finished_at IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for kind, endpoint, d in rows:
        groups.setdefault((kind, endpoint), []).append(d)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n, row = len(values), got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target, tol = math.ceil(q * n), max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
