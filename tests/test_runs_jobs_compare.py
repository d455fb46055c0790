"""Status-log, job-export and source/copy comparison jobs against DuckDB SQL and brute force."""

import math

import pytest
from tablemigrate.plans import jobs, runs
from tests.oracle import assert_matches_sql, duckdb_rows


def _exact_quantile_window(values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
    return lo, hi


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["run_strategy"]: r for r in runs.strategy_duration_quantiles_job(spark, sf001).collect()}
    _, rows = duckdb_rows(
        "SELECT DISTINCT ON (status_id) run_strategy, epoch_us(finished_at) - epoch_us(started_at) AS d "
        "FROM sync_status_log WHERE finished_at IS NOT NULL", sf001)
    by = {}
    for s, d in rows:
        by.setdefault(s, []).append(d / 1e6)
    assert set(got) == set(by)
    for s, vals in by.items():
        assert got[s]["rows"] == len(vals)
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            lo, hi = _exact_quantile_window(vals, q)
            assert lo - 1e-6 <= got[s][col] <= hi + 1e-6


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_stamp_lineage_matches_sql(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    got = runs.stamp_lineage_job(spark, d).select("object_id", "method", "target_name", "stamped_at")
    assert_matches_sql(got, runs.STAMP_LINEAGE_SQL, d)
