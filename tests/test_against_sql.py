"""Every dataset with a DuckDB statement of its result matches it, at two scales."""

from __future__ import annotations

import pytest

from pricegap import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck
from tests.statements import statements

# Datasets whose values are rounded to 4 decimals: a value within 1e-9 of a
# rounding tie may land on either neighbour.
ROUNDED = {"daily_divergence", "daily_divergence_by_bookmaker", "divergence_history",
           "source_comparison", "divergence_leaderboard", "top_teams", "headline_metrics"}
SQL = statements()
BATCH = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    actual = getattr(jobs, name)(spark, root)
    expected = duck(root).execute(SQL[name]).fetchall()
    tol = 1.0001e-4 if name in ROUNDED else 1e-9
    if name == "top_markets_by_volume":
        # Rows tied on volume and id may take their ranks in either order, so
        # compare the rows without rank, the ranks used, and the rank order.
        got = spark_rows(actual)
        assert_same_rows([r[:4] for r in got], [r[:4] for r in expected], tol=tol)
        assert sorted((r[0], r[4]) for r in got) == sorted(
            (r[0].replace(tzinfo=None), r[4]) for r in expected)
        by_ts = {}
        for ts, mid, _q, vol, rank in got:
            by_ts.setdefault(ts, []).append((rank, vol, mid))
        for rows in by_ts.values():
            keys = [(-(v if v is not None else float("-inf")), m) for _r, v, m in sorted(rows)]
            assert keys == sorted(keys)
        return
    assert_same_rows(spark_rows(actual), expected, tol=tol)
