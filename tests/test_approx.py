"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from pixellog.plans import jobs
from pixellog.plans.reference_sql import reference_sql
from tests.compare import duck
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def data_dir(request):
    return sf_dir(request.param)


def test_distinct_users(spark, data_dir):
    exact = len(duck(data_dir).execute(reference_sql("user_counts")).fetchall())
    est = jobs.approx_distinct_users(spark, data_dir).first()["users_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_hourly_distinct_users(spark, data_dir):
    exact = {h: d for h, _, d in duck(data_dir).execute(reference_sql("hourly_distinct_users")).fetchall()}
    got = {r["hour"]: r["users_estimate"] for r in jobs.approx_hourly_distinct_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_heavy_hitters(spark, data_dir):
    counts = dict(duck(data_dir).execute(reference_sql("user_counts")).fetchall())
    n = sum(counts.values())
    got = {r["user_id"]: r["count_estimate"] for r in jobs.approx_top_users(spark, data_dir).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    assert all(abs(got[u] - counts[u]) <= 0.005 * n for u in got)


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.approx_user_count_quantiles, "user_counts"), (jobs.approx_cell_count_quantiles, "cell_counts")],
)
def test_count_quantiles(spark, data_dir, job, sql):
    values = sorted(r[-1] for r in duck(data_dir).execute(reference_sql(sql)).fetchall())
    m = len(values)
    rows = {r["quantile"]: r["value"] for r in job(spark, data_dir).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 1.0}
    assert rows[1.0] == values[-1]
    for q, v in rows.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(k - q * m) for k in ranks) <= 0.01 * m + 1
