"""Approximate analyses against exact DuckDB answers and their stated error bounds."""

import pytest

from reviewlens.plans import model_jobs
from tests.support import data_dir, duckdb_rows

COUNTED = ("product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL "
           "AND user_id <> '' AND score IS NOT NULL")
MONTH = "strftime(make_timestamp(time * 1000000), '%Y%m')"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_per_month_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_rows(f"SELECT {MONTH}, count(DISTINCT user_id) FROM product_reviews "
                             f"WHERE {COUNTED} AND time IS NOT NULL GROUP BY 1", folder))
    got = {r.month: r.est_users for r in model_jobs.approx_distinct_users_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewers_per_product_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_rows(f"SELECT product_id, count(DISTINCT user_id) FROM product_reviews "
                             f"WHERE {COUNTED} GROUP BY 1", folder))
    got = {r.product_id: r.est_reviewers
           for r in model_jobs.approx_distinct_reviewers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    scores = {}
    for p, s in duckdb_rows(f"SELECT product_id, score FROM product_reviews WHERE {COUNTED}", folder):
        scores.setdefault(p, []).append(s)
    got = {r.product_id: r.median_score for r in model_jobs.approx_median_score_per_product(spark, folder).collect()}
    assert set(got) == set(scores)
    for p, values in scores.items():
        values.sort()
        n = len(values)
        allowed = {values[i - 1] for i in range(1, n + 1) if 0.49 * n - 1 <= i <= 0.51 * n + 1}
        assert got[p] in allowed, p


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    folder = data_dir(scale)
    counts = dict(duckdb_rows(f"SELECT user_id, count(*) FROM product_reviews WHERE {COUNTED} GROUP BY 1", folder))
    total = sum(counts.values())
    got = {r.user_id: r.est_reviews for r in model_jobs.approx_heavy_hitter_reviewers(spark, folder).collect()}
    assert {u for u, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[u] >= 0.0005 * total and abs(est - counts[u]) <= 0.0005 * total for u, est in got.items())


def test_minhash_candidates_estimate_overlap(spark):
    folder = data_dir("sf0.01")
    likes = duckdb_rows(f"SELECT DISTINCT user_id, product_id FROM product_reviews WHERE {COUNTED} AND score >= 4",
                        folder)
    sets = {}
    for u, p in likes:
        sets.setdefault(u, set()).add(p)
    got = model_jobs.approx_similar_users_minhash(spark, folder).collect()
    assert got
    errors = []
    for r in got:
        a, b = sets[r.user1], sets[r.user2]
        assert r.user1 < r.user2
        errors.append(abs(r.est_jaccard - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.15
    # Pairs with near-identical liked sets are almost always found.
    strong = {(u, v) for u in sets for v in sets if u < v and len(sets[u]) >= 3 and len(sets[v]) >= 3
              and len(sets[u] & sets[v]) / len(sets[u] | sets[v]) >= 0.8}
    found = {(r.user1, r.user2) for r in got}
    assert len(strong & found) >= 0.9 * len(strong)
