"""Scores without reviewer bias against the exact solution of the same equations, on made-up reviews."""

import random

import numpy as np
import pytest

from reviewlens.operators import fair_scores

SCHEMA = "product_id string, user_id string, score int"


def _exact(rows, shrink=5):
    users, products = sorted({u for _, u, _ in rows}), sorted({p for p, _, _ in rows})
    x = np.zeros((len(rows), len(users) + len(products)))
    for i, (p, u, _) in enumerate(rows):
        x[i, users.index(u)] = x[i, len(users) + products.index(p)] = 1
    y = np.array([s for _, _, s in rows], float)
    found = np.linalg.solve(x.T @ x + shrink * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return dict(zip(products, y.mean() + found[len(users):], strict=True))


def test_equals_the_exact_solution(spark):
    rng = random.Random(9)
    rows = [(f"p{int(rng.paretovariate(0.7)) % 40}", f"u{int(rng.paretovariate(0.5)) % 90}", rng.choice([1, 2, 4, 5, 5, 9])) for _ in range(1500)]
    odd = [(None, "u1", 1), ("", "u1", 1), ("p1", None, 1), ("p1", "", 1), ("p1", "u1", None)]
    got = {r.product_id: r for r in fair_scores.product_scores_without_reviewer_bias(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    want = _exact(rows)
    assert {p: r.fair_score for p, r in got.items()} == pytest.approx(want, rel=1e-7)
    own = [s for p, _, s in rows if p == "p1"]
    assert got["p1"].n_reviews == len(own) and got["p1"].avg_score == pytest.approx(sum(own) / len(own))


def test_no_reviews_and_equal_scores(spark):
    assert fair_scores.product_scores_without_reviewer_bias(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = fair_scores.product_scores_without_reviewer_bias(spark.createDataFrame([("p", "u", 4)], SCHEMA)).collect()
    assert tuple(row) == ("p", 1, 4.0, 4.0)
