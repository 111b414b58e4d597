"""Closed product sets against every group of users, on made-up likes."""

import random
from itertools import combinations

import pytest

from reviewlens.operators import product_sets


def _plain(likes):
    """All common sets of three or more users, by closing the users' sets under intersection."""
    common = {frozenset.intersection(*(likes[u] for u in g)) for g in combinations(likes, 3)}
    while True:
        more = common | {a & b for a in common for b in common}
        if more == common:
            break
        common = more
    return {tuple(sorted(s)): sum(s <= mine for mine in likes.values()) for s in common if len(s) >= 3}


@pytest.mark.parametrize("task_rows", [0, 30, 100_000])
def test_equals_all_groups(spark, monkeypatch, task_rows):
    monkeypatch.setattr(product_sets, "TASK_ROWS", task_rows)
    rng = random.Random(task_rows)
    tastes = [rng.sample("abcdefghijkl", 6) for _ in range(3)]
    likes = {f"U{i}": frozenset(rng.sample(rng.choice(tastes), rng.randint(1, 6))) | set(rng.sample("xyz", 1)) for i in range(14)}
    likes["BUSY"] = frozenset("abcdefghijklxyz")
    rows = [(p, u, 5) for u, products in likes.items() for p in products] + [("a", "U0", 2), ("", "U1", 5), ("a", "BUSY", 4)]
    found = product_sets.frequent_product_sets(spark.createDataFrame(rows, "product_id string, user_id string, score int")).collect()
    assert {tuple(r.product_ids): r.n_users for r in found} == _plain(likes)
    assert len(found) == len(_plain(likes)) and all(r.n_products == len(r.product_ids) for r in found)


def test_no_reviews(spark):
    empty = spark.createDataFrame([], "product_id string, user_id string, score int")
    assert product_sets.frequent_product_sets(empty).count() == 0
