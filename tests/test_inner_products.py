"""The search for the best inner products against scoring all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import inner_products


def _frame(spark, name, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"{name} int, features array<float>")


@pytest.mark.parametrize("head", [8, 64])
def test_equals_all_pairs(spark, monkeypatch, head):
    monkeypatch.setattr(inner_products, "PACK", 50)
    rng = np.random.default_rng(head)
    users = rng.normal(size=(300, 4)).astype(np.float32)
    items = (rng.normal(size=(500, 4)) * rng.lognormal(size=(500, 1))).astype(np.float32)
    items[100:200] = items[7]  # many equal scores
    items[200:210] = 0
    users[5] = 0
    seen = {(int(u), int(i)) for u, i in zip(rng.integers(0, 300, 2000), rng.integers(0, 500, 2000), strict=True)}
    seen |= {(0, i) for i in range(500) if i % 100}  # a user who knows nearly everything
    got = inner_products.best_unseen(_frame(spark, "user", users), _frame(spark, "item", items),
                                     spark.createDataFrame(sorted(seen), "user int, item int"), 5, 4, head).collect()
    found = {}
    for r in got:
        found.setdefault(r.user, set()).add(r.item)
    s = inner_products.scores(users.astype(float), items.astype(float))
    for u in range(300):
        open_items = [i for i in range(500) if (u, i) not in seen]
        assert found.get(u, set()) == set(sorted(open_items, key=lambda i: (-s[u, i], i))[:5]), u


def test_short_items_are_skipped(spark):
    """Users whose best items are long never meet the packs of short ones, and no plan pairs all with all."""
    rng = np.random.default_rng(1)
    items = np.concatenate([rng.normal(size=(64, 4)) * 10, rng.normal(size=(2000, 4)) * 0.1]).astype(np.float32)
    users = rng.normal(size=(500, 4)).astype(np.float32)
    frames = _frame(spark, "user", users), _frame(spark, "item", items)
    nothing = spark.createDataFrame([], "user int, item int")
    best = inner_products.best_unseen(*frames, nothing, 3, 4, 64)
    plan = best._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert best.agg(F.max("item")).first()[0] < 64 and best.count() == 1500


def test_no_items(spark):
    none = _frame(spark, "item", np.zeros((0, 4)))
    assert inner_products.best_unseen(_frame(spark, "user", np.ones((2, 4))), none, spark.createDataFrame([], "user int, item int"), 3, 4).count() == 0
