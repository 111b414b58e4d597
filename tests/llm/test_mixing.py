"""Source mixing: targets by repeated sharing, shares met, same result in every run."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import mixing
from tests.llm.support import ODD_TEXTS, frame


def _shared_out(sizes, weights, cap):
    """Share by weight; what exceeds a cap goes to the others, again and again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if shares[s] > cap * sizes[s]]
        if not over:
            return full | shares
        full |= {s: cap * sizes[s] for s in over}


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    sources = ["b", "a", None, "é", "a ", "Z", "tiny"]
    rows = [("w " * rng.randint(0, 40), rng.choices(sources, [50, 9, 9, 9, 9, 9, 1])[0]) for _ in range(600)]
    rows += [(t, "odd") for t in ODD_TEXTS[:10]]
    docs = frame(spark, [r[0] for r in rows], [r[1] for r in rows])

    def run(table):
        plan = mixing.plan_mix(table)
        taken = mixing.with_copies(table, plan).select("doc_id", "source", mixing.n_words("text").alias("size"), "_mix.*")
        return sorted(taken.collect(), key=lambda r: r.doc_id)

    got = run(docs)
    sizes: dict = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    targets = _shared_out(sizes, (5, 2, 1), 3)
    assert [r.doc_id for r in got] == list(range(len(rows)))
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(size, round(targets[source], 6))}
        assert abs(sum(r["size"] * r.copies for r in own) - targets[source]) <= 21
        assert all(0 <= r.copies <= 3 for r in own)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert run(docs.repartition(11)) == got


def test_mixed_rows_repeat_and_keep_their_columns(spark):
    docs = frame(spark, ["a b c d", "e f", "g"], ["x", "y", "z"]).withColumn("size", F.lit("own"))
    for name in ("_plan", "_source", "_mix", "_copy", "_COPY_"):
        docs = docs.withColumn(name, F.lit("own"))
    rows = mixing.mixed(docs).collect()
    assert mixing.mixed(docs).columns == docs.columns
    assert {r.doc_id for r in rows} <= {0, 1, 2} and all(r["size"] == "own" for r in rows)
    assert mixing.mixed(frame(spark, [])).count() == 0
    assert mixing.mixed(frame(spark, [None, ""], ids=[None, None])).count() == 2


def test_running_total_over_partitions(spark):
    values = spark.range(500).select(F.pmod(F.col("id") * 7919, F.lit(500)).alias("k"), F.lit(2).alias("v")).repartition(9)
    rows = mixing.running_total(values, [F.col("k")], "v", "total").collect()
    assert {r.k: r.total for r in rows} == {k: 2 * (k + 1) for k in range(500)}
