"""Rankings as known on earlier days, against rankings of what had landed by then."""

import random

from pyspark.sql import functions as F

from reviewlens.operators import history, ranking

JAN = 1_200_000_000


def test_landing_day(spark):
    rows = spark.createDataFrame([("landing/2008-09-29/a.tsv",), ("a/b",), ("x//y",), ("file",)], "f string")
    assert [r[0] for r in rows.select(history.landing_day("f")).collect()] == ["2008-09-29", "", "", ""]


def test_every_day_equals_the_ranking_of_what_had_landed(spark):
    rng = random.Random(6)
    days = [f"d{i:02}" for i in range(12)]
    rows = [(rng.choice(days), rng.choice("abcdefghij"), "u", rng.randint(1, 5), JAN + rng.choice([0, 0, 40]) * 86_400) for _ in range(160)]
    rows += [("d00", "a", "u", None, JAN), ("d01", "", "u", 5, JAN), ("d02", "a", "u", 5, None)]
    reviews = spark.createDataFrame(rows, "landing_day string, product_id string, user_id string, score int, time long")
    saved = history.monthly_top_as_known(reviews, k=3).persist()
    for day in days:
        want = ranking.top_products_per_month(reviews.where(F.col("landing_day") <= day), k=3)
        got = history.as_known_on(saved, day)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect())), day
    runs = saved.groupBy("month", "product_id", "avg_score", "rank", "valid_to").count()
    assert runs.where("count > 1").count() == 0
    # A run never goes on in the next row.
    after = saved.select("month", "product_id", "avg_score", "rank", F.col("valid_to").alias("valid_from")).where("valid_from IS NOT NULL")
    assert saved.join(after, ["month", "product_id", "avg_score", "rank", "valid_from"]).count() == 0
    saved.unpersist()
