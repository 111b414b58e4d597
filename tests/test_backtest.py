"""Back-tests of the recommenders on made-up reviews, and against a plain count on the given ones."""

from pyspark.sql import functions as F

from reviewlens.operators import affinity, backtest, companions
from reviewlens.sources.tables import load_reviews
from tests.support import data_dir

# User, liked products before the cut, and after it.
PAST = {"A": "pqr", "B": "pqrs", "C": "pqs", "D": "z", "E": "pqrsz"}
FUTURE = {"A": "sp", "B": "y", "C": "r", "F": "r"}


def _reviews(spark, future=FUTURE, cut=100):
    rows = [(p, u, 5, t) for likes, t in ((PAST, cut - 1), (future, cut)) for u, products in likes.items() for p in products]
    rows += [("r", "E", 2, cut), ("q", "D", 5, None), ("", "D", 5, cut), ("x", "D", 3, cut)]
    return spark.createDataFrame(rows + rows[:4], "product_id string, user_id string, score int, time long")


def test_hits(spark):
    rows = {r.user_id: r for r in backtest.recommender_backtest(_reviews(spark), cut=100).collect()}
    # F has no past, D likes nothing new, and A knew p already.
    assert {u: (r.n_targets, r.n_similar_recs, r.n_similar_hits) for u, r in rows.items()} == {
        "A": (1, 1, 1), "B": (1, 0, 0), "C": (1, 1, 1)}
    assert all(r.n_learned_hits <= min(r.n_learned_recs, r.n_targets) for r in rows.values())
    # Everything unknown is recommended when there are so few products.
    assert (rows["A"].n_learned_recs, rows["A"].n_learned_hits, rows["B"].n_learned_recs) == (2, 1, 1)


def test_the_future_changes_no_recommendation(spark):
    first = backtest.recommender_backtest(_reviews(spark), cut=100)
    second = backtest.recommender_backtest(_reviews(spark, {"A": "xyz", "B": "pqxz", "C": "z"}), cut=100)
    given = [{r.user_id: (r.n_similar_recs, r.n_learned_recs) for r in df.collect()} for df in (first, second)]
    assert {u: given[0][u] for u in "ABC"} == {u: given[1][u] for u in "ABC"}


def test_equals_plain_count(spark):
    reviews = load_reviews(spark, data_dir("sf0.001"))
    cut = reviews.select(F.percentile("time", F.lit(0.6)).cast("long")).first()[0]
    past, future = set(), set()
    for r in reviews.where("product_id <> '' AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL").collect():
        if r.time < cut:
            past.add((r.user_id, r.product_id))
        elif r.score >= 4:
            future.add((r.user_id, r.product_id))
    targets = {(u, p) for u, p in future - past if any(u == v for v, _ in past)}
    before = reviews.where(F.col("time") < cut)
    similar = {(r.user_id, r.product_id) for r in companions.recommended_by_similar_users(before, affinity.similar_users(before)).collect()}
    want = {u: (sum(u == v for v, _ in targets), sum(u == v for v, _ in similar), sum(u == v for v, _ in similar & targets)) for u, _ in targets}
    got = {r.user_id: (r.n_targets, r.n_similar_recs, r.n_similar_hits) for r in backtest.recommender_backtest(reviews, cut).collect()}
    assert got == want and want
