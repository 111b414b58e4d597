"""Learned factors: held-out accuracy, and recommendations against brute force."""

import numpy as np
from pyspark.sql import functions as F

from reviewlens.operators import factorization
from reviewlens.plans import model_jobs
from reviewlens.sources.tables import load_reviews
from tests.support import data_dir


def _rmse(df, pred, truth="rating"):
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col(truth)) ** 2))).first()[0]


def test_held_out_ratings_of_a_low_rank_matrix(spark):
    # Made-up ratings: rank-2 user and product factors plus a little noise.
    rng = np.random.default_rng(5)
    uf, pf = rng.normal(size=(200, 2)), rng.normal(size=(80, 2))
    rows = [(int(u), int(p), float(uf[u] @ pf[p] + 3 + rng.normal(scale=0.1)))
            for u in range(200) for p in range(80) if rng.random() < 0.3]
    ratings = spark.createDataFrame(rows, "user int, item int, rating float")
    train, test = ratings.randomSplit([0.8, 0.2], seed=3)
    model = factorization.fit_factors(train, rank=4, max_iter=15, reg=0.01)
    scored = model.transform(test).where(F.col("prediction").isNotNull())
    mean = train.agg(F.avg("rating")).first()[0]
    assert _rmse(scored, "prediction") < 0.3 * _rmse(scored.withColumn("m", F.lit(mean)), "m")


def test_factors_reproduce_observed_scores_better_than_the_mean(spark):
    reviews = load_reviews(spark, data_dir("sf0.01"))
    indexed, _, _ = factorization.indexed_ratings(factorization.user_product_ratings(reviews))
    model = factorization.fit_factors(indexed)
    fitted = model.transform(indexed)
    mean = indexed.agg(F.avg("rating")).first()[0]
    assert _rmse(fitted, "prediction") < _rmse(fitted.withColumn("m", F.lit(mean)), "m")


def test_factor_table_covers_users_and_products(spark):
    folder = data_dir("sf0.001")
    rows = model_jobs.rating_factorization(spark, folder).collect()
    kinds = {r.kind for r in rows}
    assert kinds == {"user", "product", "mean"}
    assert all(len(r.factors) == 10 for r in rows if r.kind != "mean")
    ids = [(r.kind, r.id) for r in rows]
    assert len(ids) == len(set(ids))


def test_recommendations_match_brute_force(spark):
    reviews = load_reviews(spark, data_dir("sf0.001"))
    indexed, users, products = factorization.indexed_ratings(factorization.user_product_ratings(reviews))
    model = factorization.fit_factors(indexed, rank=5, max_iter=5)
    got = factorization.top_unreviewed(model, indexed, users, products, k=3).collect()
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    pf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    uid = {r.user: r.user_id for r in users.collect()}
    pid = {r.item: r.product_id for r in products.collect()}
    seen = {(r.user, r.item) for r in indexed.select("user", "item").collect()}
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    for u, vec in uf.items():
        scores = sorted(((-float(vec @ pf[i]) - model.mean, pid[i]) for i in pf if (u, i) not in seen))
        want = [p for _, p in scores[:3]]
        mine = [r.product_id for r in sorted(by_user.get(uid[u], []), key=lambda r: r.rank)]
        assert len(mine) == len(want)
        # Scores computed in float32 may tie differently; compare the predicted values.
        mine_scores = sorted(-r.predicted_score for r in by_user.get(uid[u], []))
        assert np.allclose(mine_scores, [s for s, _ in scores[:3]], rtol=1e-4, atol=1e-5), (u, mine, want)


def test_every_liking_user_gets_one_cluster(spark):
    folder = data_dir("sf0.01")
    rows = model_jobs.user_taste_clusters(spark, folder).collect()
    users = [r.user_id for r in rows]
    assert len(users) == len(set(users))
    assert {r.cluster for r in rows} <= set(range(8))
    likers = load_reviews(spark, folder).where(
        "product_id <> '' AND user_id <> '' AND score >= 4").select("user_id").distinct().count()
    assert len(users) == likers
