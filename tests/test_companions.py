"""Hand-computed companions, suggestions and similarities of made-up likes."""

from reviewlens.operators import affinity, companions

LIKES = {"A": "pqr", "B": "pqrs", "C": "pqs", "D": "z", "E": "pqrsz"}


def _reviews(spark, extra=()):
    rows = [(p, u, 5) for u, products in LIKES.items() for p in products] + list(extra)
    return spark.createDataFrame(rows, "product_id string, user_id string, score int")


def test_products_liked_together(spark):
    rows = companions.products_liked_together(_reviews(spark, [("p", "A", 4), ("q", "D", 2)])).collect()
    got = {(r.product_id, r.also_liked_id): (r.n_common, round(r.share, 6), round(r.lift, 6)) for r in rows}
    assert got == {
        ("p", "q"): (4, 1.0, 1.25), ("q", "p"): (4, 1.0, 1.25),
        ("p", "r"): (3, 0.75, 1.25), ("r", "p"): (3, 1.0, 1.25), ("q", "r"): (3, 0.75, 1.25), ("r", "q"): (3, 1.0, 1.25),
        ("p", "s"): (3, 0.75, 1.25), ("s", "p"): (3, 1.0, 1.25), ("q", "s"): (3, 0.75, 1.25), ("s", "q"): (3, 1.0, 1.25)}


def test_recommendations(spark):
    reviews = _reviews(spark, [("s", "A", 1)])
    rows = companions.recommended_by_similar_users(reviews, affinity.similar_users(reviews)).collect()
    # A knows s already; C is similar to B and E, who both like r.
    assert [(r.user_id, r.product_id, r.n_supporters, r.strength, r["rank"]) for r in rows] == [("C", "r", 2, 6, 1)]


def test_jaccard_ranks(spark):
    rows = affinity.similar_users_jaccard(_reviews(spark)).collect()
    got = {(r.user1, r.user2): (r.n_common, r.n_either, r["rank"]) for r in rows}
    assert got == {("B", "E"): (4, 5, 1), ("A", "B"): (3, 4, 2), ("B", "C"): (3, 4, 2), ("A", "E"): (3, 5, 3),
                   ("C", "E"): (3, 5, 3), ("A", "C"): (2, 4, 4), ("D", "E"): (1, 5, 5)}
