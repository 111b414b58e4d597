"""Hand-computed cases for the ranking and similar-users rules."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import affinity, ranking
from reviewlens.schema import REVIEWS


def reviews(spark, rows):
    """Review rows from (user_id, product_id, score, time); other columns are made up."""
    full = [(f"r{i}", p, u, f"name {u}", 0, 0, s, t, "summary", "text") for i, (u, p, s, t) in enumerate(rows)]
    return spark.createDataFrame(full, REVIEWS)


# Made-up reviews: ties at the top, ids that sort as text ("U10" < "U2"),
# leading zeros, a repeat review and a time at a month boundary.
SMALL = [
    ("U2", "A", 5, 946684800), ("U10", "A", 5, 946684800),
    ("U2", "B", 5, 946684800), ("U10", "B", 5, 946684800),
    ("U2", "007", 4, 946684800), ("U10", "007", 4, 946684800),
    ("U3", "007", 3, 946684800),
    ("U3", "D", 1, 949359600),
    ("U3", "A", 5, 949363200), ("U3", "A", 4, 949363200),
    ("U3", "B", 4, 949363200),
]


def as_set(df, *cols):
    return {tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in df.collect()}


def test_monthly_top_keeps_ties_and_truncates(spark):
    got = as_set(ranking.top_products_per_month(reviews(spark, SMALL), k=2), "month", "product_id", "avg_score", "rank")
    assert got == {("200001", "A", 5.0, 1), ("200001", "B", 5.0, 1), ("200001", "007", 3.666, 2),
                   ("200002", "A", 4.5, 1), ("200002", "B", 4.0, 2)}


def test_monthly_top_rounded_half_up(spark):
    got = as_set(ranking.top_products_per_month(reviews(spark, SMALL), k=2, rounding="half_up"),
                 "month", "product_id", "avg_score")
    assert ("200001", "007", 3.667) in got


def test_month_in_another_zone(spark):
    utc = as_set(ranking.top_products_per_month(reviews(spark, SMALL), k=5), "month", "product_id")
    rome = as_set(ranking.top_products_per_month(reviews(spark, SMALL), k=5, tz="Europe/Rome"), "month", "product_id")
    assert ("200001", "D") in utc and ("200002", "D") in rome


def test_session_time_zone_never_matters(spark):
    df = reviews(spark, SMALL)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = as_set(ranking.top_products_per_month(df, k=5), "month", "product_id")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == as_set(ranking.top_products_per_month(df, k=5), "month", "product_id")


def test_user_top_averages_repeat_reviews(spark):
    got = as_set(ranking.top_products_per_user(reviews(spark, SMALL), k=2), "user_id", "product_id", "avg_score")
    want = {(u, p, a) for u in ("U10", "U2") for p, a in (("A", 5.0), ("B", 5.0), ("007", 4.0))}
    want |= {("U3", "A", 4.5), ("U3", "B", 4.0)}
    assert got == want


def test_similar_users_distinct_and_bag(spark):
    df = reviews(spark, SMALL)
    q7 = as_set(affinity.similar_users(df), "user1", "user2", "n_common", "product_ids")
    assert q7 == {("U10", "U2", 3, ("007", "A", "B"))}
    q8 = {(r.user1, r.user2, r.n_common, tuple(r.product_ids)) for r in affinity.similar_users(df, distinct=False).collect()}
    assert q8 == {("U10", "U2", 3, ("007", "A", "B")), ("U10", "U3", 3, ("A", "A", "B")),
                  ("U2", "U3", 3, ("A", "A", "B"))}
    q9 = {(r.user1, r.user2, tuple(r.product_ids)) for r in affinity.user_pair_overlap(df).collect()}
    assert q9 == {("U10", "U2", ("007", "A", "B")), ("U10", "U3", ("A", "B")), ("U2", "U3", ("A", "B"))}


@pytest.mark.parametrize("fours,fives,floor,half_up", [(49, 1, 4.019, 4.02), (77, 3, 4.037, 4.038)])
def test_three_decimal_averages(spark, fours, fives, floor, half_up):
    rows = [("U1", "P", 4, 946684800)] * fours + [("U1", "P", 5, 946684800)] * fives
    df = reviews(spark, rows)
    assert ranking.top_products_per_user(df, k=1).first().avg_score == floor
    assert ranking.top_products_per_user(df, k=1, rounding="half_up").first().avg_score == half_up


def test_ids_keep_case_spaces_and_punctuation(spark):
    rows = [("U1", "p&1", 5, 0), ("u1", "p&1", 5, 0), ("U1", "P&1", 5, 0), ("U1", "p&1 ", 5, 0),
            ("U 1", "p,1", 5, 0)]
    got = as_set(ranking.top_products_per_user(reviews(spark, rows), k=10), "user_id", "product_id")
    assert got == {(u, p) for u, p, _, _ in rows}


def test_empty_and_single_liker_inputs_give_empty_pairs(spark):
    empty = affinity.similar_users(reviews(spark, []))
    assert empty.count() == 0
    assert [f.name for f in empty.schema] == ["user1", "user2", "n_common", "product_ids"]
    lonely = reviews(spark, [("U1", "A", 5, 0), ("U2", "B", 5, 0), ("U3", "C", 4, 0)])
    assert affinity.user_pair_overlap(lonely).count() == 0


def test_partitioning_does_not_change_results(spark):
    df = reviews(spark, SMALL * 3 + [("U4", "A", 2, 949363200)])
    for fn in (lambda d: ranking.top_products_per_month(d, k=2),
               lambda d: ranking.top_products_per_user(d, k=2),
               lambda d: affinity.similar_users(d, distinct=False)):
        one = sorted(map(str, fn(df.coalesce(1)).collect()))
        seven = sorted(map(str, fn(df.repartition(7)).collect()))
        assert one == seven


def test_hot_product_is_split_into_blocks(spark):
    # Made-up skew: 2,000 users who all like the same three products.
    users = [f"U{i:04d}" for i in range(2000)]
    rows = [(u, p, 5, 0) for u in users for p in ("X", "Y", "Z")]
    pairs = affinity.similar_users(reviews(spark, rows), block_size=300)
    assert pairs.count() == 2000 * 1999 // 2
    assert pairs.where(F.col("n_common") != 3).count() == 0
    assert pairs.where(F.col("user1") >= F.col("user2")).count() == 0


def test_blocked_pairs_equal_plain_pairs(spark):
    rows = [(f"U{i}", f"P{i % 7}", 4 + i % 2, 0) for i in range(300)] + [(f"U{i}", "P0", 5, 0) for i in range(120)]
    df = reviews(spark, rows)
    likes = affinity.distinct_likes(df)
    small = sorted(map(tuple, affinity.co_raters(likes, block_size=7).collect()))
    whole = sorted(map(tuple, affinity.co_raters(likes, block_size=10**6).collect()))
    assert small == whole
    half = likes.where(F.col("user_id") < "U2")
    rest = likes.where(F.col("user_id") >= "U2")
    across = sorted(map(tuple, affinity.pairs_between(half, rest, block_size=5).collect()))
    within = set(affinity.co_raters(half, 10**6).collect()) | set(affinity.co_raters(rest, 10**6).collect())
    assert across == sorted(tuple(r) for r in whole if r not in within)


def test_top_k_is_contained_in_top_k_plus_one(spark):
    df = reviews(spark, SMALL)
    five = as_set(ranking.top_products_per_month(df, k=2), "month", "product_id", "rank")
    six = {r for r in as_set(ranking.top_products_per_month(df, k=3), "month", "product_id", "rank") if r[2] <= 2}
    assert five == six


def test_tiers_explode_to_ranked_rows(spark):
    df = reviews(spark, SMALL)
    tiers = ranking.top_products_per_month(df, k=2, tiers=True)
    exploded = as_set(tiers.select("month", F.explode("product_ids").alias("product_id"), "avg_score", "rank"),
                      "month", "product_id", "avg_score", "rank")
    assert exploded == as_set(ranking.top_products_per_month(df, k=2), "month", "product_id", "avg_score", "rank")
    nested = ranking.nest_tiers(tiers, "month").where("month = '200001'").first().tiers
    assert [t.rank for t in nested] == [1, 2] and nested[0].product_ids == ["A", "B"]


def test_distinct_pairs_are_contained_in_row_pairs(spark):
    import os

    from reviewlens.sources.tables import load_reviews

    df = load_reviews(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    distinct = as_set(affinity.similar_users(df), "user1", "user2")
    bag = {(r.user1, r.user2): r.n_common for r in affinity.similar_users(df, distinct=False).collect()}
    assert distinct <= set(bag)
    assert len(bag) > len(distinct)


def test_sorts_give_total_orders(spark):
    df = reviews(spark, SMALL)
    ranked = ranking.sort_ranking(ranking.top_products_per_month(df, k=3), "month").collect()
    keys = [(r.month, -r.avg_score, r.product_id) for r in ranked]
    assert keys == sorted(keys)
    pairs = affinity.sort_pairs(affinity.user_pair_overlap(df)).collect()
    assert [(r.user1, r.user2) for r in pairs] == sorted((r.user1, r.user2) for r in pairs)
