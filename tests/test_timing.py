"""Reviews that come together in time, on made-up reviews with results worked out by hand."""

import datetime

from reviewlens.operators import timing

DAY = 86_400


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "product_id string, user_id string, score int, time long")


def test_coordinated_reviewers(spark):
    span = 14 * DAY
    rows = [(p, "A", 1, i * span + 5) for i, p in enumerate("pqr s")]
    rows += [(p, "B", 5, i * span + 5 + span) for i, p in enumerate("pqr")]  # exactly at the limit
    rows += [(p, "C", 5, i * span + 6 + span) for i, p in enumerate("pqr")]  # a second beyond it for A, near B
    rows += [("p", "A", 1, 5), ("p", "D", 5, None), ("q", "D", 5, 0), ("r", "D", None, 0), ("p", "a", 3, 5), ("q", "a", 3, span), ("q", "a", 2, span + 1)]
    got = {(r.user1, r.user2): (r.n_common, r.product_ids) for r in timing.coordinated_reviewers(_reviews(spark, rows)).collect()}
    assert got == {("A", "B"): (3, ["p", "q", "r"]), ("B", "C"): (3, ["p", "q", "r"])}


def test_review_bursts(spark):
    # 2,800 days in all, and 20 posts of p: a span needs one post at least by pace, and three users.
    quiet = [("p", f"Q{i}", 5, i * 200 * DAY) for i in range(13)] + [("x", "X", 5, 2799 * DAY)]
    first = [("p", "A", 5, 1000 * DAY), ("p", "A", 1, 1000 * DAY + 9), ("p", "B", 5, 1010 * DAY), ("p", "C", 5, 1013 * DAY)]
    chained = [("p", "A", 5, 1020 * DAY), ("p", "D", 5, 1023 * DAY)]  # with C on day 1013
    two_users = [("y", u, 5, d * DAY) for u in "AB" for d in (5, 6, 7)]
    got = timing.review_bursts(_reviews(spark, quiet + first + first[:1] + chained + two_users)).collect()
    day = datetime.date(1970, 1, 1) + datetime.timedelta(1000)
    assert [tuple(r) for r in got] == [("p", day, day + datetime.timedelta(23), 6, 5)]


def test_no_reviews(spark):
    none = _reviews(spark, [])
    assert timing.coordinated_reviewers(none).count() == 0 and timing.review_bursts(none).count() == 0
