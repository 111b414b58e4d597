"""Articles under several product ids, on made-up reviews."""

from reviewlens.operators import listings

SCHEMA = "product_id string, user_id string, score int, time long, summary string, text string"


def _rows(product, users, text="good"):
    return [(product, u, 5, 10, None, text) for u in users]


def test_articles_and_their_reviews(spark):
    rows = _rows("b", "abcd") + _rows("a", "abcd") + _rows("c", "bcd") + _rows("d", "cde")  # c shares 3 of 4 with a, d only 2 with c
    rows += _rows("e", "ab", "x") + _rows("f", "ab", "x")  # two users are too few
    rows += _rows("g", "aabbcc", "y") + _rows("h", "abcdefg", "y")  # 3 of 7 are less than half
    rows += [(None, "a", 5, 10, None, "z"), ("i", "a", 5, None, None, "z"), ("j", "a", 5, 10, None, ""), ("k", "a", 5, 10, "s", "z")]
    reviews = spark.createDataFrame(rows, SCHEMA)
    articles = listings.article_listings(reviews)
    assert {r.product_id: (r.article, r.n_listings) for r in articles.collect()} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), **{p: (p, 1) for p in "defghk"}}
    merged = [r.product_id for r in listings.reviews_by_article(reviews, articles).collect()]
    assert {p: merged.count(p) for p in "abcdgij"} == {"a": 4, "b": 0, "c": 0, "d": 3, "g": 3, "i": 1, "j": 1}


def test_no_reviews(spark):
    assert listings.article_listings(spark.createDataFrame([], SCHEMA)).count() == 0
