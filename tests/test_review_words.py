"""Complaint words and predicted likes, on made-up reviews."""

import math
import random
import re

from reviewlens.operators import review_words

CUT = 1_356_998_400
SCHEMA = "id string, product_id string, user_id string, score int, time long, summary string, text string"


def test_complaint_words(spark):
    rows = [("1", "p", u, 1, 0, "Broken!", "ÄRGER über1über") for u in "abc"]
    rows += [("2", "p", "d", 3, None, None, None), ("3", "p", "a", 5, 0, "broken", "fine"), ("4", "p", "e", 5, 0, "über", "fine")]
    rows += [("5", "q", u, 2, 0, "bad", None) for u in "ab"] + [("6", "r", u, 2, 0, None, "bad") for u in "abc"] + [("7", "p", "", 1, 0, "x", "x")]
    got = {tuple(r) for r in review_words.complaint_words_per_product(spark.createDataFrame(rows + rows[:4], SCHEMA)).collect()}
    assert got == {("p", "ärger", 3, 0.75, 0.0, 1), ("p", "broken", 3, 0.75, 0.5, 2), ("p", "über", 3, 0.75, 0.5, 2), ("r", "bad", 3, 1.0, 0.0, 1)}


def test_more_text_is_counted_in_more_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(review_words, "PART_BYTES", 100)
    rows = [(f"{p}{u}", f"p{p}", u, 1, 0, None, "broken") for p in range(50) for u in "abc"]  # 900 bytes
    words = review_words.complaint_words_per_product(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in words.collect()} == {(f"p{p}", "broken", 3, 1.0, 0.0, 1) for p in range(50)}
    words.explain()
    assert re.search(r"hashpartitioning\(product_id#\d+, 10\), REPARTITION_BY_NUM", capsys.readouterr().out)


def _reviews(signal):
    """Reviews of random words, with a word at the end that tells likes from the others if ``signal`` is set."""
    rng = random.Random(5)
    for i in range(6000):
        score = rng.choice([1, 3, 4, 5, 5, 5])
        text = " ".join("w" + "abcdefghij"[rng.randrange(10)] * rng.randint(1, 40) for _ in range(12))
        yield str(i), "p", "u", score, CUT + (i % 3 - 1) * 1000, None, text + (" zzyes" if score > 3 else " zzno") * signal


def test_predicted_likes(spark):
    plain = review_words.like_prediction_from_text(spark.createDataFrame(list(_reviews(False)), SCHEMA)).collect()
    past = [r[3] > 3 for r in _reviews(False) if r[4] < CUT]
    share = sum(past) / len(past)

    def loss(pairs):
        return -sum(math.log(p if y else 1 - p) for y, p in pairs) / len(plain)

    assert len(plain) == 4000
    assert loss((r.liked, r.p_liked) for r in plain) <= 1.02 * loss((r.liked, share) for r in plain)
    told = review_words.like_prediction_from_text(spark.createDataFrame(list(_reviews(True)), SCHEMA)).collect()
    assert sum((r.p_liked > 0.5) == r.liked for r in told) >= 0.99 * len(told)


def test_nothing_to_learn_from(spark):
    rows = [("1", "p", "u", 5, CUT, None, None), ("2", "p", "u", None, CUT, "a", "b")]
    assert [tuple(r) for r in review_words.like_prediction_from_text(spark.createDataFrame(rows, SCHEMA)).collect()] == [("1", "p", "u", CUT, True, 0.5)]
    assert review_words.complaint_words_per_product(spark.createDataFrame([], SCHEMA)).count() == 0
