"""Similar users kept current as reviews arrive, on made-up likes."""

from reviewlens.session import scratch_path
from reviewlens.streaming import jobs


def test_new_likes_meet_earlier_ones_without_reading_texts(spark, capsys):
    landing, state, checkpoint = (scratch_path(spark, p) for p in ("landing", "likes", "checkpoint"))
    for likes in ({"A": "pqr", "B": "pq"}, {"B": "qr", "C": "pq"}, {"C": "r"}):
        rows = [(f"{u}{p}", p, u, None, 0, 0, 5, 0, "", "") for u, products in likes.items() for p in products]
        spark.createDataFrame(rows, jobs.REVIEWS).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.start_similar_users(jobs.review_stream(spark, landing), state, checkpoint)
        query.awaitTermination()
    pairs = {(r.user1, r.user2): r.product_ids for r in jobs.current_similar_users(spark, state).collect()}
    assert pairs == dict.fromkeys([("A", "B"), ("A", "C"), ("B", "C")], ["p", "q", "r"])
    query.explain()
    plan = capsys.readouterr().out
    assert "score" in plan and "profile_name" not in plan
