"""User groups kept current as reviews arrive, on made-up likes."""

from reviewlens.session import scratch_path
from reviewlens.streaming import jobs

# Each batch's likes; a third common product makes two users similar.
BATCHES = [
    {"D": "pqr", "E": "pqr", "A": "xy"},          # D and E
    {"B": "xyz", "A": "z"},                       # A and B
    {"D": "xy", "B": "w"},                        # two products are not enough
    {"D": "z", "Z": "pq"},                        # D meets A and B: one group of four
    {"D": "z", "Z": "r"},                         # a like again, and a newcomer
]
GROUPS = [
    {"D": "D", "E": "D"}, {"D": "D", "E": "D", "A": "A", "B": "A"}, {"D": "D", "E": "D", "A": "A", "B": "A"},
    dict.fromkeys("ABDE", "A"), dict.fromkeys("ABDEZ", "A"),
]


def test_groups_merge_over_restarts(spark):
    landing, state, checkpoint = (scratch_path(spark, p) for p in ("landing", "groups", "checkpoint"))
    for likes, want in zip(BATCHES, GROUPS, strict=True):
        rows = [(f"{u}{p}", p, u, None, 0, 0, 5, 0, "", "") for u, products in likes.items() for p in products]
        spark.createDataFrame(rows, jobs.REVIEWS).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_user_components(jobs.review_stream(spark, landing), state, checkpoint, compact_every=2).awaitTermination()
        assert {r.user_id: r.component for r in jobs.current_user_components(spark, state).collect()} == want
