"""Recommenders judged by what their users liked afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity, companions, factorization

#: Reviews before this time are the past: 2013-01-01 UTC.
CUT = 1_356_998_400


def split_by_time(reviews: DataFrame, cut: int = CUT) -> tuple[DataFrame, DataFrame]:
    """Counted reviews before ``cut``, and those from it on. Rows that miss a product, user, score or time are in neither."""
    counted = reviews.where(counted_review())
    return counted.where(F.col("time") < cut), counted.where(F.col("time") >= cut)


def later_likes(past: DataFrame, future: DataFrame, min_score: int = 4) -> DataFrame:
    """``user_id, product_id``: products that users of the past liked later, and had not reviewed before."""
    known = past.select("user_id", "product_id").distinct()
    return (affinity.distinct_likes(future, min_score).select("user_id", "product_id")
            .join(known.select("user_id").distinct(), "user_id", "left_semi").join(known, ["user_id", "product_id"], "left_anti"))


def hits_per_user(targets: DataFrame, recommended: dict[str, DataFrame]) -> DataFrame:
    """``user_id, n_targets``, then ``n_<name>_recs, n_<name>_hits`` for each recommender: how many products it gave
    the user, and how many of these are targets. One row for each user with a target; no pair may repeat."""
    rows = targets.select("user_id", "product_id", F.lit("target").alias("kind"))
    for name, given in recommended.items():
        rows = rows.unionByName(given.select("user_id", "product_id", F.lit(name).alias("kind")))
    # All that is said about a user and a product meets in one row, so no recommender needs a join of its own.
    met = rows.groupBy("user_id", "product_id").agg(F.collect_set("kind").alias("kinds"))
    has = {name: F.array_contains("kinds", name) for name in ("target", *recommended)}
    counts = [F.count_if(has["target"]).alias("n_targets")]
    for name in recommended:
        counts += [F.count_if(has[name]).alias(f"n_{name}_recs"), F.count_if(has[name] & has["target"]).alias(f"n_{name}_hits")]
    return met.groupBy("user_id").agg(*counts).where("n_targets > 0")


def recommender_backtest(reviews: DataFrame, cut: int = CUT, min_score: int = 4, min_common: int = 3, k: int = 10) -> DataFrame:
    """How many products that both recommenders found in the reviews before ``cut`` each user liked afterwards.

    The recommenders see the past alone: similar users, factors and known products all come from it.
    """
    past, future = split_by_time(reviews, cut)
    targets = later_likes(past, future, min_score)
    users = targets.select("user_id").distinct()
    pairs = affinity.similar_users(past, min_score, min_common)
    return hits_per_user(targets, {
        "similar": companions.recommended_by_similar_users(past, pairs, min_score, k=k).join(users, "user_id", "left_semi"),
        "learned": factorization.predicted_top_products_per_user(past, k, only_users=users),
    })
