"""Products that go together, and products to suggest, from what reviewers like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity, ranking


def _without_busiest(likes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The likes of the user who has most, and everyone else's."""
    busiest = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "user_id").limit(1).select("user_id")
    return likes.join(busiest, "user_id", "left_semi"), likes.join(busiest, "user_id", "left_anti")


def _product_pairs(likes: DataFrame) -> DataFrame:
    """``product1, product2, user_id`` for each two products that a user likes."""
    swapped = likes.select(F.col("user_id").alias("product_id"), F.col("product_id").alias("user_id"))
    return affinity.co_raters(swapped).select(
        F.col("user1").alias("product1"), F.col("user2").alias("product2"), F.col("product_id").alias("user_id"))


def _common_likers(pairs: DataFrame, own: DataFrame, min_common: int) -> DataFrame:
    """``product1, product2, n_common`` from everyone else's pairs, and the busiest user as ``own`` if that one likes both too."""
    counted = pairs.groupBy("product1", "product2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common - 1)
    both = F.when(F.col("own1") == F.col("own2"), F.col("own1"))
    return (counted.join(own.select(F.col("product_id").alias("product1"), F.col("user_id").alias("own1")), "product1", "left")
            .join(own.select(F.col("product_id").alias("product2"), F.col("user_id").alias("own2")), "product2", "left")
            .select("product1", "product2", (F.col("n") + both.isNotNull().cast("long")).alias("n_common"), both.alias("own"))
            .where(F.col("n_common") >= min_common))


def pairs_with_likers(likes: DataFrame, min_common: int = 3) -> DataFrame:
    """``product1, product2, user_id``: who likes both, for pairs with ``min_common`` (two or more) common likers.

    As in :func:`products_liked_together`, the products of the busiest user are never paired among themselves.
    """
    own, others = _without_busiest(likes)
    pairs = _product_pairs(others)
    common = _common_likers(pairs, own, min_common)
    return pairs.join(common, ["product1", "product2"], "left_semi").unionByName(
        common.where("own IS NOT NULL").select("product1", "product2", F.col("own").alias("user_id")))


def products_liked_together(reviews: DataFrame, min_score: int = 4, min_common: int = 3) -> DataFrame:
    """Ordered pairs of products with at least ``min_common`` common likers, their share and lift.

    ``share`` is the part of the first product's likers who like the second one too;
    ``lift`` compares it with the part of all likers who like the second.

    Pairing all products of one very active user would cost the square of their number. So the
    user with most likes is left out of the pairing: a pair that needs ``min_common`` likers has all but
    one of them among the others. That user is added to the pairs found.
    """
    likes = affinity.distinct_likes(reviews, min_score)
    n_likers = likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_likers"))
    likes = likes.join(n_likers.where(F.col("n_likers") >= min_common).select("product_id"), "product_id", "left_semi")
    own, others = _without_busiest(likes)
    pairs = _common_likers(_product_pairs(others), own, min_common)
    both = F.explode(F.array(F.struct(F.col("product1").alias("product_id"), F.col("product2").alias("also_liked_id")),
                             F.struct(F.col("product2").alias("product_id"), F.col("product1").alias("also_liked_id"))))
    ordered = pairs.select(both.alias("p"), "n_common").select("p.*", "n_common")
    n_users = affinity.distinct_likes(reviews, min_score).agg(F.count_distinct("user_id")).first()[0]
    return (ordered.join(n_likers, "product_id")
            .join(n_likers.withColumnsRenamed({"product_id": "also_liked_id", "n_likers": "also_likers"}), "also_liked_id")
            .select("product_id", "also_liked_id", "n_common", (F.col("n_common") / F.col("n_likers")).alias("share"),
                    (F.col("n_common") * F.lit(float(n_users)) / (F.col("n_likers") * F.col("also_likers"))).alias("lift")))


def recommended_by_similar_users(reviews: DataFrame, pairs: DataFrame, min_score: int = 4, min_supporters: int = 2,
                                 k: int = 10) -> DataFrame:
    """Products that a user's similar users like and the user has not reviewed, ranked by strength.

    ``pairs`` holds ``user1, user2, n_common``. A product needs ``min_supporters`` similar users who like it; its strength
    is the sum of what the user has in common with them. The ``k`` highest strengths per user stay, with ties.

    A very active reviewer likes a large part of all products and is similar to many users, which would give most of the
    joined rows. But of two or more supporters, at least one is someone else. So the products come from
    the others, and the busiest reviewer's support is added to those found.
    """
    both = F.explode(F.array(F.struct(F.col("user1").alias("user_id"), F.col("user2").alias("supporter")),
                             F.struct(F.col("user2").alias("user_id"), F.col("user1").alias("supporter"))))
    similar = pairs.select(both.alias("p"), "n_common").select("p.*", "n_common")
    liked = affinity.distinct_likes(reviews, min_score).withColumnRenamed("user_id", "supporter")
    known = reviews.where(counted_review(need_time=False)).select("user_id", "product_id").distinct()
    busiest = F.broadcast(liked.groupBy("supporter").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "supporter").limit(
        1 if min_supporters > 1 else 0).select("supporter"))
    supported = similar.join(liked.join(busiest, "supporter", "left_anti"), "supporter").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_common").alias("common")).where(F.col("n") >= min_supporters - 1)
    near = similar.join(busiest, "supporter", "left_semi").select("user_id", F.col("n_common").alias("own_common"))
    own = liked.join(busiest, "supporter", "left_semi").select("product_id", F.lit(1).alias("own"))
    added = F.col("own").isNotNull() & F.col("own_common").isNotNull()
    counted = supported.join(near, "user_id", "left").join(own, "product_id", "left").select(
        "user_id", "product_id", (F.col("n") + added.cast("long")).alias("n_supporters"),
        (F.col("common") + F.when(added, F.col("own_common")).otherwise(0)).alias("strength")).where(F.col("n_supporters") >= min_supporters)
    new = counted.join(known, ["user_id", "product_id"], "left_anti")
    return ranking.top_k_with_ties(new, "user_id", "strength", k).select(
        "user_id", "product_id", "n_supporters", "strength", "rank")
