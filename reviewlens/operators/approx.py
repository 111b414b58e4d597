"""Approximate analyses: distinct counts, medians, heavy hitters, MinHash pairs.

Sketches are mergeable aggregation buffers, so they follow the same partial
then final aggregation as exact counts but shuffle a bounded summary per
group instead of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity
from reviewlens.operators.activity import monthly_reviews

# log2 of the HLL sketch's bucket count: relative standard error about
# 1.04 / sqrt(2 ** 14) = 0.8%. Small groups stay in the sketch's exact list
# mode, so they cost a few bytes and are counted exactly.
HLL_LG_K = 14


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct values of ``col`` in a group (double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_users_per_month(reviews: DataFrame) -> DataFrame:
    """Per month: estimated distinct reviewers among counted reviews."""
    return monthly_reviews(reviews).groupBy("month").agg(distinct_estimate("user_id").alias("est_users"))


def approx_distinct_reviewers_per_product(reviews: DataFrame) -> DataFrame:
    """Per product: estimated distinct reviewers among counted reviews."""
    counted = reviews.where(counted_review(need_time=False))
    return counted.groupBy("product_id").agg(distinct_estimate("user_id").alias("est_reviewers"))


def approx_median_score_per_product(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: a score at the median within 1/accuracy of rank."""
    counted = reviews.where(counted_review(need_time=False))
    return counted.groupBy("product_id").agg(
        F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median_score"))


def heavy_hitter_reviewers(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Users writing at least ``share`` of all counted reviews, with their counts.

    Counts come from a grouped count with partial aggregation, which is exact
    and cheaper than a frequency sketch; the total is a scalar subquery.
    """
    counted = reviews.where(counted_review(need_time=False))
    total = counted.select(F.count(F.lit(1))).scalar()
    counts = counted.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("est_reviews"))
    return counts.where(F.col("est_reviews") >= F.lit(share) * total)


def minhash_signatures(likes: DataFrame, n_hashes: int) -> DataFrame:
    """``(user_id, i, h)``: the i-th MinHash of each user's liked-product set."""
    hashed = likes.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(n_hashes - 1))).alias("i"), "product_id")
    return hashed.groupBy("user_id", "i").agg(F.min(F.xxhash64("product_id", "i")).alias("h"))


def minhash_candidates(reviews: DataFrame, min_score: int = 4, min_liked: int = 3,
                       bands: int = 16, rows_per_band: int = 2, min_jaccard: float = 0.2,
                       block_size: int = affinity.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Candidate similar pairs by locality-sensitive hashing of liked-product sets.

    Users with at least ``min_liked`` likes get ``bands * rows_per_band``
    MinHashes; two users become candidates when all hashes of some band
    agree. Candidates carry the estimated Jaccard similarity (share of equal
    hashes) and the implied number of shared products, and are kept from
    ``min_jaccard`` up. A band bucket is paired like a product's likers,
    split into blocks, so a bucket shared by many users is no hot spot.
    """
    n_hashes = bands * rows_per_band
    likes = affinity.active_likers(affinity.distinct_likes(reviews, min_score), min_liked)
    sizes = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked"))
    sig = minhash_signatures(likes, n_hashes)
    band_keys = (sig.groupBy("user_id", (F.col("i") / rows_per_band).cast("int").alias("band"))
                 .agg(F.sort_array(F.collect_list(F.struct("i", "h"))).alias("part"))
                 .select(F.concat_ws(":", F.col("band").cast("string"),
                                     F.xxhash64(F.col("part.h")).cast("string")).alias("product_id"),
                         "user_id"))
    pairs = affinity.co_raters(band_keys, block_size).select("user1", "user2").distinct()
    profile = (sig.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("i", "h"))).alias("sig"))
               .join(sizes, "user_id"))
    p1 = profile.select(F.col("user_id").alias("user1"), F.col("sig.h").alias("h1"), F.col("n_liked").alias("n1"))
    p2 = profile.select(F.col("user_id").alias("user2"), F.col("sig.h").alias("h2"), F.col("n_liked").alias("n2"))
    same = F.aggregate(F.zip_with("h1", "h2", lambda x, y: F.when(x == y, 1).otherwise(0)),
                       F.lit(0), lambda acc, x: acc + x)
    jaccard = same / F.lit(float(n_hashes))
    scored = (pairs.join(p1, "user1").join(p2, "user2")
              .select("user1", "user2", jaccard.alias("est_jaccard"), "n1", "n2"))
    est_common = F.col("est_jaccard") * (F.col("n1") + F.col("n2")) / (F.lit(1.0) + F.col("est_jaccard"))
    return (scored.where(F.col("est_jaccard") >= min_jaccard)
            .select("user1", "user2", "est_jaccard", est_common.alias("est_common")))
