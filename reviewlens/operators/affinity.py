"""Similar users: pairs of reviewers who liked the same products.

A *like* is a counted review with ``score >= min_score``. Pairs come from a
self-join of likes on product, oriented ``user1 < user2`` in binary string
order, then grouped by pair.

Scale design:

* Likes are de-duplicated to one row per (product, user) before pairing, so
  repeat reviews never multiply pairs; the bag variant carries the row count
  ``m`` instead of repeating rows and weights a pair by ``m_left * m_right``.
* A product with n likers yields n(n-1)/2 pairs, which adaptive execution
  cannot foresee from input sizes. Each product's likers are therefore
  hashed into ``ceil(n / block_size)`` blocks, and the join key becomes
  (product, left block, right block): no task pairs more than about
  ``block_size`` x ``block_size`` users, however popular the product.
* For the distinct variant, users with fewer than ``min_common`` liked
  products cannot reach the threshold and are dropped before pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import counted_review

DEFAULT_BLOCK_SIZE = 2048


def liked(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Counted reviews (product, user and score present) scoring ``min_score`` or more."""
    return reviews.where(counted_review(need_time=False) & (F.col("score") >= min_score))


def distinct_likes(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """One row per (product_id, user_id) the user liked."""
    return liked(reviews, min_score).select("product_id", "user_id").distinct()


def like_counts(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """(product_id, user_id, m): how many like rows a user has for a product."""
    return liked(reviews, min_score).groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("m"))


def with_min_common(df: DataFrame, n: int = 3) -> DataFrame:
    """Keep pairs sharing at least ``n`` products."""
    return df.where(F.col("n_common") >= n)


def likers(reviews: DataFrame, min_score: int = 4, min_users: int = 2) -> DataFrame:
    """Products liked by at least ``min_users`` distinct users, with those users sorted."""
    return (
        distinct_likes(reviews, min_score)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_likers"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("n_likers") >= min_users)
    )


def user_liked_products(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Each user's distinct liked products, sorted, with their number."""
    return (
        distinct_likes(reviews, min_score)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_liked"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )


def active_likers(likes: DataFrame, min_common: int) -> DataFrame:
    """Restrict distinct likes to users with at least ``min_common`` liked products."""
    if min_common <= 1:
        return likes
    enough = (likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_common).select("user_id"))
    return likes.join(enough, "user_id", "left_semi")


def assign_blocks(likes: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Likes of products with two or more likers, with ``n_blocks`` and ``block``.

    A product with n likers gets ``ceil(n / block_size)`` blocks and each of
    its likers one block by hash of the user id. Single-liker products are
    dropped, since they pair no one.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    n_likers = likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_likers"))
    n_blocks = F.ceil(F.col("n_likers") / F.lit(block_size)).cast("int")
    shared = n_likers.where(F.col("n_likers") >= 2).select("product_id", n_blocks.alias("n_blocks"))
    return likes.join(shared, "product_id").withColumn(
        "block", F.pmod(F.xxhash64("user_id"), F.col("n_blocks")).cast("int"))


def pairs_in_blocks(keyed: DataFrame, weight: str | None = None) -> DataFrame:
    """(user1, user2, product_id) from blocked likes (see :func:`assign_blocks`).

    Block i of a product meets every block j >= i, so each pair of likers
    meets once, in the task of its two blocks.
    """
    extra = [weight] if weight else []
    left = keyed.select(
        "product_id", F.col("user_id").alias("u_left"),
        *[F.col(c).alias("w_left") for c in extra],
        F.col("block").alias("b_left"),
        F.explode(F.sequence(F.col("block"), F.col("n_blocks") - 1)).alias("b_right"),
    )
    right = keyed.select(
        "product_id", F.col("user_id").alias("u_right"),
        *[F.col(c).alias("w_right") for c in extra],
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("b_left"),
        F.col("block").alias("b_right"),
    )
    # Across two blocks each pair meets once; inside one block it meets twice.
    joined = left.join(right, ["product_id", "b_left", "b_right"]).where(
        (F.col("b_left") < F.col("b_right")) | (F.col("u_left") < F.col("u_right")))
    cols = [
        F.least("u_left", "u_right").alias("user1"),
        F.greatest("u_left", "u_right").alias("user2"),
        "product_id",
    ]
    if weight:
        cols.append((F.col("w_left") * F.col("w_right")).cast("long").alias(weight))
    return joined.select(*cols)


def co_raters(likes: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, weight: str | None = None) -> DataFrame:
    """Every (user1, user2, product_id) with both users among the product's likers.

    ``likes`` holds one row per (product_id, user_id); with ``weight`` set,
    that column is multiplied across the pair into ``weight``. Products with
    a single liker yield nothing. Hot products are split into user blocks.
    """
    return pairs_in_blocks(assign_blocks(likes, block_size), weight)


def pairs_between(left: DataFrame, right: DataFrame,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(user1, user2, product_id) for a liker in ``left`` and one in ``right``.

    Both inputs hold one row per (product_id, user_id), and no (product,
    user) is in both. Per product, each side is hashed into blocks of about
    ``block_size`` users and every left block meets every right block, so no
    task pairs more than about ``block_size`` x ``block_size`` users.
    """
    def sized(df: DataFrame, side: str) -> DataFrame:
        n = df.groupBy("product_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias(f"k_{side}"))
        return df.join(n, "product_id").withColumn(
            f"b_{side}", F.pmod(F.xxhash64("user_id"), F.col(f"k_{side}")).cast("int"))

    a, b = sized(left, "l"), sized(right, "r")
    ka = a.select("product_id", "k_l").distinct()
    kb = b.select("product_id", "k_r").distinct()
    a = a.join(kb, "product_id").select(
        "product_id", F.col("user_id").alias("u_left"), "b_l",
        F.explode(F.sequence(F.lit(0), F.col("k_r") - 1)).alias("b_r"))
    b = b.join(ka, "product_id").select(
        "product_id", F.col("user_id").alias("u_right"), "b_r",
        F.explode(F.sequence(F.lit(0), F.col("k_l") - 1)).alias("b_l"))
    joined = a.join(b, ["product_id", "b_l", "b_r"]).where(F.col("u_left") != F.col("u_right"))
    return joined.select(
        F.least("u_left", "u_right").alias("user1"),
        F.greatest("u_left", "u_right").alias("user2"),
        "product_id",
    )


def pair_overlap(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user pair: ``n_common`` and the sorted ``product_ids``.

    Without ``weight`` each (pair, product) row counts once; with it a
    product counts, and is listed, ``weight`` times.
    """
    if weight is None:
        return pairs.groupBy("user1", "user2").agg(
            F.count(F.lit(1)).alias("n_common"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
    repeated = F.array_repeat(F.col("product_id"), F.col(weight).cast("int"))
    return pairs.groupBy("user1", "user2").agg(
        F.sum(weight).cast("long").alias("n_common"),
        F.sort_array(F.flatten(F.collect_list(repeated))).alias("product_ids"),
    )


def similar_users(reviews: DataFrame, min_score: int = 4, min_common: int = 3,
                  distinct: bool = True, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """User pairs sharing ``min_common`` liked products: user1, user2, n_common, product_ids.

    ``distinct=True`` counts distinct products. ``distinct=False`` counts every
    pairing of the two users' like rows: a product liked in m rows by one
    user and n by the other counts m*n times and is listed m*n times.
    """
    if distinct:
        likes = active_likers(distinct_likes(reviews, min_score), min_common)
        overlap = pair_overlap(co_raters(likes, block_size))
    else:
        pairs = co_raters(like_counts(reviews, min_score), block_size, weight="m")
        overlap = pair_overlap(pairs, weight="m")
    return with_min_common(overlap, min_common).select("user1", "user2", "n_common", "product_ids")


def user_pair_overlap(reviews: DataFrame, min_score: int = 4,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every user pair with any liked product in common, with count and set."""
    return similar_users(reviews, min_score, min_common=1, block_size=block_size)


def co_rater_pairs(reviews: DataFrame, min_score: int = 4,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per (user1, user2, product_id) both users liked."""
    return co_raters(distinct_likes(reviews, min_score), block_size)


def similar_users_jaccard(reviews: DataFrame, min_score: int = 4, percent: int = 20,
                          block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """User pairs whose liked products have a Jaccard similarity of ``percent`` / 100 or more, ranked by it.

    The rank is taken over the distinct similarities, which are few, and joined back.
    """
    likes = distinct_likes(reviews, min_score)
    liked_by = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    common = co_raters(likes, block_size).groupBy("user1", "user2").agg(F.count(F.lit(1)).alias("n_common"))
    pairs = (common.join(liked_by.withColumnsRenamed({"user_id": "user1", "n": "n1"}), "user1")
             .join(liked_by.withColumnsRenamed({"user_id": "user2", "n": "n2"}), "user2")
             .select("user1", "user2", "n_common", (F.col("n1") + F.col("n2") - F.col("n_common")).alias("n_either"))
             .where(F.col("n_common") * 100 >= F.col("n_either") * percent)
             .withColumn("jaccard", F.col("n_common") / F.col("n_either")))
    ranks = pairs.select("jaccard").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("jaccard"))).cast("long"))
    return pairs.join(ranks, "jaccard").select("user1", "user2", "n_common", "n_either", "jaccard", "rank")


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Total order of user pairs: user1, then user2."""
    return pairs.orderBy("user1", "user2")


def similar_user_degree(pairs: DataFrame) -> DataFrame:
    """Per user in any pair: number of similar users and the largest overlap."""
    ends = pairs.select(F.explode(F.array("user1", "user2")).alias("user_id"), "n_common")
    return ends.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_similar"), F.max("n_common").cast("long").alias("max_common"))


def pair_overlap_histogram(overlap: DataFrame) -> DataFrame:
    """How many pairs share exactly n products, for each n."""
    return overlap.groupBy("n_common").agg(F.count(F.lit(1)).alias("n_pairs"))
