"""Articles that are listed under several product ids with the same reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity, graph
from reviewlens.session import checkpoint_root

_REVIEW = ["user_id", "time", "score", "summary", "text"]


def article_listings(reviews: DataFrame, min_users: int = 3) -> DataFrame:
    """``product_id, article, n_listings``: every product with the smallest id of its article, and the number of its ids.

    Two products are the same article if at least half of their distinct reviews are on both, and these are by ``min_users``
    users or more; chains of such products are one article too. A review is its user, time, score, summary and text.

    Products with exactly the same reviews are taken as one before any are compared, so an article listed a thousand times
    makes no pairs among its copies. Of the others, those pairs are counted that share a review and are near enough in size.
    """
    checkpoint_root(reviews.sparkSession)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*_REVIEW)), 256))
    distinct = reviews.where(counted_review() & F.col("text").isNotNull() & (F.col("text") != "")).select(
        "product_id", F.struct(digest.alias("digest"), "user_id").alias("review")).distinct().checkpoint()
    # Sets of reviews are equal if these are, whatever the order of their rows.
    same = [F.count(F.lit(1)), F.sum(F.xxhash64("review").cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), "review"))]
    products = distinct.groupBy("product_id").agg(F.struct(*(c.alias(f"c{i}") for i, c in enumerate(same))).alias("reviews")).checkpoint()
    users = distinct.select("product_id", "review.user_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    able = products.join(users.where(F.col("n") >= min_users), "product_id", "left_semi")
    first = able.groupBy("reviews").agg(F.min("product_id").alias("first")).checkpoint()
    copies = able.join(first, "reviews").where("product_id <> first").select(F.col("product_id").alias("a"), F.col("first").alias("b"))

    listing = first.select(F.col("first").alias("product_id"), F.struct(F.col("first").alias("id"), F.col("reviews.c0").alias("n")).alias("listing"))
    met = affinity.co_raters(distinct.join(listing, "product_id").select(F.col("review").alias("product_id"), F.col("listing").alias("user_id")))
    n1, n2 = F.col("user1.n"), F.col("user2.n")
    shared = met.where(F.greatest(n1, n2) <= 2 * F.least(n1, n2)).groupBy("user1", "user2", F.col("product_id.user_id").alias("by")).agg(
        F.count(F.lit(1)).alias("n")).groupBy("user1", "user2").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"))
    matches = shared.where((F.col("n_users") >= min_users) & (3 * F.col("n") >= n1 + n2)).select(
        F.col("user1.id").alias("a"), F.col("user2.id").alias("b"))

    groups = graph.connected_components(copies.unionByName(matches), "a", "b")
    placed = products.select("product_id").join(groups.withColumnRenamed("node", "product_id"), "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("article")).checkpoint()
    sizes = placed.groupBy("article").agg(F.count(F.lit(1)).alias("n_listings"))
    return placed.join(sizes, "article").select("product_id", "article", "n_listings")


def reviews_by_article(reviews: DataFrame, articles: DataFrame) -> DataFrame:
    """The reviews with each product's article as ``product_id``, and every review once per article.

    Rows that were repeated under one product id before are also taken once. Products that are not in ``articles`` keep their id.
    """
    named = reviews.join(articles.select("product_id", "article"), "product_id", "left")
    merged = named.withColumn("product_id", F.coalesce("article", "product_id")).select(*reviews.columns)
    return merged.dropDuplicates(["product_id", *_REVIEW])
