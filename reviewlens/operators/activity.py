"""Review activity statistics per month, product and user.

All of these are single-pass grouped aggregations (partial aggregation before
the shuffle). Exact distinct counts use Spark's distinct-aggregate rewrite,
which shuffles only the distinct (group, value) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review, year_month
from reviewlens.operators.ranking import month_product_totals, top_k_with_ties, top_products_per_month, with_dense_rank
from reviewlens.functions import truncated_average


def monthly_reviews(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Counted reviews (product, user, score and time present) with their ``month``.

    A time too large for the calendar has no month, so its review is left out.
    """
    counted = reviews.where(counted_review(need_time=True)).withColumn("month", year_month("time", tz))
    return counted.where(F.col("month").isNotNull())


def _n() -> F.Column:
    return F.count(F.lit(1))


def monthly_review_volume(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Per month: reviews, distinct reviewers and products, likes and mean score."""
    return monthly_reviews(reviews).groupBy("month").agg(
        _n().alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.when(F.col("score") >= min_score, 1)).alias("n_liked"),
        F.avg("score").alias("avg_score"),
    )


def score_histogram_per_month(reviews: DataFrame) -> DataFrame:
    """Number of counted reviews per (month, score)."""
    return monthly_reviews(reviews).groupBy("month", "score").agg(_n().alias("n_reviews"))


def most_reviewed_per_month(reviews: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Values of ``key`` at each month's ``k`` highest review counts, ties kept."""
    counts = monthly_reviews(reviews).groupBy("month", key).agg(_n().alias("n_reviews"))
    return top_k_with_ties(counts, "month", "n_reviews", k).select("month", key, "n_reviews", "rank")


def most_reviewed_products_per_month(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Products at each month's ``k`` highest review counts, ties kept."""
    return most_reviewed_per_month(reviews, "product_id", k)


def top_reviewers_per_month(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Users at each month's ``k`` highest review counts, ties kept."""
    return most_reviewed_per_month(reviews, "user_id", k)


def top_months_per_product(reviews: DataFrame, k: int = 5) -> DataFrame:
    """How often and how well each product reached a monthly top ``k``."""
    top = top_products_per_month(reviews, k)
    return top.groupBy("product_id").agg(
        _n().alias("n_top_months"),
        F.min("rank").alias("best_rank"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def previous_month(month: F.Column | str) -> F.Column:
    """The calendar month before a 'yyyyMM' label ('199912' before '200001')."""
    m = (F.col(month) if isinstance(month, str) else month).cast("int")
    prev = F.when(m % 100 == 1, m - 89).otherwise(m - 1)
    return F.format_string("%06d", prev)


def monthly_rank_changes(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Each monthly top-``k`` product with its uncut dense rank the month before.

    The uncut rank is taken over each month's distinct averages and joined
    back, so no month's products are sorted in one task.
    """
    totals = month_product_totals(reviews)
    avgs = totals.select("month", "product_id",
                         truncated_average("score_sum", "n_reviews").alias("avg_score"))
    levels = with_dense_rank(avgs.select("month", "avg_score").distinct(), "month", "avg_score")
    all_ranks = avgs.join(levels, ["month", "avg_score"]).select(
        F.col("month").alias("prev_month"), "product_id", F.col("rank").cast("long").alias("prev_rank"))
    top = top_k_with_ties(avgs, "month", "avg_score", k).select("month", "product_id", "rank")
    return (top.withColumn("prev_month", previous_month("month"))
            .join(all_ranks, ["prev_month", "product_id"], "left")
            .select("month", "product_id", "rank", "prev_rank"))


def product_review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, reviewers, mean score, counts of scores 1-5, time span."""
    counted = reviews.where(counted_review(need_time=False))
    score_counts = [F.count(F.when(F.col("score") == s, 1)).alias(f"n_score_{s}") for s in range(1, 6)]
    return counted.groupBy("product_id").agg(
        _n().alias("n_reviews"),
        F.count_distinct("user_id").alias("n_reviewers"),
        F.avg("score").alias("avg_score"),
        *score_counts,
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def helpful_reviews_per_product(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, reviews with votes, helpful and total votes, helpful share.

    Votes are summed as given (a helpful count may exceed its total); reviews
    with a null count add nothing to that sum. ``helpful_share`` is helpful
    over total votes, null when the product has no votes.
    """
    counted = reviews.where(counted_review(need_time=False))
    helpful = F.sum(F.col("helpful_num").cast("long"))
    total = F.sum(F.col("helpful_den").cast("long"))
    return counted.groupBy("product_id").agg(
        _n().alias("n_reviews"),
        F.count(F.when(F.col("helpful_den") > 0, 1)).alias("n_voted"),
        F.coalesce(helpful, F.lit(0)).alias("helpful_votes"),
        F.coalesce(total, F.lit(0)).alias("total_votes"),
        F.when(total > 0, helpful / total).alias("helpful_share"),
    )


def user_review_stats(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Per user: reviews, products, liked products, mean score, time span."""
    counted = reviews.where(counted_review(need_time=False))
    return counted.groupBy("user_id").agg(
        _n().alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct(F.when(F.col("score") >= min_score, F.col("product_id"))).alias("n_liked_products"),
        F.avg("score").alias("avg_score"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def user_monthly_activity(reviews: DataFrame) -> DataFrame:
    """Per (user, month): reviews, distinct products and mean score."""
    return monthly_reviews(reviews).groupBy("user_id", "month").agg(
        _n().alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.avg("score").alias("avg_score"),
    )


def new_reviewers_per_month(reviews: DataFrame) -> DataFrame:
    """Per month: active reviewers, and reviewers whose first counted month it is."""
    user_months = monthly_reviews(reviews).select("user_id", "month").distinct()
    active = user_months.groupBy("month").agg(_n().alias("n_active_users"))
    first = (user_months.groupBy("user_id").agg(F.min("month").alias("month"))
             .groupBy("month").agg(_n().alias("n_new_users")))
    return (active.join(first, "month", "left")
            .select("month", "n_active_users",
                    F.coalesce("n_new_users", F.lit(0)).cast("long").alias("n_new_users")))


def review_months(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every review (repeats included) with its calendar ``month``, null when time is."""
    return reviews.select("id", "user_id", "product_id", "time", year_month("time", tz).alias("month"))


def review_totals_at_all_levels(reviews: DataFrame) -> DataFrame:
    """``year, month, product_id, n_reviews, n_users, score_sum, avg_score`` for six levels in one table.

    The levels are everything, each year, month and product, and each product by year and by month. Columns outside a
    row's level are null, but months also show their year. Repeated rows count again.

    Reviews are first summed by month, product and user, and only these sums are copied once per level.
    """
    year = F.substring("month", F.lit(1), F.length("month") - 2)
    sums = monthly_reviews(reviews).groupBy("month", "product_id", "user_id").agg(_n().alias("n"), F.sum("score").alias("score"))
    levels = [[], ["year"], ["year", "month"], ["product_id"], ["year", "product_id"], ["year", "month", "product_id"]]
    return sums.withColumn("year", year).groupingSets(levels, "year", "month", "product_id").agg(
        F.sum("n").alias("n_reviews"), F.count_distinct("user_id").alias("n_users"), F.sum("score").alias("score_sum"),
        (F.sum("score") / F.sum("n")).alias("avg_score"))
