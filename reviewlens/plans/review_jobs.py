"""Analyses of a data set folder's ``product_reviews`` table.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import MONTH_FUNCTION, register_functions
from reviewlens.operators import activity, affinity, companions, fair_scores, listings, product_sets, quality, review_words, timing
from reviewlens.plans.outputs import publish, run_folder
from reviewlens.sources.tables import load_reviews

def co_rater_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user1, user2, product) both users liked."""
    reviews = load_reviews(spark, data_dir)
    return affinity.co_rater_pairs(reviews)

def product_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with two or more distinct likers, listing them."""
    reviews = load_reviews(spark, data_dir)
    return affinity.likers(reviews)

def user_liked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct liked products."""
    reviews = load_reviews(spark, data_dir)
    return affinity.user_liked_products(reviews)

def similar_user_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in a similar pair: number of similar users and largest overlap."""
    reviews = load_reviews(spark, data_dir)
    return affinity.similar_user_degree(affinity.similar_users(reviews))

def similar_users_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs ranked by the exact Jaccard similarity of their liked products."""
    return affinity.similar_users_jaccard(load_reviews(spark, data_dir))

def products_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, what its likers also like, and how much more often than by chance."""
    return companions.products_liked_together(load_reviews(spark, data_dir))

def recommended_by_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that several similar users like and the user has not reviewed."""
    reviews = load_reviews(spark, data_dir)
    return companions.recommended_by_similar_users(reviews, affinity.similar_users(reviews))

def pair_overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of user pairs sharing exactly n liked products."""
    reviews = load_reviews(spark, data_dir)
    return affinity.pair_overlap_histogram(affinity.user_pair_overlap(reviews))

def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: reviews, reviewers, products, likes and mean score."""
    reviews = load_reviews(spark, data_dir)
    return activity.monthly_review_volume(reviews)

def score_histogram_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reviews per month and score."""
    reviews = load_reviews(spark, data_dir)
    return activity.score_histogram_per_month(reviews)

def most_reviewed_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at each month's five highest review counts, ties kept."""
    reviews = load_reviews(spark, data_dir)
    return activity.most_reviewed_products_per_month(reviews)

def top_reviewers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each month's five highest review counts, ties kept."""
    reviews = load_reviews(spark, data_dir)
    return activity.top_reviewers_per_month(reviews)

def top_months_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how well each product reached a monthly top five."""
    reviews = load_reviews(spark, data_dir)
    return activity.top_months_per_product(reviews)

def monthly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top-five products with their rank the month before."""
    reviews = load_reviews(spark, data_dir)
    return activity.monthly_rank_changes(reviews)

def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product review statistics."""
    reviews = load_reviews(spark, data_dir)
    return activity.product_review_stats(reviews)

def helpful_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product helpfulness votes and the helpful share."""
    reviews = load_reviews(spark, data_dir)
    return activity.helpful_reviews_per_product(reviews)


def user_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user review statistics."""
    reviews = load_reviews(spark, data_dir)
    return activity.user_review_stats(reviews)

def user_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month: reviews, products and mean score."""
    reviews = load_reviews(spark, data_dir)
    return activity.user_monthly_activity(reviews)

def new_reviewers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active and first-time reviewers."""
    reviews = load_reviews(spark, data_dir)
    return activity.new_reviewers_per_month(reviews)

def review_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its UTC calendar month.

    Also registers ``review_month(t)``, the same bucketing as a SQL function,
    and takes the month from it, so SQL and DataFrame analyses agree.
    """
    register_functions(spark)
    reviews = load_reviews(spark, data_dir)
    return reviews.select("id", "user_id", "product_id", "time",
                          F.expr(f"{MONTH_FUNCTION}(time)").alias("month"))


def invalid_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows the monthly analyses skip, with what is missing."""
    reviews = load_reviews(spark, data_dir)
    return quality.invalid_review_rows(reviews)

def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    reviews = load_reviews(spark, data_dir)
    return quality.duplicate_review_rows(reviews)

def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with exact copies collapsed."""
    reviews = load_reviews(spark, data_dir)
    return quality.dedup_reviews(reviews)

def review_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids shared by different reviews."""
    reviews = load_reviews(spark, data_dir)
    return quality.review_id_collisions(reviews)

def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who reviewed one product more than once."""
    reviews = load_reviews(spark, data_dir)
    return quality.repeat_reviews(reviews)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that at least three users all liked, each in its fullest form."""
    return product_sets.frequent_product_sets(load_reviews(spark, data_dir))


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who keep reviewing the same products within two weeks of each other."""
    return timing.coordinated_reviewers(load_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a product gets ten times its usual number of reviews."""
    return timing.review_bursts(load_reviews(spark, data_dir))


def review_totals_at_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review totals by year, month and product, and for their combinations."""
    return activity.review_totals_at_all_levels(load_reviews(spark, data_dir))


def complaint_words_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the words that its critics use more than its fans."""
    return review_words.complaint_words_per_product(load_reviews(spark, data_dir))


def product_scores_without_reviewer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's score once generous and harsh reviewers are accounted for."""
    return fair_scores.product_scores_without_reviewer_bias(load_reviews(spark, data_dir))


def article_listings(spark: SparkSession, reviews: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Which product ids are one article; stored under ``<output_dir>/result``, for ``listings.reviews_by_article`` to count it once."""
    return publish(spark, listings.article_listings(reviews), run_folder(spark, "articles", output_dir))
