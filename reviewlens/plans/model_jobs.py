"""Approximate-count and learned-model analyses of ``product_reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import approx, backtest, factorization, review_words
from reviewlens.sources.tables import load_reviews


def approx_distinct_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month (HLL sketch)."""
    return approx.approx_distinct_users_per_month(load_reviews(spark, data_dir))


def approx_distinct_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product (HLL sketch)."""
    return approx.approx_distinct_reviewers_per_product(load_reviews(spark, data_dir))


def approx_median_score_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median score per product (quantile sketch)."""
    return approx.approx_median_score_per_product(load_reviews(spark, data_dir))


def approx_heavy_hitter_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers writing at least a thousandth of all counted reviews."""
    return approx.heavy_hitter_reviewers(load_reviews(spark, data_dir))


def approx_similar_users_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate similar pairs by MinHash banding of liked-product sets."""
    return approx.minhash_candidates(load_reviews(spark, data_dir))


def rating_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 user and product factors fitted to the mean scores."""
    return factorization.rating_factorization(load_reviews(spark, data_dir))


def predicted_top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best-predicted products not yet reviewed."""
    return factorization.predicted_top_products_per_user(load_reviews(spark, data_dir))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into eight taste clusters from what they liked."""
    return factorization.user_taste_clusters(load_reviews(spark, data_dir))


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, products recommended from reviews before 2013, and how many of them the user liked later."""
    return backtest.recommender_backtest(load_reviews(spark, data_dir))


def like_prediction_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each review since 2013 is a like, by its words, learned from the reviews before."""
    return review_words.like_prediction_from_text(load_reviews(spark, data_dir))
