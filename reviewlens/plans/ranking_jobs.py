"""Ranking jobs over a data set folder's ``product_reviews`` table.

Each job takes ``(spark, data_dir)``, writes its outputs under
``output_dir`` (by default a new folder under the checkpoint root) and
returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import ranking
from reviewlens.plans.outputs import publish, run_folder
from reviewlens.sinks.text import ranked_lines, tier_lines
from reviewlens.sources.tables import load_reviews


def top_products_per_month(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Products at each month's five best truncated averages, as ranked rows.

    Writes 'month product_id<TAB>avg_score' part files to ``<output>/text``.
    """
    result = ranking.top_products_per_month(load_reviews(spark, data_dir), k=5)
    folder = run_folder(spark, "top-products-per-month", output_dir)
    return publish(spark, result, folder, {"text": lambda df: ranked_lines(df, "month")})


def top_products_per_month_tiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per month and top-five truncated average with its tied products.

    Writes a 'month avg_score [p1, p2]' report ordered by month, then rank.
    """
    result = ranking.top_products_per_month(load_reviews(spark, data_dir), k=5, tiers=True)
    folder = run_folder(spark, "top-products-per-month-tiers", output_dir)
    return publish(spark, result, folder, {"report": lambda df: tier_lines(df, "month")})


def top_products_per_month_in_zone(spark: SparkSession, data_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    """Monthly top five with calendar months taken in ``tz``."""
    return ranking.top_products_per_month(load_reviews(spark, data_dir), k=5, tz=tz)


def top_products_per_user(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Products at each user's ten best truncated averages, as ranked rows.

    Writes 'user_id product_id<TAB>avg_score' part files to ``<output>/text``.
    """
    result = ranking.top_products_per_user(load_reviews(spark, data_dir), k=10)
    folder = run_folder(spark, "top-products-per-user", output_dir)
    return publish(spark, result, folder, {"text": lambda df: ranked_lines(df, "user_id")})


def top_products_per_user_tiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per user and top-ten truncated average with the user's products.

    Writes a 'user_id avg_score [p1, p2]' report ordered by user, then rank.
    """
    result = ranking.top_products_per_user(load_reviews(spark, data_dir), k=10, tiers=True)
    folder = run_folder(spark, "top-products-per-user-tiers", output_dir)
    return publish(spark, result, folder, {"report": lambda df: tier_lines(df, "user_id")})


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at each year's five best truncated averages, as ranked rows."""
    return ranking.top_products_per_year(load_reviews(spark, data_dir), k=5)


def nested_tiers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month holding its top-five tiers in rank order."""
    return ranking.nested_tiers_per_month(load_reviews(spark, data_dir), k=5)


def nested_tiers_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user holding the user's top-ten tiers in rank order."""
    return ranking.nested_tiers_per_user(load_reviews(spark, data_dir), k=10)


def monthly_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and both averages for every month and product."""
    return ranking.monthly_product_averages(load_reviews(spark, data_dir))


def user_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and both averages for every user and product."""
    return ranking.user_product_averages(load_reviews(spark, data_dir))
