"""Per-group averages and top-k-with-ties rankings.

"Top k" means every row at one of the group's k highest distinct values:
ties are all kept and a group may return far more than k rows.

Scale design: the dense rank is computed over the *distinct* (group, value)
levels rather than over all rows of a group, then joined back. A group's
levels are bounded by the number of distinct three-decimal averages, so one
very active user or one busy month never lands all of its rows in one
window task; the join back on (group, value) is an equi-join that adaptive
execution can split when one level is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import counted_review, quantize, year_month


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def score_totals(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Mergeable totals per key: ``score_sum`` and ``n_reviews`` (both bigint).

    Spark plans a partial aggregate before the shuffle and a final one after.
    """
    return df.groupBy(*_names(keys)).agg(
        F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def with_dense_rank(df: DataFrame, group: str | Sequence[str], value: str,
                    ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """Add the gap-free dense rank of ``value`` within each group (1 = best)."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*_names(group)).orderBy(order)
    return df.withColumn(rank_col, F.dense_rank().over(w))


def top_k_with_ties(df: DataFrame, group: str | Sequence[str], value: str, k: int,
                    ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """Rows at the group's ``k`` best distinct values, plus ``rank`` (bigint).

    Group keys and values must be non-null. The rank is taken over distinct
    (group, value) levels; Spark applies a partial and a final
    ``WindowGroupLimit`` there, then joins the surviving levels back.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group = _names(group)
    levels = df.select(*group, value).distinct()
    top_levels = (
        with_dense_rank(levels, group, value, ascending, rank_col)
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )
    return df.join(top_levels, on=[*group, value], how="inner")


def to_tiers(ranked: DataFrame, group: str, item: str = "product_id",
             value: str = "avg_score", rank_col: str = "rank",
             items_col: str = "product_ids") -> DataFrame:
    """One row per (group, rank): the tier's value and its sorted items.

    Ranked rows hold each (group, item) once, so a plain list needs no
    de-duplication.
    """
    return ranked.groupBy(group, value, rank_col).agg(
        F.sort_array(F.collect_list(item)).alias(items_col)
    ).select(group, value, rank_col, items_col)


def nest_tiers(tiers: DataFrame, group: str, value: str = "avg_score",
               rank_col: str = "rank", items_col: str = "product_ids") -> DataFrame:
    """One row per group holding its tiers in rank order."""
    element = F.struct(
        F.col(rank_col).cast("long").alias("rank"),
        F.col(value).alias("avg_score"),
        F.col(items_col).alias("product_ids"),
    )
    return tiers.groupBy(group).agg(F.sort_array(F.collect_list(element)).alias("tiers"))


def sort_ranking(df: DataFrame, group: str, value: str = "avg_score",
                 item: str = "product_id") -> DataFrame:
    """Total order: group ascending, value descending, then item."""
    return df.orderBy(F.col(group).asc(), F.col(value).desc(), F.col(item).asc())


def month_product_totals(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """(month, product_id, score_sum, n_reviews) over counted reviews.

    A time too large for the calendar has no month, so its review is left out.
    """
    counted = reviews.where(counted_review(need_time=True))
    monthly = counted.select(year_month("time", tz).alias("month"), "product_id", "score")
    return score_totals(monthly.where(F.col("month").isNotNull()), ["month", "product_id"])


def user_product_totals(reviews: DataFrame) -> DataFrame:
    """(user_id, product_id, score_sum, n_reviews) over counted reviews."""
    counted = reviews.where(counted_review(need_time=False))
    return score_totals(counted.select("user_id", "product_id", "score"), ["user_id", "product_id"])


def rank_averages(totals: DataFrame, group: str, k: int, rounding: str = "floor", tiers: bool = False) -> DataFrame:
    """Top-``k`` ranked rows (or tiers) from (group, product_id, score_sum, n_reviews) totals."""
    avgs = totals.select(group, "product_id",
                         quantize("score_sum", "n_reviews", rounding).alias("avg_score"))
    ranked = top_k_with_ties(avgs, group, "avg_score", k).select(
        group, "product_id", "avg_score", "rank")
    return to_tiers(ranked, group) if tiers else ranked


def top_products_per_month(reviews: DataFrame, k: int = 5, rounding: str = "floor",
                           tiers: bool = False, tz: str = "UTC") -> DataFrame:
    """Products at each month's ``k`` best three-decimal averages, ties kept.

    Rows: ``month, product_id, avg_score, rank``; with ``tiers=True`` one row
    per (month, rank) listing the tied products.
    """
    return rank_averages(month_product_totals(reviews, tz), "month", k, rounding, tiers)


def top_products_per_user(reviews: DataFrame, k: int = 10, rounding: str = "floor",
                          tiers: bool = False) -> DataFrame:
    """Products at each user's ``k`` best three-decimal averages, ties kept.

    Repeat reviews of one product by a user are averaged together.
    """
    return rank_averages(user_product_totals(reviews), "user_id", k, rounding, tiers)


def top_products_per_year(reviews: DataFrame, k: int = 5, rounding: str = "floor") -> DataFrame:
    """Products at each UTC calendar year's ``k`` best three-decimal averages, ties kept.

    The yearly roll-up of :func:`top_products_per_month`: the same counted
    rows and averages, grouped by the first four characters of the month.
    """
    counted = reviews.where(counted_review(need_time=True))
    yearly = counted.select(F.substring(year_month("time"), 1, 4).alias("year"), "product_id", "score")
    return rank_averages(score_totals(yearly, ["year", "product_id"]), "year", k, rounding)


def nested_tiers_per_month(reviews: DataFrame, k: int = 5) -> DataFrame:
    """One row per month with its top tiers as an array in rank order."""
    return nest_tiers(top_products_per_month(reviews, k, tiers=True), "month")


def nested_tiers_per_user(reviews: DataFrame, k: int = 10) -> DataFrame:
    """One row per user with the user's top tiers as an array in rank order."""
    return nest_tiers(top_products_per_user(reviews, k, tiers=True), "user_id")


def averages_table(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals with both three-decimal averages: ``avg_floor`` and ``avg_rounded``."""
    return totals.select(
        *keys, "n_reviews", "score_sum",
        quantize("score_sum", "n_reviews", "floor").alias("avg_floor"),
        quantize("score_sum", "n_reviews", "half_up").alias("avg_rounded"),
    )


def monthly_product_averages(reviews: DataFrame) -> DataFrame:
    """Count, sum and both averages for every (month, product_id); no cut."""
    return averages_table(month_product_totals(reviews), ["month", "product_id"])


def user_product_averages(reviews: DataFrame) -> DataFrame:
    """Count, sum and both averages for every (user_id, product_id)."""
    return averages_table(user_product_totals(reviews), ["user_id", "product_id"])
