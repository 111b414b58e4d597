"""Data-quality views of the review table: invalid, repeated and colliding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review, present
from reviewlens.schema import REVIEW_COLUMNS


def invalid_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows missing product, user, score or time, with the failing fields in order."""
    checks = [
        F.when(~present("product_id"), F.lit("product_id")),
        F.when(~present("user_id"), F.lit("user_id")),
        F.when(F.col("score").isNull(), F.lit("score")),
        F.when(F.col("time").isNull(), F.lit("time")),
    ]
    return (reviews.where(~counted_review(need_time=True))
            .select("id", "product_id", "user_id", "score", "time",
                    F.array_compact(F.array(*checks)).alias("problems")))


def copies(reviews: DataFrame) -> DataFrame:
    """Each distinct row (all ten columns, null equal to null) with ``n_copies``."""
    return reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows delivered two or more times, once each, with their number of copies."""
    return copies(reviews).where(F.col("n_copies") >= 2)


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """The review table with exact copies collapsed to one row."""
    return reviews.select(*REVIEW_COLUMNS).dropDuplicates()


def review_id_collisions(reviews: DataFrame) -> DataFrame:
    """Ids held by two or more different reviews: rows and variants per id."""
    return (copies(reviews).groupBy("id")
            .agg(F.sum("n_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """(user, product) pairs with two or more counted reviews, with score and time spread."""
    counted = reviews.where(counted_review(need_time=False))
    return (counted.groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .where(F.col("n_reviews") >= 2))
