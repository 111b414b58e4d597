"""Rankings as they stood on every landing day, with the days from and to which each row was true."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import counted_review, truncated_average, year_month
from reviewlens.operators.ranking import score_totals


def landing_day(file_name: Column | str) -> Column:
    """The folder below the first one of a landed file's path; empty if the path has fewer than two slashes."""
    parts = F.split(file_name, "/")
    return F.when(F.size(parts) > 2, F.get(parts, F.lit(1))).otherwise("")


def known_averages(reviews: DataFrame) -> DataFrame:
    """``month, product_id, avg_score, valid_from, valid_to`` from counted reviews with their ``landing_day``.

    A product's average in a month holds from the day on which reviews changed it to the next such day (null: still).
    """
    rows = reviews.where(counted_review()).select("landing_day", year_month("time").alias("month"), "product_id", "score")
    daily = score_totals(rows.where("month IS NOT NULL"), ["month", "product_id", "landing_day"])
    so_far = Window.partitionBy("month", "product_id").orderBy("landing_day")
    averages = daily.select("month", "product_id", F.col("landing_day").alias("valid_from"), truncated_average(
        F.sum("score_sum").over(so_far), F.sum("n_reviews").over(so_far)).alias("avg_score"))
    order = Window.partitionBy("month", "product_id").orderBy("valid_from")
    changed = averages.withColumn("before", F.lag("avg_score").over(order)).where("before IS NULL OR before <> avg_score")
    return changed.select("month", "product_id", "avg_score", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def _leading(k: int):
    """The ``k`` highest averages of one month over time, from the periods in which some product had each average."""

    def sweep(periods: pd.DataFrame) -> pd.DataFrame:
        begins, ends = defaultdict(list), defaultdict(list)
        for avg, first, last in zip(periods["avg_score"], periods["valid_from"], periods["valid_to"], strict=True):
            begins[first].append(avg)
            if last is not None:
                ends[last].append(avg)
        held: list[float] = []
        since: dict[float, tuple[int, str]] = {}
        out = []
        for day in sorted({*begins, *ends}, key=str.encode):
            for avg in ends[day]:
                held.pop(bisect_left(held, avg))
            for avg in begins[day]:
                insort(held, avg)
            now = {avg: i for i, avg in enumerate(reversed(held[-k:]), 1)}
            for avg, (rank, first) in list(since.items()):
                if now.get(avg) != rank:
                    out.append((avg, rank, first, day))
                    del since[avg]
            since |= {avg: (rank, day) for avg, rank in now.items() if avg not in since}
        out += [(avg, rank, first, None) for avg, (rank, first) in since.items()]
        found = pd.DataFrame(out, columns=["avg_score", "rank", "rank_from", "rank_to"])
        return found.assign(month=periods["month"].iloc[0])

    return sweep


def monthly_top_as_known(reviews: DataFrame, k: int = 5) -> DataFrame:
    """``month, product_id, avg_score, rank, valid_from, valid_to``: every monthly ranking on every landing day.

    ``reviews`` has the ``landing_day`` of each row, a text. A row holds on days from ``valid_from`` up to but not on ``valid_to``
    (null: still). Ranks are dense, and ties are kept.

    No ranking is worked out day by day for all products. What matters for a month are the periods in which any product
    had an average, and these are a few per average. Their ranks over time then meet the products' own periods.
    """
    products = known_averages(reviews)
    # One row for each average and first day, however many products share them.
    begun = products.groupBy("month", "avg_score", "valid_from").agg(
        F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("valid_to"))
    earlier = Window.partitionBy("month", "avg_score").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("month", "avg_score").orderBy("valid_from")
    apart = (F.count_if(F.col("valid_to").isNull()).over(earlier) == 0) & (F.max("valid_to").over(earlier) < F.col("valid_from"))
    periods = (begun.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("period", F.sum("apart").over(upto))
               .groupBy("month", "avg_score", "period").agg(
                   F.min("valid_from").alias("valid_from"),
                   F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("valid_to")))
    ranks = periods.groupBy("month").applyInPandas(_leading(k), "avg_score double, rank long, rank_from string, rank_to string, month string")
    first, last = F.greatest("valid_from", "rank_from"), F.least("valid_to", "rank_to")  # least skips nulls
    return (products.join(ranks, ["month", "avg_score"])
            .select("month", "product_id", "avg_score", "rank", first.alias("valid_from"), last.alias("valid_to"))
            .where("valid_to IS NULL OR valid_from < valid_to"))


def as_known_on(history: DataFrame, day: str) -> DataFrame:
    """The rows of a history that were true on a landing day."""
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")
