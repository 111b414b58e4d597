"""Reviews that come together in time: coordinated reviewers, and bursts of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity

DAY = 86_400


def coordinated_reviewers(reviews: DataFrame, window: int = 14 * DAY, min_common: int = 3) -> DataFrame:
    """``user1, user2, n_common, product_ids``: pairs who reviewed the same ``min_common`` products at most ``window`` seconds apart.

    Time is cut into buckets as long as the window, and a review goes into its own bucket and the next one. Two
    reviews that are near enough then share a bucket, and only those of a product and bucket are compared. Crowded
    ones are paired in blocks.
    """
    counted = reviews.where(counted_review()).select("product_id", "user_id", "time").distinct()
    # Who reviewed fewer products than a pair needs cannot be in one.
    enough = counted.groupBy("user_id", "product_id").agg(F.lit(1)).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_common)
    bucket = F.floor(F.col("time") / window)
    shared = counted.join(enough, "user_id", "left_semi").select(
        F.explode(F.array(*(F.struct("product_id", b.alias("bucket")) for b in (bucket, bucket + 1)))).alias("product_id"),
        F.struct("user_id", "time").alias("user_id"))
    later = F.greatest("user1.time", "user2.time")
    # Two reviews of one bucket meet again in the next, so only the bucket of the later one counts.
    met = affinity.co_raters(shared).where(
        (F.col("user1.user_id") != F.col("user2.user_id")) & (later - F.least("user1.time", "user2.time") <= window)
        & (F.floor(later / window) == F.col("product_id.bucket")))
    pairs = met.select(F.col("user1.user_id").alias("user1"), F.col("user2.user_id").alias("user2"),
                       F.col("product_id.product_id").alias("product_id")).distinct()
    return affinity.with_min_common(affinity.pair_overlap(pairs), min_common)


def review_bursts(reviews: DataFrame, span: int = 14, min_users: int = 3, factor: int = 10) -> DataFrame:
    """``product_id, first_day, last_day, n_posts, n_users``: periods in which a product gets far more reviews than usual.

    A user's reviews of a product on one UTC day are one post. ``span`` days in a row are crowded if ``min_users`` users post in
    them, and ``factor`` times as many posts as the product gets in that time on average, over all days of the table. A burst is
    what crowded spans that share posts cover together.

    Posts are counted by day first, so even the busiest product is a few thousand rows when its days are put in order.
    """
    day = F.floor(F.col("time") / DAY)
    posts = reviews.where(counted_review()).select("product_id", "user_id", day.alias("day")).distinct()
    n_days = posts.agg(F.max("day") - F.min("day") + 1).first()[0] or 0
    daily = posts.groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"))

    # A user is in the span from day d on if the first post since d is within it. Each post is that first one for the days d behind
    # the user's post before it. So it raises the number of users from the first such day on, and lowers it after its own.
    before = F.lag("day").over(Window.partitionBy("product_id", "user_id").orderBy("day"))
    since = posts.select("product_id", "day", F.greatest(F.col("day") - span + 1, F.coalesce(before + 1, F.col("day") - span + 1)).alias("since"))
    steps = since.select("product_id", F.explode(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("step")), F.struct((F.col("day") + 1).alias("day"), F.lit(-1).alias("step")))).alias("s"))
    days = (steps.groupBy("product_id", "s.day").agg(F.sum("s.step").alias("step"))
            .join(daily, ["product_id", "day"], "full").fillna(0, ["step", "n"]))
    ordered = Window.partitionBy("product_id").orderBy("day")
    crowded = days.select(
        "product_id", "day", "n", F.sum("n").over(ordered.rangeBetween(0, span - 1)).alias("posts"),
        F.sum("step").over(ordered).alias("users"), F.sum("n").over(Window.partitionBy("product_id")).alias("total"),
    ).where((F.col("n") > 0) & (F.col("users") >= min_users) & (F.col("posts") * n_days >= F.col("total") * (factor * span)))

    # The first post of a crowded span starts one that holds the same posts, so spans from other days add nothing.
    starts = crowded.withColumn("new", (F.col("day") - F.lag("day").over(ordered) >= span).cast("int")).withColumn(
        "burst", F.sum(F.coalesce("new", F.lit(0))).over(ordered))
    bursts = starts.groupBy("product_id", "burst").agg(F.min("day").alias("first"), (F.max("day") + span - 1).alias("end"))
    inside = posts.join(bursts, "product_id").where(F.col("day").between(F.col("first"), F.col("end")))
    return inside.groupBy("product_id", "first").agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users")).select(
        "product_id", F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"),
        F.date_from_unix_date(F.col("last").cast("int")).alias("last_day"), "n_posts", "n_users")
