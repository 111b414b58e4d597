"""Product scores without the habits of their reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.session import checkpoint_root


def product_scores_without_reviewer_bias(reviews: DataFrame, shrink: float = 5.0, rel_tol: float = 1e-8, max_rounds: int = 1000) -> DataFrame:
    """``product_id, n_reviews, avg_score, fair_score``: how good a product is once generous and harsh reviewers are accounted for.

    A score is explained as the mean of all scores, plus the user's bias, plus the product's effect. Both are
    the least-squares solution with ``shrink`` times their squares added, which holds back those with few reviews. ``fair_score`` is the
    mean plus the product's effect.

    For given effects each bias is a plain quotient, so only the effects are searched for, by conjugate gradients. A round
    sends one number per product to its users and one per user back. No eigenvalue of the system is below ``shrink``,
    so the length of the residual divided by it bounds the error of every effect. The rounds end when that is within ``rel_tol``
    of the scores' size.
    """
    checkpoint_root(reviews.sparkSession)
    edges = reviews.where(counted_review(need_time=False)).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("double")).alias("total")).checkpoint()
    count, total = edges.agg(F.sum("n"), F.sum("total")).first()
    mean = total / count if count else 0.0
    users = edges.groupBy("user_id").agg(
        (F.sum("n") + shrink).alias("weight"), (F.sum("total") - F.sum("n") * mean).alias("rest")).checkpoint()

    def from_users(values: DataFrame) -> DataFrame:
        """What each product gets from its users' ``rest`` through the elimination of their biases."""
        return edges.join(values, "user_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("rest") / F.col("weight")).alias("back"))

    products = edges.groupBy("product_id").agg(F.sum("n").alias("n_reviews"), F.sum("total").alias("total"))
    residual = F.col("total") - F.col("n_reviews") * mean - F.col("back")
    state = products.join(from_users(users), "product_id").select(
        "product_id", "n_reviews", "total", F.lit(0.0).alias("effect"), residual.alias("residual"),
        (residual / (F.col("n_reviews") + shrink)).alias("step")).checkpoint()
    scaled = F.sum(F.col("residual") * F.col("residual") / (F.col("n_reviews") + shrink))
    size = F.sum(F.col("residual") * F.col("residual"))
    enough = (shrink * rel_tol * max(abs(mean), 1.0)) ** 2
    before, left = state.agg(scaled, size).first()
    for _ in range(max_rounds):
        if not left or left <= enough:
            break
        sent = edges.join(state.select("product_id", "step"), "product_id").groupBy("user_id").agg(
            F.sum(F.col("n") * F.col("step")).alias("rest")).join(users.select("user_id", "weight"), "user_id")
        moved = state.join(from_users(sent), "product_id").withColumn(
            "image", (F.col("n_reviews") + shrink) * F.col("step") - F.col("back")).drop("back").checkpoint()
        length = before / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = moved.withColumns({"effect": F.col("effect") + length * F.col("step"), "residual": F.col("residual") - length * F.col("image")})
        now, left = moved.agg(scaled, size).first()
        state = moved.withColumn("step", F.col("residual") / (F.col("n_reviews") + shrink) + now / before * F.col("step")).drop("image")
        before = now
    else:
        raise RuntimeError(f"product effects did not settle in {max_rounds} rounds")
    return state.select("product_id", "n_reviews", (F.col("total") / F.col("n_reviews")).alias("avg_score"), (mean + F.col("effect")).alias("fair_score"))
