"""Low-rank factor models of review scores, and what they predict.

Factors are learned with Spark ML's alternating least squares, which keeps
user and product factor blocks partitioned across executors. ALS needs
integer ids; :func:`dense_index` assigns them without collecting ids on the
Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import affinity, inner_products
from reviewlens.session import checkpoint_root


def dense_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """``(col, index_col)``: consecutive int ids 0..n-1 for the distinct values.

    Ids are numbered within each partition and offset by the sizes of the
    partitions before it; the per-partition table has one row per partition,
    so broadcasting it is bounded. The numbered values are checkpointed so a
    recomputation cannot renumber them.
    """
    checkpoint_root(values.sparkSession)
    tagged = values.select(col).distinct().select(
        col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
               .select("_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return tagged.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_mid") - F.col("_base")).cast("int").alias(index_col))


def user_product_ratings(reviews: DataFrame) -> DataFrame:
    """One rating per (user_id, product_id): the mean of its counted scores."""
    counted = reviews.where(counted_review(need_time=False))
    return counted.groupBy("user_id", "product_id").agg(F.avg("score").cast("float").alias("rating"))


def indexed_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with int ids, plus the user and product id tables."""
    users = dense_index(ratings, "user_id", "user")
    products = dense_index(ratings, "product_id", "item")
    indexed = ratings.join(users, "user_id").join(products, "product_id")
    return indexed, users, products


class RatingModel:
    """ALS factors of mean-centred ratings; predictions add the mean back.

    Centring lets the factors model deviations from the overall mean, so an
    unknown taste predicts the mean rather than zero.
    """

    def __init__(self, als_model, mean: float):
        self.als = als_model
        self.mean = mean
        self.userFactors = als_model.userFactors
        self.itemFactors = als_model.itemFactors

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction`` (null for ids unseen in training)."""
        out = self.als.transform(df)
        return out.withColumn("prediction", F.col("prediction") + F.lit(self.mean))


def fit_factors(indexed: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.5,
                implicit: bool = False, seed: int = 7) -> RatingModel:
    """Fit ALS on ``(user, item, rating)``; explicit ratings are mean-centred first."""
    checkpoint_root(indexed.sparkSession)
    mean = 0.0 if implicit else float(indexed.agg(F.avg("rating")).first()[0] or 0.0)
    centred = indexed.withColumn("rating", (F.col("rating") - F.lit(mean)).cast("float"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=False)
    return RatingModel(als.fit(centred), mean)


def rating_factorization(reviews: DataFrame, rank: int = 10, max_iter: int = 10,
                         reg: float = 0.5) -> DataFrame:
    """Learned factors: ``kind`` ('user' or 'product'), ``id``, ``factors`` array<float>.

    A predicted score is the overall mean (row of kind 'mean', id '', one
    factor holding it) plus the dot product of a user's and a product's factors.
    """
    indexed, users, products = indexed_ratings(user_product_ratings(reviews))
    model = fit_factors(indexed, rank, max_iter, reg)
    u = model.userFactors.join(users, model.userFactors.id == users.user).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("factors"))
    p = model.itemFactors.join(products, model.itemFactors.id == products.item).select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("features").alias("factors"))
    mean = indexed.sparkSession.createDataFrame(
        [("mean", "", [model.mean])], "kind string, id string, factors array<float>")
    return u.unionByName(p).unionByName(mean)


def top_unreviewed(model: RatingModel, indexed: DataFrame, users: DataFrame, products: DataFrame,
                   k: int = 10) -> DataFrame:
    """Each user's ``k`` best-predicted products among those the user never reviewed.

    A prediction is the mean plus an inner product of factors, so the products come from
    :func:`inner_products.best_unseen`, which skips most pairs. Only those in ``users`` get any. Ties in predicted score rank by product id.
    """
    best = inner_products.best_unseen(
        model.userFactors.select(F.col("id").alias("user"), "features").join(users, "user", "left_semi"), model.itemFactors.select(F.col("id").alias("item"), "features"),
        indexed.select("user", "item"), k, model.als.rank)
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted_score"), F.asc("product_id"))
    return (best.join(users, "user").join(products, "item")
            .select("user_id", "product_id", (F.col("score") + F.lit(model.mean)).alias("predicted_score"))
            .withColumn("rank", F.row_number().over(order).cast("long")))


def predicted_top_products_per_user(reviews: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10, reg: float = 0.5,
                                    only_users: DataFrame | None = None) -> DataFrame:
    """Fit factors to the mean scores, then recommend each user's top ``k`` new products.

    The factors rest on all reviews; ``only_users`` (``user_id``) limits who gets recommendations.
    """
    indexed, users, products = indexed_ratings(user_product_ratings(reviews))
    if only_users is not None:
        users = users.join(only_users, "user_id", "left_semi")
    model = fit_factors(indexed, rank, max_iter, reg)
    return top_unreviewed(model, indexed, users, products, k)


def user_taste_clusters(reviews: DataFrame, k: int = 8, rank: int = 10, min_score: int = 4,
                        max_iter: int = 10, seed: int = 7) -> DataFrame:
    """``(user_id, cluster)``: k-means over implicit-feedback factors of liked products.

    Each like is a positive observation; the learned user factors place users
    with overlapping tastes near each other, and k-means groups them.
    """
    likes = affinity.distinct_likes(reviews, min_score).withColumn("rating", F.lit(1.0).cast("float"))
    indexed, users, _ = indexed_ratings(likes)
    model = fit_factors(indexed, rank, max_iter, 0.1, implicit=True, seed=seed)
    vectors = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("features"))
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = kmeans.transform(vectors).select("user", F.col("cluster").cast("int").alias("cluster"))
    return clustered.join(users, "user").select("user_id", "cluster")
